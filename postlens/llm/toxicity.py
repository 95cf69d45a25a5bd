"""Toxicity scores from a character n-gram linear classifier with naive Bayes feature scaling.

Every n-gram that a text holds counts once, scaled by its log-count ratio
(how much more frequent it is in toxic than in other labelled texts); a
logistic regression weighs the scaled features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textscan import TextSlice, distinct, text_slices
from postlens.session import ship_package

SIZES = (4, 5)
BUCKET_BITS = 20
N_FEATURES = 8192
MAX_TRAINING_ROWS = 8192
SMOOTHING = 1.0
RIDGE = 1e-3

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)


class NgramModel(NamedTuple):
    """Feature number of each n-gram bucket (-1: none), weight of each feature, and the intercept."""

    feature: np.ndarray
    weight: np.ndarray
    intercept: float


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    count = max(0, len(data) - size + 1)
    total = np.full(count, size * 0x61C88647 % 2**32, np.uint32)
    for place in range(size):
        total += data[place:place + count] * _FACTORS[place]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total >> np.uint32(32 - BUCKET_BITS)


def present_features(piece: TextSlice, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a slice; n-grams never cross from one text to the next."""
    data = _FOLD[piece.data]
    found = [np.zeros(0, np.int64)]
    for size in SIZES:
        own = feature[_buckets(data, size)]
        at = np.flatnonzero(own >= 0)
        text = np.searchsorted(piece.bounds, at, "right") - 1
        inside = at + size <= piece.bounds[text + 1]
        found.append((text * (1 << BUCKET_BITS) + own[at])[inside])
    pairs = distinct(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def fit_ngram_model(texts: pa.Array | list[str | None], toxic: np.ndarray, steps: int = 300) -> NgramModel:
    """Fit on labelled texts; with only one class present the model is that class's smoothed share."""
    toxic = np.asarray(toxic, float)
    positive, total = toxic.sum(), len(toxic)
    prior = float(np.log((positive + SMOOTHING) / (total - positive + SMOOTHING)))
    every = np.arange(1 << BUCKET_BITS, dtype=np.int32)
    nothing = NgramModel(np.full(1 << BUCKET_BITS, -1, np.int32), np.zeros(1), prior)
    if not 0 < positive < total:
        return nothing
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for piece in text_slices(column):
        text, bucket = present_features(piece, every)
        label = toxic[piece.row + text] > 0
        counts[1] += np.bincount(bucket[label], minlength=1 << BUCKET_BITS)
        counts[0] += np.bincount(bucket[~label], minlength=1 << BUCKET_BITS)
    ratio = np.log((counts[1] + SMOOTHING) / (positive + 2 * SMOOTHING)) \
        - np.log((counts[0] + SMOOTHING) / (total - positive + 2 * SMOOTHING))
    evidence = np.abs(ratio) * np.sqrt(counts.sum(0))
    chosen = np.argsort(-evidence, kind="stable")[:N_FEATURES]
    chosen = np.sort(chosen[counts.sum(0)[chosen] > 1])
    if not len(chosen):
        return nothing
    feature = nothing.feature.copy()
    feature[chosen] = np.arange(len(chosen))
    scale = ratio[chosen]
    # Pairs of text and feature are held slice by slice in narrow types, since each sum widens what it reads.
    held = []
    for piece in text_slices(column):
        text, own = present_features(piece, feature)
        held.append((slice(piece.row, piece.row + len(piece.bounds) - 1), text.astype(np.int32), own.astype(np.int32)))
    norms = np.zeros(total)
    for rows, text, own in held:
        norms[rows] = np.bincount(text, scale[own]**2, minlength=rows.stop - rows.start)
    # Nesterov's gradient method on the ridge-penalised logistic loss; the step is 1 over a bound on its curvature.
    step = 1 / (0.25 * (np.quantile(norms, 0.99) + 1) + RIDGE)
    weight, ahead = np.zeros(len(chosen)), np.zeros(len(chosen))
    intercept = ahead_intercept = prior
    for k in range(steps):
        scaled, gradient, intercept_gradient = ahead * scale, np.zeros(len(chosen)), 0.0
        for rows, text, own in held:
            margin = np.bincount(text, scaled[own], minlength=rows.stop - rows.start) + ahead_intercept
            error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic[rows]) / total
            gradient += np.bincount(own, error[text], minlength=len(chosen))
            intercept_gradient += error.sum()
        update = ahead - step * (gradient * scale + RIDGE * ahead)
        intercept_update = ahead_intercept - step * intercept_gradient
        momentum = k / (k + 3)
        ahead, ahead_intercept = (update + momentum * (update - weight),
                                  intercept_update + momentum * (intercept_update - intercept))
        weight, intercept = update, intercept_update
    return NgramModel(feature, weight * scale, float(intercept))


def score_texts(column: pa.Array, model: NgramModel) -> np.ndarray:
    """Probability of toxicity of each text; an empty or null text gets what the intercept says."""
    margin = np.full(len(column), model.intercept)
    for piece in text_slices(column):
        text, feature = present_features(piece, model.feature)
        margin[piece.row:piece.row + len(piece.bounds) - 1] += np.bincount(
            text, model.weight[feature], minlength=len(piece.bounds) - 1)
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> NgramModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fifth, drawn by a hash of the id.

    A document with several labels is toxic if any says so; null labels and ids are ignored.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows ids: small enough to broadcast whatever the corpus holds.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    return fit_ngram_model(sample["text"].combine_chunks(), sample["toxic"].to_numpy() > 0)


def _score_column(docs: DataFrame, model: NgramModel) -> Column:
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(text, shared.value))

    return score(docs["text"])


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, whole texts judged.

    Repeated rows keep their own result, ties at 0.5 count as toxic, other columns are ignored, and an
    empty table gives no rows.
    """
    scored = docs.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, all columns kept."""
    return docs.where(_score_column(docs, train(docs, labels)) < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
