"""Quality rules: fixed limits on document statistics, then gradient-boosted trees over the same statistics.

The trees are flattened into numpy node arrays, so a batch of documents walks
each tree level by level.  On chosen statistics the model is monotonic: more
repetition or more symbols never raises a document's score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textscan import IS_SPACE, TextSlice, mix, scan_words, span_hashes, text_slices, window_hashes
from postlens.session import scratch_dir, ship_package

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_TRAINING_ROWS = 50_000

#: Statistics of a text, in the order in which ``text_statistics`` returns them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_digits", "n_capitals", "n_marks")
#: Model features and their direction: -1 where a higher value may only lower the score, 0 where it is free.
FEATURES = {"words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
            "words_per_line": 0, "distinct_share": 0, "digit_share": 0, "capital_share": 0, "mark_share": 0}

_SYMBOL, _DIGIT, _CAPITAL, _MARK = (np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), b".,;:!?"))
#: Every byte that begins a character of UTF-8.
_HEAD = (np.arange(256) & 0xC0) != 0x80


def _sorted_keys(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal hashes of one text side by side, and where each such group begins."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]


def text_statistics(piece: TextSlice) -> np.ndarray:
    """The ``COUNTS`` of every text of a slice, one row for each text.

    A line ends at ``\\n``; only lines with a word count as repeated.  A word
    is repeated if a run of five words that holds it occurs at least twice in
    the text, its first occurrence included.
    """
    data, bounds = piece.data, piece.bounds
    n_texts = len(bounds) - 1

    def per_text(flags: np.ndarray, at: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    out = np.zeros((n_texts, len(COUNTS)), np.int64)
    words = scan_words(piece, fold_case=False)
    if not len(words.hash):
        return out
    out[:, 0] = np.diff(words.bounds)
    for column, table in ((1, _HEAD & ~IS_SPACE), (2, _SYMBOL), (7, _DIGIT), (8, _CAPITAL), (9, _MARK)):
        out[:, column] = per_text(table[data])

    feed = np.flatnonzero(data == 10)
    start = np.union1d(feed + 1, bounds[:-1])
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end -= data[end - 1] == 10
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(bounds, start, "right") - 1
    order, new = _sorted_keys(text, span_hashes(data, start, end))
    out[:, 5] = np.bincount(text, minlength=n_texts)
    out[:, 3] = np.bincount(text[order[~new]], minlength=n_texts)

    text = np.repeat(np.arange(n_texts), out[:, 0])
    order, new = _sorted_keys(text, words.hash)
    out[:, 6] = np.bincount(text[order[new]], minlength=n_texts)
    runs, inside = window_hashes(words, REPEAT_WINDOW)
    at = np.flatnonzero(inside)
    order, new = _sorted_keys(text[at], runs[at])
    single = new & np.append(new[1:], True)
    again = at[order[~single]]
    change = np.zeros(len(runs) + REPEAT_WINDOW, np.int64)
    change[again] += 1
    change[again + REPEAT_WINDOW] -= 1
    out[:, 4] = per_text(np.cumsum(change)[:len(runs)] > 0, words.bounds)
    return out


def model_features(counts: np.ndarray) -> np.ndarray:
    """Ratios of the counts, in the order of ``FEATURES``."""
    c = dict(zip(COUNTS, counts.astype(float).T))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([c["n_words"], c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_words"] / lines, c["n_distinct_words"] / words,
                     c["n_digits"] / chars, c["n_capitals"] / chars, c["n_marks"] / words], axis=1)


class Forest(NamedTuple):
    """Complete trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``; leaves have values.

    A row goes right where its feature exceeds the threshold; an unsplit node has the threshold infinity.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Probability that each row is of good quality."""
    margin = np.full(len(x), forest.start)
    row = np.arange(len(x))
    n_inner = forest.feature.shape[1] if forest.feature.size else 0
    for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
        node = np.zeros(len(x), np.int64)
        while node.size and node[0] < n_inner:
            node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
        margin += leaf[node - n_inner]
    return 1 / (1 + np.exp(-margin))


def fit_forest(x: np.ndarray, good: np.ndarray, directions: list[int], n_trees: int = 60, depth: int = 4,
               rate: float = 0.2, ridge: float = 1.0, min_rows: int = 10, n_bins: int = 64) -> Forest:
    """Boost trees on the logistic loss; where a direction is set, every split and all below it respect it."""
    good = np.asarray(good, float)
    total, positive = len(good), good.sum()
    start = float(np.log((positive + 1) / (total - positive + 1)))
    n_inner = 2**depth - 1
    empty = np.zeros((0, n_inner))
    if not 0 < positive < total:
        return Forest(empty.astype(int), empty, np.zeros((0, n_inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    features, thresholds, leaves = [], [], []
    margin = np.full(total, start)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = good - p, p * (1 - p)
        node = np.zeros(total, np.int64)
        low, high = np.full(2 * n_inner + 1, -np.inf), np.full(2 * n_inner + 1, np.inf)
        feature, threshold = np.zeros(n_inner, int), np.full(n_inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            middle, way = np.zeros(width), np.zeros(width, int)
            for f, own in enumerate(bins):
                size = len(edges[f]) + 1
                key = (node - first) * size + own
                g, h, n = (np.cumsum(np.bincount(key, w, minlength=width * size).reshape(width, size), axis=1)
                           for w in (slope, bend, None))
                left_g, left_h, left_n = g[:, :-1], h[:, :-1], n[:, :-1]
                all_g, all_h, all_n = g[:, -1:], h[:, -1:], n[:, -1:]
                bounds = low[first:first + width, None], high[first:first + width, None]
                parts = ((left_g, left_h), (all_g - left_g, all_h - left_h), (all_g, all_h))
                left, right, whole = (np.clip(a / (b + ridge), *bounds) for a, b in parts)
                value = [2 * a * v - (b + ridge) * v**2 for (a, b), v in zip(parts, (left, right, whole))]
                gain = value[0] + value[1] - value[2]
                allowed = (left_n >= min_rows) & (all_n - left_n >= min_rows) & (directions[f] * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                at = np.arange(width)
                better = gain[at, cut] > best
                best[better] = gain[at, cut][better]
                feature[first:first + width][better] = f
                threshold[first:first + width][better] = edges[f][cut[better]]
                middle[better] = ((left + right) / 2)[at, cut][better]
                way[better] = directions[f]
            inner = np.arange(first, first + width)
            for child, side in ((2 * inner + 1, 1), (2 * inner + 2, -1)):
                low[child], high[child] = low[inner], high[inner]
                capped, raised = way == side, way == -side
                high[child[capped]] = np.minimum(high[child[capped]], middle[capped])
                low[child[raised]] = np.maximum(low[child[raised]], middle[raised])
            node = 2 * node + 1 + (x[np.arange(total), feature[node]] > threshold[node])
        own = node - n_inner
        g, h = (np.bincount(own, w, minlength=n_inner + 1) for w in (slope, bend))
        leaf = rate * np.clip(g / (h + ridge), low[n_inner:], high[n_inner:])
        margin += leaf[own]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), start)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs``; null and empty texts count nothing."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(text: pa.Array) -> pa.Array:
        parts = [text_statistics(piece) for piece in text_slices(text)] or [np.zeros((0, len(COUNTS)), np.int64)]
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts).T], names=list(COUNTS))

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def train(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit the trees on at most ``max_rows`` labelled documents, drawn by a hash of the id.

    Of several labels the lowest counts; null labels and ids are ignored.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = (statistics.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    counts = np.stack([sample[name].to_numpy() for name in COUNTS], axis=1)
    return fit_forest(model_features(counts), sample["quality"].to_numpy() > 0, list(FEATURES.values()))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    ``base_failed``: under ten words, or over a fifth of the words repeated.
    ``kept``: not so, and the trees give at least 0.5.  Null and empty texts
    fail; repeated rows are judged alike; other columns are ignored; without
    labels the limits alone decide.  The statistics are written to the shared
    folder first, since training and judging both read them.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "statistics")
    document_statistics(docs).write.parquet(path)
    statistics = spark.read.parquet(path)
    forest = spark.sparkContext.broadcast(train(statistics, labels))

    @F.arrow_udf("boolean")
    def is_good(*columns: pa.Array) -> pa.Array:
        counts = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)
        return pa.array(predict(forest.value, model_features(counts)) >= 0.5)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (statistics.withColumn("good", is_good(*COUNTS))
            .select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & F.col("good")).alias("kept")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document with trees trained on the labelled ones."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
