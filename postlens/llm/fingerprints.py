"""Document fingerprints from the least probable stretches of a text.

Every byte window has an entropy.  The rarer that entropy is in the corpus,
the better the window tells texts apart; the rarest window of each
neighbourhood becomes a feature.  Features fill a chain of small Bloom
filters, and two texts are alike as far as their filters share more bits than
chance would give them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textscan import TextSlice, span_hashes, text_slices
from postlens.session import ship_package

#: Bytes of a window, windows of a neighbourhood, and neighbourhoods that a window must lead to become a feature.
WINDOW = 16
NEIGHBOURS = 32
MIN_LEADS = 8
#: Steps in which entropies are told apart.
LEVELS = 512
#: Bits of a Bloom filter, bits set by a feature, and features in a filter before the next one is chained.
FILTER_BITS = 2048
FEATURE_BITS = 5
FILTER_FEATURES = 160
#: Documents that one task puts in order at a time, on average.
ORDERED_TOGETHER = 4096

_GAP = WINDOW + NEIGHBOURS
_count = np.arange(WINDOW + 1)
#: n log2 n for n equal bytes in a window, in whole 1024ths so that running sums stay exact.
_ORDER = np.round(1024 * _count * np.log2(np.maximum(_count, 1))).astype(np.int64)
_STEP = np.diff(_ORDER, prepend=0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy of the window from each byte on, from 0 to ``LEVELS - 1``.

    A window's sum over its different bytes changes by two terms as it moves:
    how often the leaving byte stands in it, and how often the entering one.
    """
    after = np.zeros(len(data), np.uint8)
    before = np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        after[:-lag] += same
        before[lag:] += same
    change = _STEP[before[WINDOW:] + 1] - _STEP[after[:-WINDOW] + 1]
    first = _ORDER[np.bincount(data[:WINDOW])].sum()
    ordered = first + np.concatenate([[0], np.cumsum(change)])
    return (_ORDER[-1] - ordered) * (LEVELS - 1) // _ORDER[-1]


def _spaced(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a slice with gaps around them, their starts, and which bytes begin a window inside a text."""
    sizes = np.diff(piece.bounds)
    starts = piece.bounds[:-1] + _GAP * np.arange(1, len(sizes) + 1)
    data = np.zeros(int(piece.bounds[-1]) + _GAP * (len(sizes) + 1), np.uint8)
    data[np.arange(len(piece.data)) + np.repeat(starts - piece.bounds[:-1], sizes)] = piece.data
    edges = np.zeros(len(data) + 1, np.int8)
    long_enough = sizes >= WINDOW
    edges[starts[long_enough]] = 1
    edges[(starts + sizes - WINDOW + 1)[long_enough]] = -1
    return data, starts, np.cumsum(edges)[:len(data) - WINDOW + 1] > 0


def count_levels(texts: pa.Array) -> np.ndarray:
    """Windows of each entropy level in the texts."""
    total = np.zeros(LEVELS, np.int64)
    for piece in text_slices(texts):
        data, _, inside = _spaced(piece)
        total += np.bincount(entropy_levels(data)[inside], minlength=LEVELS)
    return total


def rank_levels(windows: np.ndarray) -> np.ndarray:
    """Rank of every entropy level, 0 for the one that the fewest windows have."""
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return ranks


def find_features(piece: TextSlice, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every feature, in text order; a text shorter than a window is its own feature."""
    data, starts, inside = _spaced(piece)
    key = np.where(inside, ranks[entropy_levels(data)], LEVELS) << 40 | np.arange(len(inside))
    span = 1
    while span < NEIGHBOURS:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    # The leading window of successive neighbourhoods never moves back, so its leads stand side by side.
    change = np.flatnonzero(np.diff(key, prepend=-1))
    leads = np.diff(change, append=len(key))
    best = key[change]
    at = best[(leads >= MIN_LEADS) & (best >> 40 < LEVELS)] & (1 << 40) - 1
    sizes = np.diff(piece.bounds)
    short = (sizes > 0) & (sizes < WINDOW)
    begin = np.concatenate([at, starts[short]])
    end = np.concatenate([at + WINDOW, (starts + sizes)[short]])
    text = np.searchsorted(starts, begin, "right") - 1
    hashes = span_hashes(data, begin, end)
    order = np.lexsort([hashes, text])
    again = (np.diff(text[order], prepend=-1) == 0) & (np.diff(hashes[order], prepend=np.uint64(0)) == 0)
    first = np.sort(order[~again])
    first = first[np.argsort(begin[first])]
    return text[first], hashes[first]


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    """The chained filters of every text in base64; empty for null and empty texts."""
    found = []
    for piece in text_slices(texts):
        text, hashes = find_features(piece, ranks)
        n_features = np.bincount(text, minlength=len(piece.bounds) - 1)
        n_filters = -(-n_features // FILTER_FEATURES)
        upto = np.cumsum(n_filters)
        place = np.arange(len(text)) - (np.cumsum(n_features) - n_features)[text]
        filters = (upto - n_filters)[text] + place // FILTER_FEATURES
        bits = np.zeros((int(n_filters.sum()), FILTER_BITS), bool)
        for number in range(FEATURE_BITS):
            bits[filters, (hashes >> np.uint64(11 * number)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        found += [base64.b64encode(packed[end - n:end]).decode() for n, end in zip(n_filters, upto)]
    return pa.array(found, pa.string())


def likeness(one: str, other: str) -> float:
    """How much of the smaller fingerprint the other holds, from 0 for no more than chance to 1."""
    if one == other:
        return 1.0
    small, large = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64)
                    for x in sorted((one, other), key=lambda x: (len(x), x)))
    if not len(small):
        return 0.0
    sizes = np.bitwise_count(large).sum(1, dtype=np.int64)
    total = shared = 0.0
    for bits in small:
        size = int(np.bitwise_count(bits).sum())
        chance = size * sizes / FILTER_BITS
        excess = np.bitwise_count(large & bits).sum(1) - chance
        shared += size * max(0.0, float((excess / (np.minimum(size, sizes) - chance)).max()))
        total += size
    return shared / total


def corpus_ranks(docs: DataFrame) -> np.ndarray:
    """Ranks of the entropy levels by their windows in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count_levels(batch["text"]) for batch in batches), np.zeros(LEVELS, np.int64))
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "n": total})

    windows = np.zeros(LEVELS, np.int64)
    for level, n in docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        windows[level] = n
    return rank_levels(windows)


def order_in_parts(docs: DataFrame) -> DataFrame:
    """``docs`` dealt to tasks in parts of successive ids, each sorted by ``part, is_end, doc_id``.

    The first row of each part also ends the part before, marked by
    ``is_end``, and the very first row ends the last part.  So every row but
    these ends is followed by its successor, and texts are shuffled once.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    ids = docs.select(at.alias("at"))
    n_parts = max(1, ids.count() // ORDERED_TOGETHER)
    starts = np.sort([first for _, first in ids.repartitionByRange(n_parts, "at").groupBy(F.spark_partition_id())
                      .agg(F.min("at")).collect()]).astype(np.int64)

    def find_part(at: pa.Array) -> pa.Array:
        part = np.searchsorted(starts, np.asarray(at), "right") - 1
        return pa.StructArray.from_arrays([pa.array(part), pa.array(starts[part] == np.asarray(at))],
                                          names=["number", "is_first"])

    place = F.arrow_udf(find_part, "number long, is_first boolean")(at)
    return (docs.select("*", at.alias("at"), place.alias("place"))
            .withColumn("is_end", F.explode(F.expr("if(place.is_first, array(false, true), array(false))")))
            .withColumn("part", F.expr(f"pmod(place.number - int(is_end), {max(1, len(starts))})"))
            .repartition("part").sortWithinPartitions("part", "is_end", "at", F.xxhash64("text")))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprint_edits(docs: DataFrame, ranks: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of all texts and of an edited form of each, with their likeness.

    The edited text has its second half replaced by as much of the start of
    the next document in ascending ``doc_id``; the last document takes the
    first one.  ``near_edited`` and ``near_next`` compare a text with its
    edited form and with the next text.  ``ranks`` keeps fingerprints
    comparable from run to run; without it they come from ``docs``.  Null
    texts count as empty, null ids come first, rows of one id follow each
    other in a fixed order, other columns are ignored, and an empty table
    gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(corpus_ranks(docs) if ranks is None else ranks)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            prints = fingerprints(batch["text"], shared.value)
            rows = held + list(zip(*(column.to_pylist() for column in (batch["doc_id"], batch["is_end"], batch["text"], prints))))
            held = rows[-1:]
            pairs = [(row, following) for row, following in zip(rows, rows[1:]) if not row[1]]
            halves = [len(row[2]) // 2 for row, _ in pairs]
            edited = [row[2][:len(row[2]) - half] + following[2][:half] for (row, following), half in zip(pairs, halves)]
            edited_prints = fingerprints(pa.array(edited, pa.large_string()), shared.value).to_pylist()
            found = [(row[0], len(row[2]), hashlib.sha256(text.encode()).hexdigest(), row[3], edited_print,
                      likeness(row[3], edited_print), likeness(row[3], following[3]))
                     for (row, following), text, edited_print in zip(pairs, edited, edited_prints)]
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                              zip(zip(*found) if found else [()] * len(_RESULT), _RESULT)], schema=_RESULT)

    return order_in_parts(docs).select("doc_id", "is_end", "text").mapInArrow(
        walk, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, and their likeness to an edited text and to the next document."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
