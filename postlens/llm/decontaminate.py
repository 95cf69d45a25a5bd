"""Benchmark decontamination: find benchmark passages in training texts, word substitutions included.

Spaced-seed hashing: a mask looks at six words of a window and ignores the
others.  Equal masked hashes of a benchmark item and a training text give an
alignment of the two, which is then compared word by word.  The two masks
together hit every 13-word passage with at most two replaced words, wherever
the replacements stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textscan import TextSlice, Words, mix, scan_words, text_slices
from postlens.session import ship_package

MASKS = ((0, 1, 2, 5, 7, 8), (0, 1, 3, 5, 6, 9))
WINDOW = 13
NEEDED = 11
SHORTEST_ITEM = 10
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 20
_FACTOR = mix(np.arange(1, 7, dtype=np.uint64)) | np.uint64(1)

OVERLAP_SCHEMA = "doc_id bigint, item_id bigint, item_words int, matched_words int, first_word int"


class SeedIndex(NamedTuple):
    """A block of benchmark items: their word hashes and, for each mask, sorted seeds with their places."""

    item: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _masked(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    count = max(0, len(hashes) - mask[-1])
    total = np.zeros(count, np.uint64)
    for place, offset in enumerate(mask):
        total += hashes[offset:offset + count] * _FACTOR[place]
    return mix(total)


def build_index(items: list[tuple[int, str]]) -> SeedIndex:
    """Index benchmark texts by their masked hashes; items under ten words are left out as chance matches."""
    ids, parts = [], []
    for piece in text_slices(pa.array([text for _, text in items], pa.string())):
        words = scan_words(piece)
        for k, (begin, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            if end - begin >= SHORTEST_ITEM:
                ids.append(items[piece.row + k][0])
                parts.append(words.hash[begin:end])
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
    hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    seeds = []
    for mask in MASKS:
        keys = _masked(hashes, mask)
        place = np.arange(len(keys))
        inside = place + mask[-1] < np.repeat(bounds[1:], np.diff(bounds))[:len(keys)]
        keys, place = keys[inside], place[inside]
        order = np.argsort(keys)
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[keys >> np.uint64(64 - _FILTER_BITS)] = True
        seeds.append((keys[order], place[order], present))
    return SeedIndex(np.array(ids, dtype=object), bounds, hashes, seeds)


def _alignments(words: Words, index: SeedIndex) -> np.ndarray:
    """Distinct (shift, item, text) of all seed hits; word ``i`` of the item faces word ``shift + i``."""
    found = []
    for mask, (keys, place, present) in zip(MASKS, index.seeds):
        hashes = _masked(words.hash, mask)
        at = np.flatnonzero(present[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], "right")
        count = high - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        each = np.repeat(np.arange(len(at)), count)
        own = place[low[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)]
        item = np.searchsorted(index.bounds, own, "right") - 1
        text = np.searchsorted(words.bounds, at[each], "right") - 1
        found.append(np.stack([at[each] - (own - index.bounds[item]), item, text], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def match_texts(piece: TextSlice, index: SeedIndex) -> list[tuple[int, int, int, int, int]]:
    """Verified overlaps of a slice: (row, item number, item words, matched words, first word).

    An overlap counts when some 13 aligned words hold at most two
    differences, or when a shorter item is found whole.  Of several
    alignments of one text and item the one with most equal words is kept.
    """
    words = scan_words(piece)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    if not len(index.hash) or not len(words.hash):
        return []
    for shift, item, text in _alignments(words, index).tolist():
        begin, end = index.bounds[item], index.bounds[item + 1]
        first, last = max(shift, words.bounds[text]), min(shift + end - begin, words.bounds[text + 1])
        window = min(WINDOW, end - begin)
        if last - first < window:
            continue
        equal = words.hash[first:last] == index.hash[begin + first - shift:begin + last - shift]
        total = np.concatenate([[0], np.cumsum(equal)])
        if (total[window:] - total[:-window]).max() >= (NEEDED if window == WINDOW else window):
            result = (int(total[-1]), -int(first - words.bounds[text]), int(end - begin))
            best[text, item] = max(best.get((text, item), result), result)
    return [(piece.row + text, item, n, matched, -at) for (text, item), (matched, at, n) in sorted(best.items())]


def index_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[SeedIndex]:
    """Benchmark items as indexes of bounded size, so that each may be broadcast."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text.split())
        if size >= block_words:
            yield build_index(block)
            block, size = [], 0
    if block:
        yield build_index(block)


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a training text and a benchmark item that overlap.

    Returns ``doc_id, item_id, item_words, matched_words, first_word`` (the
    text's word where the passage starts).  Texts are lower-cased (A-Z) and
    read whole.  Null and empty texts overlap with nothing; repeated rows are
    judged one by one; an empty table on either side gives no rows.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def scan(index):
        def run(batches):
            for batch in batches:
                for piece in text_slices(batch.column("text")):
                    found = match_texts(piece, index.value)
                    if found:
                        row, item, n, matched, at = map(np.array, zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(row)), pa.array(index.value.item[item], pa.int64()),
                             pa.array(n, pa.int32()), pa.array(matched, pa.int32()), pa.array(at, pa.int32())],
                            ["doc_id", "item_id", "item_words", "matched_words", "first_word"])
        return run

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    parts = [texts.mapInArrow(scan(spark.sparkContext.broadcast(index)), OVERLAP_SCHEMA)
             for index in index_blocks(benchmark)]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], OVERLAP_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text overlaps with no benchmark item, all columns kept."""
    spark = docs.sparkSession
    ship_package(spark)

    def clean_flag(index):
        @F.arrow_udf("boolean")
        def is_clean(text: pa.Array) -> pa.Array:
            clean = np.ones(len(text), bool)
            for piece in text_slices(text):
                clean[[found[0] for found in match_texts(piece, index.value)]] = False
            return pa.array(clean)
        return is_clean

    for index in index_blocks(benchmark):
        docs = docs.where(clean_flag(spark.sparkContext.broadcast(index))(docs["text"]))
    return docs


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items."""
    return find_overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
