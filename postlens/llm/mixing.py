"""Mix sources to target weights by Pfair scheduling.

Each source is cut into blocks of equally many rows.  A source of weight
``w`` may place its block ``k`` from slot ``floor(k / w)`` on and must have
placed it by slot ``ceil((k + 1) / w)``; taking the earliest deadline first
keeps every source within one block of its target share at every slot.  When
a source runs out, a new phase begins with the weights of the others.

What comes next depends only on the blocks placed so far.  So the plan keeps
their numbers at the start of each stretch of ``STRETCH`` slots, and the tasks
work out the slots of the stretches that they need.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from postlens.session import scratch_dir, ship_package

STRETCH = 4096
BLOCK_ROWS = 64
_TIE_BITS = 20


def next_sources(shares: list[float], placed: list[int], left: list[int], n_slots: int) -> list[int]:
    """The sources of the next ``n_slots`` slots, or of fewer if one runs out of its ``left`` blocks.

    ``placed`` and ``left`` count the blocks of each source in this phase and
    are brought up to date; sources with a share of 0 take no part.
    """
    slot = sum(placed)
    waiting = [(int(k / w), s) for s, (w, k) in enumerate(zip(shares, placed)) if w]
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    order = []
    for now in range(slot, slot + n_slots):
        while waiting and (waiting[0][0] <= now or not ready):
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-int(-(placed[s] + 1) / shares[s] // 1), s))
        s = heapq.heappop(ready)[1]
        order.append(s)
        placed[s] += 1
        left[s] -= 1
        if not left[s]:
            break
        heapq.heappush(waiting, (int(placed[s] / shares[s]), s))
    return order


class Plan:
    """Where each block goes: the state at the start of each stretch, from which its slots follow."""

    def __init__(self, n_blocks: list[int], weights: list[float], stretch: int = STRETCH):
        self.stretch, self.shares, self.states = stretch, [], []
        left, done, slot = list(n_blocks), [], []
        while any(left):
            total = sum(w for w, n in zip(weights, left) if n)
            self.shares.append([w / total if n else 0.0 for w, n in zip(weights, left)])
            placed = [0] * len(left)
            while all(n or not w for w, n in zip(self.shares[-1], left)):
                done.append([n - m for n, m in zip(n_blocks, left)])
                slot.append(sum(done[-1]))
                self.states.append((len(self.shares) - 1, np.array(placed), np.array(left)))
                next_sources(self.shares[-1], placed, left, stretch)
        self.first_block, self.first_slot = np.array(done).T, slot

    def slots(self, source: int, blocks: np.ndarray) -> np.ndarray:
        """The slots of some blocks of a source."""
        found = np.zeros(len(blocks), np.int64)
        stretches = np.searchsorted(self.first_block[source], blocks, "right") - 1
        for number in np.unique(stretches):
            phase, placed, left = self.states[number]
            order = np.array(next_sources(self.shares[phase], placed.tolist(), left.tolist(), self.stretch))
            inside = stretches == number
            found[inside] = self.first_slot[number] + np.flatnonzero(order == source)[blocks[inside] - self.first_block[source][number]]
        return found


@F.arrow_udf(LongType())
def _number_in_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Count the rows of each source from 0 on within a partition."""
    seen: dict = {}
    for source in batches:
        coded = source.dictionary_encode(null_encoding="encode")
        codes = coded.indices.to_numpy(zero_copy_only=False)
        number = np.zeros(len(codes), np.int64)
        for code, name in enumerate(coded.dictionary.to_pylist()):
            at = np.flatnonzero(codes == code)
            number[at] = seen.get(name, 0) + np.arange(len(at))
            seen[name] = seen.get(name, 0) + len(at)
        yield pa.array(number)


def place_rows(docs: DataFrame, weights: dict | None = None, flatten: float = 0.5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with a column ``__place`` that holds ``block`` and ``slot`` of each row in the mixed order.

    ``weights`` maps each source to its target weight; a source without one
    gets weight 1.  Without ``weights`` they are the sources' row counts to
    the power ``flatten``.  Rows are numbered within their partition first and
    written so, compressed; the counts of the partitions before then give
    each row's number in its source, so no source has to meet in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "numbered-sources")
    (docs.withColumn("__part", F.spark_partition_id()).withColumn("__number", _number_in_task(docs["source"]))
     .write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("source", "__part").agg(F.count("*").alias("n")).orderBy("__part").toArrow()
    names = sizes["source"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes, parts, n = names.indices.to_numpy(), sizes["__part"].to_numpy(), sizes["n"].to_numpy()
    sources = names.dictionary.to_pylist()
    starts, counts = [], []
    for code in range(len(sources)):
        own = codes == code
        counts.append(int(n[own].sum()))
        starts.append((parts[own], np.cumsum(n[own]) - n[own]))
    wanted = [float(c**flatten if weights is None else weights.get(s, 1.0)) for s, c in zip(sources, counts)]
    if any(w <= 0 for w in wanted):
        raise ValueError("target weights must be positive")
    plan = Plan([-(-c // block_rows) for c in counts], wanted)
    shared = spark.sparkContext.broadcast(({s: k for k, s in enumerate(sources)}, starts, plan))

    @F.arrow_udf("block bigint, slot bigint")
    def locate(source: pa.Array, part: pa.Array, number: pa.Array) -> pa.Array:
        code_of, starts, plan = shared.value
        coded = source.dictionary_encode(null_encoding="encode")
        codes, part, number = coded.indices.to_numpy(zero_copy_only=False), part.to_numpy(), number.to_numpy()
        block, slot = np.zeros((2, len(number)), np.int64)
        for code, name in enumerate(coded.dictionary.to_pylist()):
            at = np.flatnonzero(codes == code)
            own = code_of[name]
            parts, first = starts[own]
            block[at] = (first[np.searchsorted(parts, part[at])] + number[at]) // block_rows
            slot[at] = plan.slots(own, block[at])
        return pa.StructArray.from_arrays([pa.array(block), pa.array(slot)], names=["block", "slot"])

    return rows.withColumn("__place", locate("source", "__part", "__number")).drop("__part", "__number")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, block, slot, mix_position`` of every row of ``docs``; ascending positions give the mix.

    Every row is placed exactly once.  A null source is a source of its own,
    other columns are ignored, and an empty table gives no rows.
    """
    placed = place_rows(docs.select("doc_id", "source"), **options)
    return placed.select("doc_id", "source", "__place.block", "__place.slot", _position("__place.slot").alias("mix_position"))


def _position(slot: str) -> Column:
    return F.shiftleft(F.col(slot), _TIE_BITS) + F.pmod(F.xxhash64("doc_id", "source"), F.lit(1 << _TIE_BITS))


def add_mix_position(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the column ``mix_position``, which replaces one of that name."""
    return place_rows(docs, **options).withColumn("mix_position", _position("__place.slot")).drop("__place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in a mix that evens out source sizes."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
