"""Exact Jaccard join of documents on their word shingles, and near-duplicate removal built on it.

Documents with equal sets are joined into classes first.  The rest is an
index join that uses relations between sets twice:

* Index lists are skipped by position.  Each class is indexed by the first
  few of its shingles in one global order, rare ones first.  Of two similar
  sets the smaller one has their first common shingle within an inner block
  of positions, so outer blocks are never compared with each other; sizes and
  positions then bound the possible overlap.
* Answers are derived from those of a similar set.  Each class is first
  compared with one leader, which alike classes share.  Two classes whose differences from their
  common leader are known need no comparison when the differences already
  decide; and classes that are connected are never compared at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.marks import collect_marks, is_marked, slot_of
from postlens.llm.textscan import distinct_within, mix, scan_words, shingle_hashes, text_slices
from postlens.session import scratch_dir, ship_package

N_FREQUENT = 1 << 16
_COUNTED = 1 << 22
_LOCAL_COUNT = 4
_SKETCH = 4
_LONG_SET = 512
#: Members of an index list up to which its pairs are formed within one row.
_SHORT_LIST = 128
_MARK_BITS = 23
_SHINGLE_BITS = 27


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Shingles that very many documents hold, the most frequent last.

    They only settle the order in which shingles are indexed, which decides
    the cost and never the result; so each task reports just the shingles
    that it meets repeatedly, and the list has a fixed length.
    """
    def count(batches):
        held, n_held = [], 0

        def report():
            values, n = np.unique(np.concatenate(held), return_counts=True)
            often = np.flatnonzero(n >= _LOCAL_COUNT)
            often = often[np.argsort(-n[often], kind="stable")[:N_FREQUENT]]
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often])],
                                              ["shingle", "n"])

        for batch in batches:
            for piece in text_slices(batch.column(0)):
                held.append(distinct_within(*shingle_hashes(scan_words(piece), size))[0])
                n_held += len(held[-1])
                if n_held >= _COUNTED:
                    yield report()
                    held, n_held = [], 0
        if held:
            yield report()

    rows = (texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(N_FREQUENT).toArrow())
    return rows["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def _ordered_sets(piece, size: int, frequent: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as numbers in the global order, ascending, and the texts' bounds."""
    shingles, bounds = shingle_hashes(scan_words(piece), size)
    keys = shingles >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        hit = frequent[at] == shingles
        keys[hit] = np.uint64(1 << 63) + rank[at[hit]]
    return distinct_within(keys, bounds)


def describe_sets(texts: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """For each row: its set's size, two fingerprints, parity sketches, and the shingles to index it by.

    A parity sketch tells which slots hold an odd number of elements.  That
    of long sets is soon half full and decides nothing, so they have a wide
    one too, with at least one bit for two elements.
    """
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64)))

    @F.arrow_udf("n bigint, fp1 bigint, fp2 bigint, sketch array<bigint>, wide array<bigint>, prefix array<bigint>")
    def describe(column: pa.Array) -> pa.Array:
        parts = []
        for piece in text_slices(column):
            keys, bounds = _ordered_sets(piece, size, *shared.value)
            n, n_texts = np.diff(bounds), len(bounds) - 1
            text = np.repeat(np.arange(n_texts), n)
            hashed = mix(keys)
            fingerprints = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)])[bounds])
                            for h in (hashed, mix(hashed ^ np.uint64(0x5851F42D4C957F2D)))]
            odd = np.bincount(text * 64 * _SKETCH + (hashed & np.uint64(64 * _SKETCH - 1)).astype(np.int64),
                              minlength=n_texts * 64 * _SKETCH) & 1
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
            n_bits = np.where(n >= _LONG_SET, 1 << np.log2(np.maximum(n, 1)).astype(np.int64), 0)
            ends = np.cumsum(n_bits)
            in_long = n_bits[text] > 0
            slots = (ends - n_bits)[text[in_long]] + (hashed[in_long].astype(np.int64) & (n_bits[text[in_long]] - 1))
            wide = np.packbits((np.bincount(slots, minlength=int(n_bits.sum())) & 1).astype(np.uint8)).view(np.int64)
            length = n - (percent * n + 99) // 100 + (n > 0)
            inside = np.arange(len(keys)) - bounds[text] < length[text]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n), *(pa.array(f.view(np.int64)) for f in fingerprints),
                 pa.ListArray.from_arrays(pa.array(np.arange(n_texts + 1) * _SKETCH, pa.int32()), pa.array(sketch)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends // 64]), pa.int32()), pa.array(wide)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()),
                                          pa.array(keys[inside].view(np.int64)))],
                names=["n", "fp1", "fp2", "sketch", "wide", "prefix"]))
        return pa.concat_arrays(parts) if parts else pa.array([], describe_type)

    describe_type = pa.struct([("n", pa.int64()), ("fp1", pa.int64()), ("fp2", pa.int64()),
                               ("sketch", pa.list_(pa.int64())), ("wide", pa.list_(pa.int64())), ("prefix", pa.list_(pa.int64()))])
    return texts.withColumn("set", describe("text")).drop("text").select("*", "set.*").drop("set")


def full_sets(rows: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``row, shingles`` with the whole sets of those ``rows`` whose numbers are in ``wanted``, and of a few others.

    Texts are scanned where they lie and never shuffled: a bitmap of fixed
    size marks the wanted rows; others that share a bit with them come along.
    """
    marks = collect_marks(wanted.select(slot_of(wanted.columns[0], _MARK_BITS)), _MARK_BITS)
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def scan(batches):
        for batch in batches:
            chosen = pa.array(np.flatnonzero(is_marked(shared.value, batch.column("slot").to_numpy())))
            texts, numbers = batch.column("text").take(chosen), batch.column("row").take(chosen)
            for piece in text_slices(texts):
                own, bounds = distinct_within(*shingle_hashes(scan_words(piece), size))
                yield pa.RecordBatch.from_arrays(
                    [numbers.slice(piece.row, len(bounds) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own.view(np.int64)))],
                    ["row", "shingles"])

    return (rows.select("row", slot_of("row", _MARK_BITS).alias("slot"), "text")
            .mapInArrow(scan, "row bigint, shingles array<bigint>"))


def _max_difference(percent: int) -> Column:
    """The most elements in which linked sets of sizes ``x.n`` and ``y.n`` differ."""
    total = F.col("x.n") + F.col("y.n")
    return total - 2 * F.ceil(percent * total / F.lit(100 + percent))


def _alike(percent: int) -> Column:
    """Whether parity sketches leave a link possible: their differing bits never outnumber the differing elements."""
    bits = sum((F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(_SKETCH)), F.lit(0))
    return bits <= _max_difference(percent)


def _may_link(percent: int) -> Column:
    """Whether sizes and positions of a common shingle leave a link possible; ``x`` is the smaller set (equal sizes: either)."""
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / F.lit(100 + percent))
    return ((F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos")) >= least)
            & (F.col("x.n") <= F.col("y.n")) & (100 * F.col("x.n") >= percent * F.col("y.n")))


def _not_ruled_out(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sketches leave a link possible.

    A wide sketch of twice the other's length is folded first: the parities of its
    halves together are those of a sketch half as long.  Other lengths rule nothing out.
    """
    x, y = (classes.select(F.col("node").alias(side), F.struct("n", "sketch", "wide").alias(name)) for side, name in (("a", "x"), ("b", "y")))

    def folded(own: str, other: str) -> Column:
        half = F.size(other)
        return F.when((half > 0) & (F.size(own) == 2 * half), F.zip_with(
            F.slice(own, 1, half), F.slice(own, half + 1, half), lambda v, w: v.bitwiseXOR(w))).otherwise(F.col(own))

    bits = F.aggregate(F.zip_with(folded("x.wide", "y.wide"), folded("y.wide", "x.wide"), lambda v, w: F.bit_count(v.bitwiseXOR(w))),
                       F.lit(0), lambda total, n: total + n)
    return (pairs.join(x, "a").join(y, "b").where(_alike(percent) & F.coalesce(bits <= _max_difference(percent), F.lit(True)))
            .select("a", "b"))


def _verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The written class pairs ``a, b`` with the number of elements in which they differ, and whether they link.

    Sets go straight from the scan into the joins.  Spark knows the size of
    written pairs, so while they are few the sets of ``a`` meet them unshuffled.
    """
    of_a, of_b = (full_sets(rows, pairs.select(side), size).select(F.col("row").alias(side), F.col("shingles").alias(f"of_{side}"))
                  for side in ("a", "b"))
    joined = pairs.select("a", "b").join(of_a, "a").join(of_b, "b")
    common, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    return (joined.select("a", "b", common.alias("common"), total.alias("total"))
            .select("a", "b", (F.col("total") - 2 * F.col("common")).alias("differ"),
                    (100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).alias("linked")))


def join_similar(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, first_row`` of written ``rows`` (``row``, ``doc_id``, ``text``).

    Rows link when their sets' intersection is at least ``percent`` of their
    union.  ``component_id`` is the smallest id that links reach,
    ``first_row`` the row to keep of each component.
    """
    spark = rows.sparkSession
    ship_package(spark)
    path = scratch_dir(spark, "similar-sets")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    described = written(describe_sets(rows.select("row", "doc_id", "text"), size, percent,
                                      frequent_shingles(rows, size)), "described")
    key = ["n", "fp1", "fp2"]
    classes = written(described.where("n > 0").groupBy(*key).agg(
        F.min("row").alias("node"), F.min("doc_id").alias("least_id"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
        F.min_by(F.struct("sketch", "wide", "prefix"), "row").alias("s")).select("*", "s.*").drop("s"), "classes")

    entries = classes.select("node", "n", F.posexplode("prefix").alias("pos", "shingle"))
    # Most shingles belong to one class only; a bitmap of the others keeps those rows out of all further shuffles.
    several = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    marks = spark.sparkContext.broadcast(collect_marks(several.select(slot_of("shingle", _SHINGLE_BITS)), _SHINGLE_BITS))

    @F.arrow_udf("boolean")
    def is_shared(slot: pa.Array) -> pa.Array:
        return pa.array(is_marked(marks.value, slot.to_numpy()))

    entries = entries.where(is_shared(slot_of("shingle", _SHINGLE_BITS)))
    lists = (entries.groupBy("shingle").agg(F.count("*").alias("length"), F.min(F.struct("pos", "n", "node")).alias("leader"))
             .where("length > 1"))
    entries = written(entries.join(lists.select("shingle", "leader"), "shingle")
                      .join(classes.select("node", "sketch"), "node"), "entries")

    # First, every class against one leader of its lists: that which most classes meet, so that alike classes share it.
    own, leader = F.struct("n", "pos"), F.struct("leader.n", "leader.pos")
    faced = (entries.where("node <> leader.node")
             .select(F.when(F.col("n") <= F.col("leader.n"), own).otherwise(leader).alias("x"),
                     F.when(F.col("n") <= F.col("leader.n"), leader).otherwise(own).alias("y"), "node",
                     F.col("leader.node").alias("leader")))
    faced = faced.where(_may_link(percent)).select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    faced = written(_not_ruled_out(faced, classes, percent), "faced")
    followers = faced.groupBy("b").agg(F.count("*").alias("followers"))
    chosen = written(faced.join(followers, "b").groupBy("a").agg(F.max(F.struct("followers", "b"))["b"].alias("b")), "chosen")
    answers = written(_verified(chosen, rows, size, percent), "answers")
    links = answers.where("linked").select("a", "b")
    roots = connected_components(links)

    # Next, the other leaders of a class, where they are not connected with it by now.
    of_a, of_b = (roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")) for side in ("a", "b"))
    others = written(faced.join(chosen, ["a", "b"], "left_anti").join(of_a, "a", "left").join(of_b, "b", "left")
                     .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"), "others")
    if not others.isEmpty():
        more = written(_verified(others, rows, size, percent), "more-answers")
        roots = connected_components(links.union(more.where("linked").select("a", "b")))

    # Then what is left: pairs of a list whose classes are not connected yet.
    known = answers.select(F.col("a").alias("node"), F.struct("differ", "b").alias("answer"))
    placed = (entries.join(roots, "node", "left").join(known, "node", "left")
              .select("shingle", "node", "n", "pos", "sketch", F.coalesce("root", "node").alias("root"), "answer"))
    sizes = placed.groupBy("shingle", "root").agg(F.count("*").alias("members"))
    open_lists = written(sizes.groupBy("shingle").agg(
        F.count("*").alias("roots"), F.max(F.struct("members", "root")).alias("main"), F.sum("members").alias("length"))
        .where("roots > 1").select("shingle", F.col("main.root").alias("main"), "length"), "open-lists")

    def is_inner(n: str, pos: str) -> Column:
        return F.col(pos) <= F.col(n) - F.ceil(2 * percent * F.col(n) / F.lit(100 + percent))

    same = F.col("x.answer.b") == F.col("y.answer.b")
    near = F.col("x.answer.differ") + F.col("y.answer.differ") <= _max_difference(percent)
    apart = F.abs(F.col("x.answer.differ") - F.col("y.answer.differ")) > _max_difference(percent)

    def unconnected(pairs: DataFrame) -> DataFrame:
        return (pairs.where((F.col("x.root") != F.col("y.root")) & _may_link(percent) & _alike(percent)
                            & ~F.coalesce(same & apart, F.lit(False)))
                .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"),
                        F.coalesce(same & near, F.lit(False)).alias("derived")))

    def met(x: DataFrame, y: DataFrame) -> DataFrame:
        return unconnected(x.alias("x").join(y.alias("y"), F.col("x.shingle") == F.col("y.shingle")))

    # Members of a short list travel once and meet in its row; those of long lists are joined, so no row grows with them.
    short = (placed.join(open_lists.where(F.col("length") <= _SHORT_LIST).select("shingle"), "shingle").groupBy("shingle")
             .agg(F.collect_list(F.struct("node", "n", "pos", "sketch", "root", "answer")).alias("members")))
    short = (short.select("members", F.explode("members").alias("x")).where(is_inner("x.n", "x.pos"))
             .select("x", F.explode("members").alias("y")))
    long_lists = written(open_lists.where(F.col("length") > _SHORT_LIST).select("shingle", "main"), "long-lists")
    placed = written(placed.join(long_lists, "shingle"), "long-members")
    inner = placed.where(is_inner("n", "pos"))
    # The list's largest component is never set against itself: one side always stands outside of it.
    rest = written(unconnected(short).union(met(inner.where("root <> main"), placed))
                   .union(met(inner.where("root = main"), placed.where("root <> main"))).distinct(), "rest")
    if not rest.isEmpty():
        unsure = written(_not_ruled_out(rest.where("not derived").select("a", "b"), classes, percent), "unsure")
        more = _verified(unsure, rows, size, percent).where("linked").select("a", "b")
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
                                     .union(rest.where("derived").select("a", "b")).union(more))

    reached = classes.join(roots, "node")
    groups = reached.groupBy("root").agg(F.min("least_id").alias("component_id"), F.min("first").alias("first"))
    resolved = (classes.select("node", *key, "least_id", "first").join(
        roots.join(groups, "root").select("node", "component_id", F.col("first").alias("group_first")), "node", "left")
        .select(*key, F.coalesce("component_id", "least_id").alias("component_id"),
                F.coalesce("group_first", "first")["row"].alias("first_row")))
    return (described.select("row", "doc_id", *key).join(resolved, key, "left")
            .select("row", "doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("first_row", "row").alias("first_row")))


def number_rows(docs: DataFrame) -> DataFrame:
    """Write ``docs`` with a number for each row: ``row`` and all columns together as ``document``."""
    path = scratch_dir(docs.sparkSession, "numbered")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def link_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A set holds a whole text's distinct runs of ``size`` lower-cased (A-Z)
    words.  Texts without words, nulls included, have an empty set and link
    with nothing.  Rows that share an id are linked by their own texts; a
    null id never names a component unless no other id is in it.  Other
    columns are ignored; an empty table gives no rows.
    """
    rows = number_rows(docs.select("doc_id", "text")).select("row", "document.*")
    return join_similar(rows, size, percent).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of linked texts, that with the smallest ``doc_id``; all columns kept.

    Rows whose text has no words are never duplicates and stay.
    """
    numbered = number_rows(docs)
    joined = join_similar(numbered.select("row", "document.doc_id", "document.text"), size, percent)
    return (numbered.join(joined.where("row = first_row").select("row"), "row", "left_semi")
            .select("document.*"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word shingles overlap by nine tenths."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
