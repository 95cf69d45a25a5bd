"""How far the sources of a language differ in their words, and by which words.

Every source gives each term of its language's vocabulary a smoothed share in
parts per billion.  Two sources are compared by their sorted (term id, share)
lists: a galloping intersection prices the terms that both use, those that
one of them uses, and those that neither does.  The lists are cut into
buckets of bounded length, so a task holds two short lists whatever the size
of the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.session import scratch_dir, ship_package

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms of a language in one bucket, on average, and distinct terms that a task counts before it hands them on.
BUCKET_TERMS = 1 << 14
HELD_TERMS = 400_000

#: A-Z become a-z; letters and all bytes of other alphabets stay; every other byte parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SCHEMA = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("n_docs", pa.int64())])


def count_terms(batches: Iterator[pa.RecordBatch], held_terms: int = HELD_TERMS) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, combined before the shuffle."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, n_docs) in counts.items():
            terms = pa.array(n, pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms, pa.array(n.values(), pa.int64()),
                       pa.array(map(n_docs.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)
        counts.clear()

    held = 0
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            terms = text.as_py().translate(_FOLD).split()
            n, n_docs = counts.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            n.update(terms)
            n_docs.update(set(terms))
            held += len(n)
            if held > held_terms:
                yield from flush()
                held = 0
    yield from flush()


def gallop(wanted: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Place of each of the sorted ``wanted`` in the sorted ``ids``, or -1.

    Strides over ``ids`` double while nothing wanted lies in them, and only
    the stretch where a stride ends is searched.
    """
    found = np.full(len(wanted), -1)
    done, at, stride = 0, 0, 64
    while done < len(wanted) and at < len(ids):
        end = min(at + stride, len(ids))
        upto = int(np.searchsorted(wanted, ids[end - 1], "right"))
        if upto > done:
            place = at + np.searchsorted(ids[at:end], wanted[done:upto])
            hit = ids[place] == wanted[done:upto]
            found[done:upto][hit] = place[hit]
            done = upto
        at, stride = end, stride * 2
    return found


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Price of a term with the shares ``p`` and ``q``, at most a billion each: exact in 64 bits."""
    return (p - q) ** 2 // (p + q)


def price_lists(ids_a: np.ndarray, shares_a: np.ndarray, rest_a: int,
                ids_b: np.ndarray, shares_b: np.ndarray, rest_b: int) -> tuple[int, int]:
    """Summed price of all terms in either list, and their number; ``rest`` is the share of a term not listed."""
    if len(ids_a) > len(ids_b):
        return price_lists(ids_b, shares_b, rest_b, ids_a, shares_a, rest_a)
    place = gallop(ids_a, ids_b)
    both = place >= 0
    only_b = np.ones(len(ids_b), bool)
    only_b[place[both]] = False
    value = (divergence(shares_a[both], shares_b[place[both]]).sum()
             + divergence(shares_a[~both], rest_b).sum() + divergence(shares_b[only_b], rest_a).sum())
    return int(value), len(ids_a) + int(only_b.sum())


def price_pairs(terms_a: pa.Array, rest_a: pa.Array, terms_b: pa.Array, rest_b: pa.Array) -> pa.Array:
    """``price_lists`` for every row of Arrow columns; a null list is empty."""
    def lists(column: pa.Array) -> Iterator[tuple]:
        ids, shares = (np.asarray(field) for field in column.flatten().flatten())
        ends = np.cumsum(np.asarray(column.value_lengths().fill_null(0)))
        for start, end in zip(np.concatenate([[0], ends]), ends):
            yield ids[start:end], shares[start:end]

    rows = [price_lists(*a, p, *b, q) for a, p, b, q in
            zip(lists(terms_a), np.asarray(rest_a), lists(terms_b), np.asarray(rest_b))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 2).T],
                                      names=["value", "n_terms"])


def _share(count: str, total: str, n_terms: str) -> str:
    """SQL of a term's smoothed share in parts per billion; in decimals, since the product outgrows 64 bits."""
    return (f"1 + 1000000000 * cast({count} + 2 as decimal(38, 0)) "
            f"div greatest(cast({total} + 2 * {n_terms} as decimal(38, 0)), 1)")


def vocabulary_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, term, n, lang_n, term_id`` of terms in at least ``min_documents`` documents of their language.

    ``term_id`` is the same in all rows of a language's term and is found in
    no other row; ``is_first`` marks one row of each term.
    """
    counted = (docs.mapInArrow(count_terms, "lang string, source string, term string, n bigint, n_docs bigint")
               .repartition("lang", "term")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
               .withColumn("row", F.monotonically_increasing_id()))
    term = Window.partitionBy("lang", "term")
    return (counted.select("*", F.sum("n").over(term).alias("lang_n"), F.min("row").over(term).alias("term_id"),
                           F.sum("n_docs").over(term).alias("lang_docs"))
            .where(F.col("lang_docs") >= min_documents)
            .select("lang", "source", "term", "n", "lang_n", "term_id", (F.col("row") == F.col("term_id")).alias("is_first")))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: which sources differ, and which terms set a source apart.

    Part ``pair`` ranks all other sources of the language by their summed
    divergence from the source; part ``term`` gives the ``top_terms`` terms
    that the source uses more than its language does.  Null texts, languages
    and sources count as empty ones, repeated rows count as often as they
    occur, other columns are ignored, and equal values rank by their item.  A
    source without terms is compared like any other; where a language has no
    vocabulary, all values are 0.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    path = scratch_dir(spark, "source-terms")
    vocabulary_counts(docs, min_documents).write.parquet(f"{path}/terms")
    terms = spark.read.parquet(f"{path}/terms")

    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("firsts"))
    whole = Window.partitionBy("lang")
    (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0)
     .select("lang", "source", "total", F.sum("total").over(whole).alias("lang_total"),
             F.sum("firsts").over(whole).alias("n_terms"))
     .withColumn("rest", F.expr(_share("0", "total", "n_terms")))
     .write.parquet(f"{path}/sources"))
    sources = spark.read.parquet(f"{path}/sources")

    priced = terms.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "term_id", F.expr(_share("n", "total", "n_terms")).alias("p"),
        F.expr(_share("lang_n", "lang_total", "n_terms")).alias("q"),
        F.expr(f"pmod(xxhash64(term), 1 + n_terms div {BUCKET_TERMS})").alias("bucket"))
    marked = (priced.where("p > q")
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                      F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    return (_ranked(marked).where(F.col("rank") <= top_terms)
            .unionByName(_ranked(_source_pairs(priced, sources))))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _source_pairs(priced: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, once for each of the two."""
    lists = priced.groupBy("lang", "source", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "p"))).alias("terms"))
    every = sources.select("lang", "source", "rest", "n_terms",
                           F.explode(F.expr(f"sequence(0, n_terms div {BUCKET_TERMS})")).alias("bucket"))
    lists = every.join(lists, ["lang", "source", "bucket"], "left").repartition("lang", "bucket")
    a, b = lists.alias("a"), lists.alias("b")
    price = F.arrow_udf(price_pairs, "value bigint, n_terms bigint")
    pairs = (a.join(b, F.expr("a.lang = b.lang AND a.bucket = b.bucket AND a.source < b.source"))
             .select("a.lang", "a.n_terms", F.col("a.source").alias("one"), F.col("b.source").alias("other"),
                     F.col("a.rest").alias("p"), F.col("b.rest").alias("q"),
                     price("a.terms", "a.rest", "b.terms", "b.rest").alias("priced"))
             .groupBy("lang", "one", "other", "n_terms", "p", "q")
             .agg(F.sum("priced.value").alias("value"), F.sum("priced.n_terms").alias("n_used")))
    unused = "(n_terms - n_used) * ((p - q) * (p - q) div (p + q))"
    return (pairs.withColumn("value", F.expr(f"value + {unused}"))
            .select("lang", F.explode(F.expr("array(struct(one AS source, other AS item), struct(other AS source, one AS item))")).alias("pair"), "value")
            .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of ``documents``, by pairs and by terms."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
