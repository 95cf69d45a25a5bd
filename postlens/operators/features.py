"""Vocabularies and document-term counts, in long form and as ML vectors."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, Window, functions as F

from postlens.functions import text as tx


def term_stats(tokens: DataFrame, key: str = "headline_id", col: str = "tokens") -> DataFrame:
    """``tf`` (occurrences) and ``df`` (documents containing it) per term.

    Counted first per (document, term) and then per term; both aggregates
    combine map side, so a very common term never gathers its rows.
    """
    per_doc = (tokens.select(key, F.explode(col).alias("term"))
               .groupBy(key, "term").agg(F.count(F.lit(1)).alias("c")))
    return per_doc.groupBy("term").agg(F.sum("c").cast("long").alias("tf"),
                                       F.count(F.lit(1)).cast("long").alias("df"))


def fit_vocabulary(tokens: DataFrame, size: int | None = 500, min_df: int = 3,
                   key: str = "headline_id", col: str = "tokens") -> DataFrame:
    """The ``size`` most frequent terms among those in at least ``min_df`` documents.

    Order: ``tf`` descending, then term by code point.  ``term_id`` numbers
    that order from 0.  The top-k is bounded by ``size`` rows per task, and
    numbering the kept rows needs only those ``size`` rows.
    """
    stats = term_stats(tokens, key, col).where(F.col("df") >= min_df)
    if size is None:
        kept = stats
    else:
        kept = stats.orderBy(F.col("tf").desc(), F.col("term").asc()).limit(size)
    w = Window.orderBy(F.col("tf").desc(), F.col("term").asc())
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("term_id"),
                       "term", "tf", "df")


def vocab_term_frequency(tokens: DataFrame, vocab: DataFrame, col: str = "tokens") -> DataFrame:
    """Corpus count of each vocabulary term, in vocabulary order:
    ``term_id, term, tf`` (0 for a term that no longer occurs)."""
    counts = (tokens.select(F.explode(col).alias("term"))
              .join(F.broadcast(vocab.select("term")), "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("tf")))
    return (vocab.select("term_id", "term").join(counts, "term", "left")
            .select("term_id", "term", F.coalesce("tf", F.lit(0)).cast("long").alias("tf"))
            .orderBy("term_id"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Vocabulary terms in ``term_id`` order (model-sized: one entry per term)."""
    return [r["term"] for r in vocab.orderBy("term_id").select("term").collect()]


def vectorize_counts(tokens: DataFrame, vocab: DataFrame, key: str = "headline_id",
                     col: str = "tokens", broadcast_vocab: bool = True) -> DataFrame:
    """Long-form raw counts: one row per document and vocabulary term present.

    The vocabulary of the topic model is capped in size, so it is broadcast;
    an uncapped vocabulary is joined normally and adaptive execution picks
    a broadcast only when its measured size allows.
    """
    v = vocab.select("term", "term_id")
    if broadcast_vocab:
        v = F.broadcast(v)
    exploded = tokens.select(key, F.explode(col).alias("term"))
    return (exploded.join(v, "term")
            .groupBy(key, "term_id")
            .agg(F.count(F.lit(1)).cast("long").alias("count")))


def count_model(vocab: DataFrame, col: str = "tokens", out: str = "features") -> CountVectorizerModel:
    """MLlib's count vectorizer over the fitted vocabulary, which is model-sized."""
    terms = vocabulary_terms(vocab)
    if not terms:
        raise ValueError("the vocabulary is empty")
    return CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=out)


def count_vectors(tokens: DataFrame, vocab: DataFrame, col: str = "tokens",
                  out: str = "features") -> DataFrame:
    """Sparse count vectors over the vocabulary, indexed by ``term_id``.

    Tokens outside the vocabulary are ignored and a document without
    vocabulary terms gets an empty vector.
    """
    safe = tokens.withColumn(col, F.coalesce(F.col(col), F.array().cast("array<string>")))
    return count_model(vocab, col, out).transform(safe)


def pattern_terms(lemmas: DataFrame, col: str = "tokens", out: str = "terms",
                  stop_words=None) -> DataFrame:
    """Terms of at least three ASCII letters or digits, minus English stop words."""
    words = list(stop_words) if stop_words is not None else list(tx.english_stop_words())
    with_terms = lemmas.withColumn("__raw", tx.pattern_terms(col))
    remover = StopWordsRemover(inputCol="__raw", outputCol=out, stopWords=words,
                               caseSensitive=True)
    return remover.transform(with_terms).drop("__raw")


def vectorize_pattern(lemmas: DataFrame, min_df: int = 10, key: str = "headline_id",
                      col: str = "tokens", stop_words=None) -> tuple[DataFrame, DataFrame]:
    """Uncapped vocabulary (terms in at least ``min_df`` documents, ids in
    code-point order) and long-form counts ``(key, term_id, term, count)``."""
    terms = pattern_terms(lemmas, col, "terms", stop_words).select(key, "terms")
    per_doc = (terms.select(key, F.explode("terms").alias("term"))
               .groupBy(key, "term").agg(F.count(F.lit(1)).cast("long").alias("count")))
    kept = (per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .where(F.col("df") >= min_df))
    # Alphabetical ids need a global order; a range-partitioned sort keeps it
    # distributed, and the row numbers are assigned per partition offset.
    vocab = _alphabetical_ids(kept.select("term"))
    counts = per_doc.join(vocab, "term").select(key, "term_id", "term", "count")
    return vocab, counts


def _alphabetical_ids(terms: DataFrame) -> DataFrame:
    """Number terms 0.. in code-point order without a single-partition window.

    Terms are range-partitioned and sorted, and the sorted result is
    checkpointed so that both uses below see the same partitions.  Each
    partition's size is counted; the running offsets (one number per
    partition) are added to the position within the partition.
    """
    from postlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(terms.sparkSession)
    ordered = (terms.repartitionByRange("term").sortWithinPartitions("term")
               .select("term", F.spark_partition_id().alias("pid"),
                       F.monotonically_increasing_id().alias("mid"))
               .checkpoint(eager=True))
    sizes = ordered.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("m0"))
    # One row per partition: a global window over them is tiny.
    w = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("pid", "m0", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("off"))
    return (ordered.join(F.broadcast(offsets), "pid")
            .select("term", (F.col("off") + F.col("mid") - F.col("m0")).cast("int")
                    .alias("term_id")))
