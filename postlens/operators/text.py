"""Text preparation chains over a corpus DataFrame.

Two chains feed the two model families:

* the stemming chain (topic model): shrink whitespace, tokenize, normalize,
  remove stop words ignoring case, Porter-stem;
* the lemma chain (tuning and classification): keep ASCII letters, split
  words, lemmatize from a lexicon table, remove stop and filler words.

Each step adds or replaces one array column and keeps the rest of the row,
so steps compose with ``DataFrame.transform``.  Everything runs in the JVM but
the stemmer and the lemma lookup, which take Arrow batches.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, functions as F

from postlens.functions import porter, text as tx
from postlens.session import ship_package



def empty_tokens():
    """An empty string array literal."""
    return F.array().cast("array<string>")


# ---------------------------------------------------------------- stemming chain

def shrink(df: DataFrame, text_col: str = "headline_text", out: str = "clean_text") -> DataFrame:
    return df.withColumn(out, tx.shrink_whitespace(text_col))


def tokenize(df: DataFrame, text_col: str = "clean_text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.tokenize(text_col))


def normalize(df: DataFrame, col: str = "tokens", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.normalize_tokens(col))


def remove_stop_words(df: DataFrame, col: str = "tokens", out: str = "tokens",
                      stop_words=None, case_sensitive: bool = False) -> DataFrame:
    """Remove stop words (Spark's English list by default), ignoring case."""
    words = list(stop_words) if stop_words is not None else list(tx.english_stop_words())
    tmp = f"__{out}_kept"
    safe = df.withColumn(col, F.coalesce(F.col(col), empty_tokens()))
    remover = StopWordsRemover(inputCol=col, outputCol=tmp, stopWords=words,
                               caseSensitive=case_sensitive)
    return remover.transform(safe).withColumn(out, F.col(tmp)).drop(tmp)


def stem(df: DataFrame, col: str = "tokens", out: str = "tokens") -> DataFrame:
    """Porter stems of every token, lower-cased; a null list becomes an empty one."""
    ship_package(df.sparkSession)
    # As a non-deterministic function it is not repeated below for the filters
    # that Spark derives when the stems are exploded.
    stems = F.arrow_udf(porter.stem_lists, "array<string>").asNondeterministic()
    return df.withColumn(out, F.coalesce(stems(F.col(col)), empty_tokens()))


def stem_corpus(df: DataFrame, text_col: str = "headline_text") -> DataFrame:
    """Whole stemming chain; the result ``tokens`` is never null."""
    return (df.transform(lambda d: shrink(d, text_col))
            .transform(tokenize)
            .transform(normalize)
            .transform(remove_stop_words)
            .transform(stem))


def stem_chain_until(df: DataFrame, step: str, text_col: str = "headline_text") -> DataFrame:
    """Run the stemming chain up to and including ``step``."""
    steps = ["shrink", "tokenize", "normalize", "remove_stop_words", "stem"]
    funcs = {"shrink": lambda d: shrink(d, text_col), "tokenize": tokenize,
             "normalize": normalize, "remove_stop_words": remove_stop_words, "stem": stem}
    for name in steps[:steps.index(step) + 1]:
        df = funcs[name](df)
    return df


def stem_words(df: DataFrame, col: str = "tokens") -> DataFrame:
    """Each distinct token (after stop-word removal) with its stem.

    Distinct tokens are found with a map-side-combined aggregate, so each
    word is stemmed once however often it occurs.
    """
    ship_package(df.sparkSession)
    distinct = df.select(F.explode(col).alias("token")).distinct()
    return distinct.select("token", F.arrow_udf(porter.stem_words, "string")("token").alias("stem"))


# ---------------------------------------------------------------- lemma chain

def clean(df: DataFrame, text_col: str = "headline_text", out: str = "letters") -> DataFrame:
    return df.withColumn(out, tx.clean_letters(text_col))


def split(df: DataFrame, col: str = "letters", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.split_words(col))


def lemmatize(df: DataFrame, lexicon: DataFrame, col: str = "tokens", out: str = "tokens") -> DataFrame:
    """Lemmatize each token as a noun, then the result as a verb.

    The lexicon is sent to all executors, as a reference table that does not
    grow with the corpus.  Whole batches of tokens are looked up in hash
    tables of its forms, so a token costs the same whatever the lexicon's size.
    """
    ship_package(df.sparkSession)
    entries = lexicon.select("form", "pos", "lemma").dropDuplicates(["form", "pos"]).toArrow()
    lemmas = [entries.filter(pc.equal(entries["pos"], pos)).select(["form", "lemma"]).combine_chunks() for pos in "nv"]
    shared = df.sparkSession.sparkContext.broadcast(lemmas)

    def look_up(tokens: pa.Array) -> pa.Array:
        words = tokens.flatten().cast(pa.string())
        for table in shared.value:
            found = table["lemma"].combine_chunks().cast(pa.string()).take(
                pc.index_in(words, table["form"].combine_chunks().cast(pa.string())))
            words = pc.coalesce(found, words)
        lengths = pc.fill_null(pc.list_value_length(tokens), 0)
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths).cast(pa.int32())])
        return pa.ListArray.from_arrays(offsets, words)

    return df.withColumn(out, F.arrow_udf(look_up, "array<string>")(F.coalesce(F.col(col), empty_tokens())))


def remove_social_stop_words(df: DataFrame, col: str = "tokens", out: str = "tokens",
                             stop_words=None, extra=None) -> DataFrame:
    """Remove English stop words plus social filler words; exact comparison."""
    words = list(stop_words) if stop_words is not None else list(tx.english_stop_words())
    words += list(extra) if extra is not None else list(tx.SOCIAL_FILLER_WORDS)
    return remove_stop_words(df, col, out, stop_words=words, case_sensitive=True)


def lemma_corpus(df: DataFrame, lexicon: DataFrame, text_col: str = "headline_text") -> DataFrame:
    """Whole lemma chain; the result ``tokens`` is never null."""
    return (df.transform(lambda d: clean(d, text_col))
            .transform(split)
            .transform(lambda d: lemmatize(d, lexicon))
            .transform(remove_social_stop_words))


# ---------------------------------------------------------------- corpus shaping

def term_counts(tokens: DataFrame, col: str = "tokens") -> DataFrame:
    """Occurrences of every token across the corpus."""
    return (tokens.select(F.explode(col).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("tf")))


def doc_lengths(tokens: DataFrame, key: str = "headline_id", col: str = "tokens") -> DataFrame:
    """Tokens per document, counting repeats and words outside any vocabulary."""
    return tokens.select(key, F.coalesce(F.size(col), F.lit(0)).cast("long").alias("n_tokens"))


def cap_corpus(df: DataFrame, n: int | None = 10_000, key: str = "headline_id",
               cols=("publish_date", "headline_text")) -> DataFrame:
    """The ``n`` documents with the smallest id, or all when ``n`` is None.

    ``orderBy().limit()`` plans a top-k per partition, so only ``n`` rows
    per task reach the final merge.
    """
    out = df.select(key, *cols)
    return out if n is None else out.orderBy(key).limit(n)


def corpus_sample(df: DataFrame, n: int = 8000, seed: int = 1, key: str = "headline_id",
                  text_col: str = "headline_text") -> DataFrame:
    """Uniform sample of ``n`` documents with text, without replacement.

    Each row gets a seeded 64-bit hash of its id as a random key; the ``n``
    smallest keys form a uniformly random subset, the same for the same seed
    and input, and the top-k is taken per partition before the merge.
    """
    keyed = (df.where(F.col(text_col).isNotNull())
             .withColumn("__r", F.xxhash64(F.lit(seed), F.col(key))))
    return keyed.orderBy("__r", key).limit(n).drop("__r")
