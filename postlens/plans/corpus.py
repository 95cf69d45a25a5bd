"""Jobs over the headline corpus: text chains, corpus shaping and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.text import ENGLISH_STOP_WORDS, SOCIAL_FILLER_WORDS, sql_list
from postlens.operators import features as fe
from postlens.operators import text as tx
from postlens.session import scratch_dir
from postlens.sources.tables import read_csv_snapshot, read_table, spread, write_csv

CORPUS_SCHEMA = "headline_id bigint, publish_date date, headline_text string"


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline corpus, repartitioned by id so text work spreads over all
    cores even when the stored file has few row groups."""
    return spread(read_table(spark, data_dir, "headlines"), "headline_id")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_lexicon")


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``headline_id, publish_date, tokens`` after the whole stemming chain."""
    return tx.stem_corpus(headlines(spark, data_dir)).select(
        "headline_id", "publish_date", "tokens")


def gathered_stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``stem_tokens`` for counts per headline: each headline's tokens lie in one partition.

    Token lists are shuffled once here instead of one row for every word in each count.
    """
    return stem_tokens(spark, data_dir).repartition("headline_id")


def lemma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``headline_id, publish_date, tokens`` after the whole lemma chain."""
    return tx.lemma_corpus(headlines(spark, data_dir), lexicon(spark, data_dir)).select(
        "headline_id", "publish_date", "tokens")


# ------------------------------------------------------------ stemming chain

def shrink_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed headlines with whitespace runs collapsed."""
    return tx.shrink(headlines(spark, data_dir)).select("headline_id", "clean_text")


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each cleaned headline, punctuation split off."""
    return tx.stem_chain_until(headlines(spark, data_dir), "tokenize").select(
        "headline_id", "tokens")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens reduced to their letters, emptied ones dropped."""
    return tx.stem_chain_until(headlines(spark, data_dir), "normalize").select(
        "headline_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tokens without English stop words (case ignored)."""
    return tx.stem_chain_until(headlines(spark, data_dir), "remove_stop_words").select(
        "headline_id", "tokens")


def stem_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct corpus word with its Porter stem."""
    return tx.stem_words(remove_stop_words(spark, data_dir))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed token list of every headline."""
    return stem_tokens(spark, data_dir).select("headline_id", "tokens")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every stemmed token across the corpus."""
    return tx.term_counts(stem_tokens(spark, data_dir))


def doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed token count of every headline."""
    return tx.doc_lengths(stem_tokens(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic model's vocabulary: 500 most frequent stems with df >= 3."""
    return fe.fit_vocabulary(gathered_stem_tokens(spark, data_dir), size=500, min_df=3)


def vectorize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form term counts of each headline over the fitted vocabulary."""
    tokens = gathered_stem_tokens(spark, data_dir)
    vocab = fe.fit_vocabulary(tokens, size=500, min_df=3)
    return fe.vectorize_counts(tokens, vocab)


# ------------------------------------------------------------ lemma chain

def clean_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines reduced to lower-case ASCII letters and whitespace."""
    return tx.clean(headlines(spark, data_dir)).select("headline_id", "letters")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the cleaned text, fused spoken forms split."""
    return tx.split(tx.clean(headlines(spark, data_dir))).select("headline_id", "tokens")


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words lemmatized as nouns, then as verbs."""
    words = tx.split(tx.clean(headlines(spark, data_dir)))
    return tx.lemmatize(words, lexicon(spark, data_dir)).select("headline_id", "tokens")


def remove_social_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas without English stop words and social filler words."""
    return lemma_tokens(spark, data_dir).select("headline_id", "tokens")


def lemma_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma token list of every headline."""
    return lemma_tokens(spark, data_dir).select("headline_id", "tokens")


def vectorize_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern-token counts over the lemma corpus, uncapped alphabetical vocabulary."""
    _, counts = fe.vectorize_pattern(lemma_tokens(spark, data_dir), min_df=10)
    return counts


# ------------------------------------------------------------ corpus shaping

def cap_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 10,000 headlines, smallest ids first."""
    return tx.cap_corpus(read_table(spark, data_dir, "headlines"), 10_000)


def corpus_sample(spark: SparkSession, data_dir: str, n: int = 8000,
                  seed: int = 1) -> DataFrame:
    """A seeded uniform sample of 8,000 headlines with text."""
    return tx.corpus_sample(read_table(spark, data_dir, "headlines"), n, seed)


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Export the corpus as CSV with a header and read it back with its schema."""
    path = out_dir or scratch_dir(spark, "corpus-csv")
    write_csv(read_table(spark, data_dir, "headlines"), path)
    return read_csv_snapshot(spark, path, CORPUS_SCHEMA)


# Reference SQL for DuckDB over the same tables.
SHRINK_WHITESPACE_SQL = r"""
SELECT headline_id,
       regexp_replace(regexp_replace(headline_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                      '[ \t\n\r\f\v]+', ' ', 'g') AS clean_text
FROM headlines
"""

# Unicode white space is \p{Z} plus the ASCII control spaces and U+0085.
CLEAN_LETTERS_SQL = r"""
SELECT headline_id,
       lower(regexp_replace(headline_text, '[^A-Za-z\t\n\v\f\r\x{85}\p{Z}]', ' ', 'g')) AS letters
FROM headlines
"""

SPLIT_WORDS_SQL = rf"""
WITH c AS ({CLEAN_LETTERS_SQL}),
w AS (SELECT headline_id, coalesce(regexp_extract_all(letters, '[a-z]+'), []) AS words FROM c)
SELECT headline_id,
       flatten(list_transform(words, lambda x: CASE x
           WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me']
           WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta']
           WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na']
           ELSE [x] END)) AS tokens
FROM w
"""

CAP_CORPUS_SQL = """
SELECT headline_id, publish_date, headline_text FROM headlines ORDER BY headline_id LIMIT 10000
"""

CORPUS_CSV_ROUNDTRIP_SQL = """
SELECT headline_id, publish_date, headline_text FROM headlines
"""

TOKENIZE_POSTS_SQL = rf"""
SELECT headline_id,
       coalesce(regexp_extract_all(clean_text,
                '[\p{{L}}\p{{Nd}}](?:[^ ]*[\p{{L}}\p{{Nd}}])?|[^ \p{{L}}\p{{Nd}}]'), []) AS tokens
FROM ({SHRINK_WHITESPACE_SQL})
"""

NORMALIZE_TOKENS_SQL = rf"""
SELECT headline_id,
       list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[^\p{{L}}]', '', 'g')),
                   lambda t: t <> '') AS tokens
FROM ({TOKENIZE_POSTS_SQL})
"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT headline_id,
       list_filter(tokens, lambda t: NOT list_contains({sql_list(ENGLISH_STOP_WORDS)}, lower(t)))
         AS tokens
FROM ({NORMALIZE_TOKENS_SQL})
"""

LEMMATIZE_TOKENS_SQL = f"""
WITH s AS ({SPLIT_WORDS_SQL}),
lex AS (SELECT DISTINCT form, pos, lemma FROM lemma_lexicon),
nm AS (SELECT map_from_entries(list(struct_pack(k := form, v := lemma))) AS m
       FROM lex WHERE pos = 'n'),
vm AS (SELECT map_from_entries(list(struct_pack(k := form, v := lemma))) AS m
       FROM lex WHERE pos = 'v')
SELECT headline_id,
       list_transform(list_transform(tokens, lambda t: coalesce(map_extract_value(nm.m, t), t)),
                      lambda t: coalesce(map_extract_value(vm.m, t), t)) AS tokens
FROM s, nm, vm
"""

LEMMA_CORPUS_SQL = f"""
SELECT headline_id,
       list_filter(tokens, lambda t: NOT list_contains(
           {sql_list(ENGLISH_STOP_WORDS + tuple(SOCIAL_FILLER_WORDS))}, t)) AS tokens
FROM ({LEMMATIZE_TOKENS_SQL})
"""

REMOVE_SOCIAL_STOP_WORDS_SQL = LEMMA_CORPUS_SQL

VECTORIZE_PATTERN_SQL = f"""
WITH l AS ({LEMMA_CORPUS_SQL}),
t AS (
  SELECT headline_id, unnest(list_filter(
           coalesce(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[a-z0-9]{{3,}}'), []),
           lambda w: NOT list_contains({sql_list(ENGLISH_STOP_WORDS)}, w))) AS term
  FROM l
),
c AS (SELECT headline_id, term, count(*) AS count FROM t GROUP BY headline_id, term),
v AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
  FROM (SELECT term FROM c GROUP BY term HAVING count(*) >= 10)
)
SELECT c.headline_id, v.term_id, c.term, c.count FROM c JOIN v USING (term)
"""
