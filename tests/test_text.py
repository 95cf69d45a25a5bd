import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from oracle import assert_same, duck
from postlens.functions import text as tf
from postlens.operators import text as tx
from postlens.plans import corpus as plan

HAND = "  RT @bob:  Don't stop\nthe running dogs, café 42! https://t.co/Ab1 "


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(1, HAND), (2, None), (3, " \t\n "), (4, "the and of"), (5, "cannot gonna stop here")]
    return spark.createDataFrame(rows, "headline_id bigint, headline_text string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(
        [("dogs", "n", "dog"), ("https", "n", "http"), ("running", "v", "run"),
         ("got", "v", "get"), ("dogs", "n", "dog")], "form string, pos string, lemma string")


def by_id(df, col="tokens"):
    return {r.headline_id: r[col] for r in df.collect()}


def test_stemming_chain_steps(corpus):
    assert by_id(tx.shrink(corpus), "clean_text")[1] == \
        "RT @bob: Don't stop the running dogs, café 42! https://t.co/Ab1"
    assert by_id(tx.shrink(corpus), "clean_text")[3] == ""
    assert by_id(tx.stem_chain_until(corpus, "tokenize"))[1] == [
        "RT", "@", "bob", ":", "Don't", "stop", "the", "running", "dogs", ",", "café", "42",
        "!", "https://t.co/Ab1"]
    assert by_id(tx.stem_chain_until(corpus, "normalize"))[1] == [
        "RT", "bob", "Dont", "stop", "the", "running", "dogs", "café", "httpstcoAb"]
    assert by_id(tx.stem_chain_until(corpus, "remove_stop_words"))[1] == [
        "RT", "bob", "Dont", "stop", "running", "dogs", "café", "httpstcoAb"]
    stems = by_id(tx.stem_corpus(corpus))
    assert stems[1] == ["rt", "bob", "dont", "stop", "run", "dog", "café", "httpstcoab"]
    assert stems[2] == [] and stems[3] == [] and stems[4] == []


def test_lemma_chain_steps(corpus, lexicon):
    letters = by_id(tx.clean(corpus), "letters")
    assert letters[1] == "  rt  bob   don t stop\nthe running dogs  caf      https   t co ab  "
    words = by_id(tx.split(tx.clean(corpus)))
    assert words[5] == ["can", "not", "gon", "na", "stop", "here"]
    assert words[2] == []
    lemmas = by_id(tx.lemma_corpus(corpus, lexicon))
    assert lemmas[1] == ["bob", "stop", "run", "dog", "caf", "ab"]
    assert lemmas[2] == [] and lemmas[4] == []


def test_large_lexicon_equals_plain_lookup(spark):
    """A made-up lexicon of 100,000 forms, some of which are nouns and verbs, with chains from noun to verb."""
    nouns = {f"n{i}": f"v{i}" if i % 3 else f"n{i // 2}" for i in range(60_000)}
    verbs = {f"v{i}": f"l{i}" for i in range(0, 80_000, 2)}
    entries = [(form, "n", lemma) for form, lemma in nouns.items()] + [(form, "v", lemma) for form, lemma in verbs.items()]
    lexicon = spark.createDataFrame(entries + entries[:5], "form string, pos string, lemma string")
    lists = [[f"{'nvx'[i % 3]}{i * j % 90_000}" for j in range(i % 40)] for i in range(500)] + [None, [], ["n1", "n1", "é"]]
    docs = spark.createDataFrame(list(enumerate(lists)), "headline_id long, tokens array<string>")
    plain = {i: [verbs.get(m, m) for m in (nouns.get(t, t) for t in tokens or [])] for i, tokens in enumerate(lists)}
    assert by_id(tx.lemmatize(docs, lexicon)) == plain
    assert by_id(tx.lemmatize(docs, lexicon.limit(0))) == {i: tokens or [] for i, tokens in enumerate(lists)}


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("ab1 .,!@'é -")), max_size=30))
def test_tokens_rebuild_the_text(spark, text):
    """Tokens are contiguous pieces: joined back they give the text without spaces."""
    row = spark.createDataFrame([(text,)], "t string").select(
        tf.tokenize(tf.shrink_whitespace(F.col("t"))).alias("tok")).first()
    assert "".join(row.tok) == text.replace(" ", "")
    assert all(t for t in row.tok)


SQL_JOBS = [
    (plan.shrink_whitespace, plan.SHRINK_WHITESPACE_SQL),
    (plan.clean_letters, plan.CLEAN_LETTERS_SQL),
    (plan.split_words, plan.SPLIT_WORDS_SQL),
    (plan.cap_corpus, plan.CAP_CORPUS_SQL),
    (plan.corpus_csv_roundtrip, plan.CORPUS_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j[0].__name__ for j in SQL_JOBS])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_stem_words_agree_with_stem_corpus(spark, odd):
    words = {r.token: r.stem for r in plan.stem_words(spark, odd).collect()}
    before = by_id(plan.remove_stop_words(spark, odd))
    after = by_id(plan.stem_corpus(spark, odd))
    assert before.keys() == after.keys()
    for k, toks in before.items():
        assert [words[t] for t in toks] == after[k]


def test_corpus_sample_is_seeded_and_sized(spark, sf001):
    a = {r.headline_id for r in plan.corpus_sample(spark, sf001, n=500, seed=3).collect()}
    b = {r.headline_id for r in plan.corpus_sample(spark, sf001, n=500, seed=3).collect()}
    c = {r.headline_id for r in plan.corpus_sample(spark, sf001, n=500, seed=4).collect()}
    assert a == b and len(a) == 500 and a != c
    with_text = plan.headlines(spark, sf001).where("headline_text is not null").count()
    assert plan.corpus_sample(spark, sf001, n=10**6).count() == with_text


def test_exploded_stems_are_computed_once(spark):
    tokens = tx.stem(spark.createDataFrame([(1, ["Running", None, "Straße"]), (2, None), (3, [])], "id int, tokens array<string>"))
    words = tokens.select("id", F.explode("tokens").alias("stem"))
    assert words._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(row) for row in words.collect()] == [(1, "run"), (1, None), (1, "straße")]
    assert sorted(map(tuple, tokens.collect())) == [(1, ["run", None, "straße"]), (2, []), (3, [])]
