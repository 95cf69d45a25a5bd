import re
from collections import Counter

from postlens.operators import features as fe
from postlens.plans import corpus as plan


def test_vocabulary_and_counts_match_brute_force(spark, odd):
    tokens = {r.headline_id: list(r.tokens) for r in plan.stem_corpus(spark, odd).collect()}
    tf = Counter(t for toks in tokens.values() for t in toks)
    df = Counter(t for toks in tokens.values() for t in set(toks))
    kept = sorted((t for t in tf if df[t] >= 3), key=lambda t: (-tf[t], t.encode("utf-8")))[:500]
    vocab = plan.fit_vocabulary(spark, odd).orderBy("term_id").collect()
    assert [r.term for r in vocab] == kept
    assert [r.term_id for r in vocab] == list(range(len(kept)))
    assert all(r.tf == tf[r.term] and r.df == df[r.term] for r in vocab)
    ids = {t: i for i, t in enumerate(kept)}
    want = Counter()
    for doc, toks in tokens.items():
        for t in toks:
            if t in ids:
                want[(doc, ids[t])] += 1
    got = {(r.headline_id, r.term_id): r["count"] for r in plan.vectorize_counts(spark, odd).collect()}
    assert got == dict(want)
    counts = {r.term: r.tf for r in plan.term_counts(spark, odd).collect()}
    assert counts == dict(tf)
    lengths = {r.headline_id: r.n_tokens for r in plan.doc_lengths(spark, odd).collect()}
    assert lengths == {k: len(v) for k, v in tokens.items()}


def test_pattern_vocabulary_is_alphabetical_and_complete(spark, odd):
    import re
    from postlens.functions.text import english_stop_words
    lemmas = {r.headline_id: list(r.tokens) for r in plan.lemma_corpus(spark, odd).collect()}
    stops = set(english_stop_words())
    terms = {k: [t for t in re.findall("[a-z0-9]{3,}", " ".join(v).lower()) if t not in stops]
             for k, v in lemmas.items()}
    df = Counter(t for ts in terms.values() for t in set(ts))
    vocab = sorted(t for t, n in df.items() if n >= 10)
    ids = {t: i for i, t in enumerate(vocab)}
    want = {}
    for doc, ts in terms.items():
        for t, n in Counter(ts).items():
            if t in ids:
                want[(doc, ids[t])] = (t, n)
    got = {(r.headline_id, r.term_id): (r.term, r["count"])
           for r in plan.vectorize_pattern(spark, odd).collect()}
    assert got == want


def test_count_vectors_follow_term_ids(spark):
    tokens = spark.createDataFrame([(1, ["b", "a", "b", "zz"]), (2, [])],
                                   "headline_id bigint, tokens array<string>")
    vocab = spark.createDataFrame([(0, "b"), (1, "a")], "term_id int, term string")
    vecs = {r.headline_id: r.features.toArray().tolist()
            for r in fe.count_vectors(tokens, vocab).collect()}
    assert vecs == {1: [2.0, 1.0], 2: [0.0, 0.0]}


def test_counts_per_headline_shuffle_no_exploded_terms(spark, tmp_path):
    rows = [(n, None, f"rain falls on town {n % 3}") for n in range(64)]
    (spark.createDataFrame(rows, plan.CORPUS_SCHEMA).repartition(4 * spark.sparkContext.defaultParallelism)
     .write.parquet(str(tmp_path / "headlines.parquet")))
    for job in (plan.fit_vocabulary, plan.vectorize_counts):
        counted = job(spark, str(tmp_path))
        steps = counted._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(headline_id" in steps
        assert not re.search(r"hashpartitioning\(headline_id#\d+L?, term", steps)
        assert counted.count() == {plan.fit_vocabulary: 3, plan.vectorize_counts: 192}[job]
