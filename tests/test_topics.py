import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import features as fe
from postlens.operators import report as rp
from postlens.operators import topics as tp
from postlens.plans import corpus as cplan
from postlens.plans import topics as plan


@pytest.fixture(scope="module")
def planted(spark):
    """500 documents of 40 tokens drawn from five disjoint 20-word topics."""
    docs = spark.range(0, 500, 1, 4).select(
        F.col("id").alias("headline_id"),
        F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.concat(
            F.lit("w"), F.chr(F.lit(97) + F.col("id") % 5),
            F.chr(F.lit(97) + F.conv(F.substring(F.md5(F.concat_ws(":", F.col("id"), i)), 1, 6),
                                     16, 10).cast("long") % 20))).alias("tokens"))
    words = sorted({t for r in docs.collect() for t in r.tokens})
    vocab = spark.createDataFrame(list(enumerate(words)), "term_id int, term string")
    vectors = fe.count_vectors(docs, vocab).select("headline_id", "features")
    train = tp.stable_layout(vectors.where("headline_id < 400"), partitions=4).cache()
    test = vectors.where("headline_id >= 400").cache()
    return vocab, train, test


def recovered(model, vocab):
    words = {r.term_id: r.term for r in vocab.collect()}
    top = tp.topic_top_words(tp.topic_term_matrix(model), vocab, 10).collect()
    by_topic = defaultdict(set)
    for r in top:
        by_topic[r.topic].add(words[r.term_id][1])
    return {next(iter(s)) for s in by_topic.values() if len(s) == 1}


def test_each_mixture_is_inferred_once(planted, capsys):
    _, train, _ = planted
    tp.document_topics(tp.fit_topics(train, 2, max_iter=1), train).explain()
    plan = capsys.readouterr().out
    # The mixture is a function of the features' own conversion.
    assert plan.count("UDF(UDF(") == 1


def test_planted_topics(planted):
    vocab, train, test = planted
    scores, found = {}, {}
    for k in (2, 7):
        model = tp.fit_topics(train, k, max_iter=30, seed=1, subsampling_rate=1.0,
                              learning_offset=1.0)
        scores[k] = model.logPerplexity(test)
        found[k] = recovered(model, vocab)
        phi = tp.topic_term_matrix(model)
        sums = phi.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("*").alias("n"))
        for r in sums.collect():
            assert abs(r.s - 1) < 1e-6 and r.n == 100
        mix = tp.document_topics(model, test)
        per_doc = mix.groupBy("headline_id").agg(F.sum("weight").alias("s"),
                                                 F.sum(F.col("is_dominant").cast("int")).alias("d"))
        for r in per_doc.collect():
            assert abs(r.s - 1) < 1e-6 and r.d == 1
    assert scores[2] > scores[7]
    assert found[7] == set("abcde")


def test_empty_document_has_no_dominant_topic(spark, planted):
    vocab, train, _ = planted
    model = tp.fit_topics(train, 3, max_iter=5, seed=1)
    empty = fe.count_vectors(spark.createDataFrame([(9999, [])], "headline_id bigint, tokens array<string>"), vocab)
    rows = tp.document_topics(model, empty.select("headline_id", "features")).collect()
    assert len(rows) == 3 and all(r.weight == 0 and not r.is_dominant for r in rows)


def test_stand_in_topic_report_matches_numpy(spark, odd):
    tokens = {r.headline_id: list(r.tokens) for r in cplan.stem_corpus(spark, odd).collect()}
    labels = {}
    for r in spark.read.parquet(f"{odd}/doc_labels.parquet").collect():
        labels.setdefault(r.headline_id, r.label)
    labels = {k: v for k, v in labels.items() if k in tokens}
    vocab = [r.term for r in cplan.fit_vocabulary(spark, odd).orderBy("term_id").collect()]
    topics = sorted(set(labels.values()))
    lengths = Counter()
    for d, t in labels.items():
        lengths[t] += len(tokens[d])
    total = sum(lengths.values())
    pt = {t: lengths[t] / total for t in topics}
    counts = {t: Counter() for t in topics}
    for d, t in labels.items():
        counts[t].update(w for w in tokens[d] if w in set(vocab))
    V = len(vocab)
    phi = {t: np.array([(counts[t][w] + 1) / (sum(counts[t].values()) + V) for w in vocab])
           for t in topics}
    pw = sum(pt[t] * phi[t] for t in topics)
    sal = sum(pt[t] * phi[t] * np.log(phi[t] / pw) for t in topics)

    prev = {r.topic: r.share for r in plan.label_topic_prevalence(spark, odd).collect()}
    assert all(abs(prev[t] - pt[t]) < 1e-9 for t in topics)

    rel = plan.label_topic_relevance(spark, odd).collect()
    for t in topics:
        r_t = 0.6 * np.log(phi[t]) + 0.4 * np.log(phi[t] / pw)
        order = sorted(range(V), key=lambda i: (-r_t[i], i))[:30]
        got = sorted((r for r in rel if r.topic == t), key=lambda r: r["rank"])
        assert [r.term_id for r in got] == order
        assert all(abs(r.relevance - r_t[r.term_id]) < 1e-9 for r in got)
        assert all(abs(r.saliency - sal[r.term_id]) < 1e-9 for r in got)

    jsd = {(r.topic_a, r.topic_b): r.jsd for r in plan.label_topic_distances(spark, odd).collect()}
    for a in topics:
        for b in topics:
            if a < b:
                m = (phi[a] + phi[b]) / 2
                want = 0.5 * np.sum(phi[a] * np.log(phi[a] / m)) + \
                    0.5 * np.sum(phi[b] * np.log(phi[b] / m))
                assert math.isclose(jsd[(a, b)], want, rel_tol=1e-9)


def test_fitted_topic_queries_obey_their_laws(spark, sf001):
    k = 5
    weights = plan.topic_term_weights(spark, sf001, k=k)
    vocab_size = cplan.fit_vocabulary(spark, sf001).count()
    assert weights.count() == k * vocab_size
    sums = [r.s for r in weights.groupBy("topic").agg(F.sum("weight").alias("s")).collect()]
    assert all(abs(s - 1) < 1e-6 for s in sums)
    scores = plan.topic_fit_scores(spark, sf001, k=k).first()
    assert scores.log_likelihood < 0
    assert math.isclose(scores.log_perplexity, -scores.log_likelihood / scores.n_tokens,
                        rel_tol=1e-9)
    top = plan.topic_top_words(spark, sf001, k=k).collect()
    assert len(top) == 10 * k
    groups = plan.group_texts_by_topic(spark, sf001, k=k).collect()
    with_terms = cplan.vectorize_counts(spark, sf001).select("headline_id").distinct().count()
    assert sorted(r.topic for r in groups) == list(range(k))
    assert sum(r.n_docs for r in groups) == with_terms
    report = plan.fit_topic_report(spark, sf001, k=k).orderBy("rank").collect()
    assert [r["rank"] for r in report] == list(range(1, k + 1))
    assert abs(sum(r.share for r in report) - 1) < 1e-9
    shares = [r.share for r in report]
    assert shares == sorted(shares, reverse=True)
    coords = plan.topic_map_coordinates(spark, sf001, k=k).collect()
    assert sorted(r.topic for r in coords) == list(range(k))


def test_principal_coordinates_preserve_distances(spark):
    d = spark.createDataFrame([(0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0)],
                              "topic_a int, topic_b int, jsd double")
    prev = spark.createDataFrame([(1, 0, 0.5), (2, 1, 0.3), (3, 2, 0.2)],
                                 "rank int, topic int, share double")
    pts = {r.topic: (r.x, r.y) for r in rp.principal_coordinates(spark, d, prev).collect()}
    for a, b in [(0, 1), (0, 2), (1, 2)]:
        assert math.isclose(math.dist(pts[a], pts[b]), 1.0, rel_tol=1e-6)


def test_heldout_perplexity_and_choice(spark, planted):
    from postlens.operators import selection as sel
    _, train, test = planted
    vectors = train.unionByName(test)
    folds = sel.stratified_folds(vectors, "headline_id", None, folds=3, repeats=1, seed=1)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 500
    heldout = sel.heldout_perplexity(vectors, folds, (2, 5), max_iter=5).collect()
    assert sorted((r.k, r.fold) for r in heldout) == [(k, f) for k in (2, 5) for f in range(3)]
    assert all(r.log_perplexity > 0 for r in heldout)
    means = {}
    for r in heldout:
        means.setdefault(r.k, []).append(r.log_perplexity)
    best = min(means, key=lambda k: (sum(means[k]) / 3, k))
    chosen = sel.choose_topic_count(spark.createDataFrame(heldout)).where("is_best").collect()
    assert [r.k for r in chosen] == [best]


def test_topic_report_writes_every_table(spark, odd):
    import tempfile
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    plan.fit_topic_report(spark, odd, k=3, out_dir=out)
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in
              ["topic_term_weights", "document_topics", "doc_lengths", "vocabulary",
               "fit_scores", "top_words", "prevalence"]}
    vocab = tables["vocabulary"]
    assert vocab.count() == tables["topic_term_weights"].count() / 3
    counts = {r.term: r.tf for r in cplan.term_counts(spark, odd).collect()}
    assert all(r.term_frequency == counts[r.term] for r in vocab.collect())
    assert tables["fit_scores"].count() == 1 and tables["top_words"].count() == 30


def test_topic_explorer_tables_come_from_one_model(spark, odd, tmp_path):
    panel = plan.publish_topic_explorer(spark, odd, k=3, out_dir=str(tmp_path), n=7).collect()
    phi = {(r.topic, r.term_id): r.weight for r in plan.topic_term_weights(spark, odd, k=3).collect()}
    share = {r.topic: r.share for r in plan.fit_topic_report(spark, odd, k=3).collect()}
    size = len(phi) // 3
    overall = [sum(share[t] * phi[t, w] for t in range(3)) for w in range(size)]
    saliency = [sum(share[t] * phi[t, w] * math.log(phi[t, w] / overall[w]) for t in range(3)) for w in range(size)]
    for t in range(3):
        relevance = [0.6 * math.log(phi[t, w]) + 0.4 * math.log(phi[t, w] / overall[w]) for w in range(size)]
        got = sorted((r for r in panel if r.topic == t), key=lambda r: r["rank"])
        assert [r.term_id for r in got] == sorted(range(size), key=lambda w: (-relevance[w], w))[:7]
        assert all(math.isclose(r.saliency, saliency[r.term_id], abs_tol=1e-12) for r in got)
        assert all(math.isclose(r.overall, overall[r.term_id]) for r in got)
    salient = {r.term_id for r in spark.read.parquet(f"{tmp_path}/salient_words").collect()}
    assert salient == set(sorted(range(size), key=lambda w: -saliency[w])[:7])
    assert spark.read.parquet(f"{tmp_path}/topic_map").count() == 3
