import numpy as np
from pyspark.sql import functions as F

from postlens.operators import discriminant as dis
from postlens.operators import selection as sel
from postlens.plans import corpus as cplan
from postlens.plans import selection as plan


def test_stratified_folds_laws(spark, odd):
    folds = plan.stratified_folds(spark, odd)
    labels = (spark.read.parquet(f"{odd}/doc_labels.parquet")
              .select("headline_id", "label").dropDuplicates(["headline_id"]))
    n_units = labels.count()
    assert folds.count() == 3 * n_units
    assert folds.select("headline_id", "repeat").distinct().count() == 3 * n_units
    sizes = (folds.join(labels, "headline_id").groupBy("repeat", "label", "fold").count()
             .groupBy("repeat", "label").agg(F.max("count").alias("hi"), F.min("count").alias("lo"),
                                             F.count("*").alias("n_folds")))
    for r in sizes.collect():
        assert r.hi - r.lo <= 1
    again = plan.stratified_folds(spark, odd)
    assert folds.exceptAll(again).count() == 0


def test_folds_balance_with_many_buckets(spark):
    units = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("y"))
    folds = sel.stratified_folds(units, "k", "y", folds=7, repeats=2, seed=5, buckets=16)
    sizes = folds.join(units, "k").groupBy("repeat", "y", "fold").count().collect()
    by = {}
    for r in sizes:
        by.setdefault((r.repeat, r.y), []).append(r["count"])
    assert all(len(v) == 7 and max(v) - min(v) <= 1 for v in by.values())


def numpy_discriminant(x, y, n_components, tol=1e-8):
    classes = sorted(set(y))
    counts = np.array([np.sum(y == c) for c in classes], dtype=float)
    means = np.vstack([x[y == c].mean(axis=0) for c in classes])
    priors = counts / counts.sum()
    within = sum((x[y == c] - means[i]).T @ (x[y == c] - means[i]) for i, c in enumerate(classes))
    cov = within / (len(y) - len(classes))
    vals, vecs = np.linalg.eigh(cov)
    keep = vals > tol * vals.max()
    whiten = vecs[:, keep] / np.sqrt(vals[keep])
    center = priors @ means
    m = (means - center) @ whiten
    bvals, bvecs = np.linalg.eigh((m.T * priors) @ m)
    order = np.argsort(bvals)[::-1][:min(n_components, len(classes) - 1)]
    z = (x - center) @ whiten @ bvecs[:, order]
    cz = m @ bvecs[:, order]
    score = np.log(priors) - 0.5 * ((z[:, None, :] - cz[None, :, :]) ** 2).sum(axis=2)
    return np.array(classes)[score.argmax(axis=1)]


def test_discriminant_matches_numpy(spark, odd):
    counts = cplan.vectorize_pattern(spark, odd)
    d = counts.agg(F.max("term_id")).first()[0] + 1
    units = plan.labelled_units(spark, odd)
    ids = sorted(r.headline_id for r in units.collect())
    label = {r.headline_id: r.label for r in units.collect()}
    pos = {h: i for i, h in enumerate(ids)}
    x = np.zeros((len(ids), d))
    for r in counts.collect():
        if r.headline_id in pos:
            x[pos[r.headline_id], r.term_id] = r["count"]
    y = np.array([label[h] for h in ids])
    want = numpy_discriminant(x, y, 7)
    got = {r.headline_id: (r.label, r.predicted) for r in plan.discriminant_classifier(spark, odd).collect()}
    assert len(got) == len(ids)
    agree = np.mean([got[h][1] == want[i] for i, h in enumerate(ids)])
    assert agree >= 0.99
    accuracy = np.mean([got[h][0] == got[h][1] for h in ids])
    assert accuracy >= 0.6


def test_grid_search_marks_invalid_sizes(spark, odd):
    grid = {r.n_components: r for r in plan.discriminant_grid_search(spark, odd).collect()}
    assert sorted(grid) == [5, 7, 9, 11]
    assert not grid[9].valid and grid[9].mean_accuracy is None and grid[9]["rank"] is None
    assert not grid[11].valid
    valid = [grid[5], grid[7]]
    assert sorted(r["rank"] for r in valid) == [1, 2]
    assert all(0 <= r.mean_accuracy <= 1 for r in valid)


def test_unlabelled_predictions_use_seen_labels(spark, odd):
    pred = plan.predict_headline_subjects(spark, odd)
    heads = spark.read.parquet(f"{odd}/headlines.parquet").count()
    assert pred.count() == heads - plan.labelled_units(spark, odd).count()
    seen = {r.label for r in plan.labelled_units(spark, odd).select("label").distinct().collect()}
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= seen


def test_discriminant_of_twenty_thousand_terms(spark):
    """Every term stands for fifty copies of itself, which leaves the exact answer that NumPy finds for one of each."""
    n_terms, copies, n_docs = 400, 50, 1500
    rng = np.random.default_rng(11)
    common = 1 / np.arange(1, n_terms + 1)
    tilted = common * np.exp(0.7 * rng.standard_normal((4, n_terms)))
    y = rng.integers(0, 4, n_docs)
    x = np.stack([np.bincount(rng.choice(n_terms, 15, p=tilted[c] / tilted[c].sum()), minlength=n_terms) for c in y])
    rows = [(i, int(y[i]), [i % 3], np.flatnonzero(x[i]).tolist(), x[i][x[i] > 0].astype(float).tolist()) for i in range(n_docs)]
    docs = spark.createDataFrame(rows, "headline_id long, label int, folds array<int>, idx array<int>, val array<double>")
    docs = (docs.withColumn("idx", F.expr(f"flatten(transform(idx, i -> sequence(i * {copies}, i * {copies} + {copies - 1})))"))
            .withColumn("val", F.expr(f"flatten(transform(val, v -> array_repeat(v, {copies})))")).repartition(3))
    model, left_out = dis.fit_discriminants(docs, n_terms * copies, [None, (0, 1)])
    assert model.axes.shape == (n_terms * copies, 3)
    predicted = {row.headline_id: row.predicted for row in dis.predict_classes(docs, model, 2).collect()}
    want = numpy_discriminant(x.astype(float), y, 2)
    assert np.mean([predicted[i] == want[i] for i in range(n_docs)]) >= 0.99
    train = np.arange(n_docs) % 3 != 1
    own = left_out.classify(np.repeat(x[train], copies, axis=1) @ left_out.axes, 3)
    assert np.mean(own == numpy_discriminant(x[train].astype(float), y[train], 3)) >= 0.99


def test_discriminant_without_terms_or_with_one_class(spark):
    schema = "headline_id long, label int, folds array<int>, idx array<int>, val array<double>"
    docs = spark.createDataFrame([(1, 5, [], [], []), (2, 5, [], [], []), (3, 6, [], [], [])], schema)
    model, = dis.fit_discriminants(docs, 4, [None])
    assert {row.predicted for row in dis.predict_classes(docs, model, 7).collect()} == {5}
    one, = dis.fit_discriminants(docs.where("label = 6"), 4, [None])
    assert {row.predicted for row in dis.predict_classes(docs, one, 7).collect()} == {6}
