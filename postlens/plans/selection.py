"""Model-selection jobs: stratified folds, the discriminant classifier and
its grid search, and the cross-validated choice of the topic count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import discriminant as dis
from postlens.operators import features as fe
from postlens.operators import selection as sel
from postlens.operators import text as tx
from postlens.plans import corpus as cp
from postlens.session import scratch_dir
from postlens.sources.tables import read_table, table_signature, write_table

FOLDS = 10
REPEATS = 3
SEED = 1
N_COMPONENTS = 7
GRID = (5, 7, 9, 11)
TOPIC_COUNTS = (5, 7, 9, 11)
SAMPLE_SIZE = 8000
PATTERN_MIN_DF = 10

_HELDOUT: dict = {}


def labelled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled headlines with their label (repeated label rows once)."""
    labels = (read_table(spark, data_dir, "doc_labels")
              .select("headline_id", F.col("label").cast("int").alias("label"))
              .dropDuplicates(["headline_id"]))
    heads = read_table(spark, data_dir, "headlines").select("headline_id")
    return labels.join(heads, "headline_id", "left_semi")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten folds, three repeats, class shares equal in every fold."""
    units = read_table(spark, data_dir, "doc_labels").select(
        "headline_id", "label").dropDuplicates(["headline_id"])
    return sel.stratified_folds(units, "headline_id", "label", FOLDS, REPEATS, SEED)


def _pattern_features(spark: SparkSession, data_dir: str):
    """Pattern-term counts of the whole corpus, written once to a scratch table.

    The counts feed a statistics pass and one or more scoring passes; a
    written table cuts the lineage back to the text chain and holds no
    executor memory between jobs.
    """
    lemmas = cp.lemma_tokens(spark, data_dir)
    vocab, counts = fe.vectorize_pattern(lemmas, min_df=PATTERN_MIN_DF)
    path = write_table(counts.select("headline_id", "term_id", "count"),
                       scratch_dir(spark, "pattern-counts"))
    counts = spark.read.parquet(path)
    d = counts.agg(F.coalesce(F.max("term_id") + 1, F.lit(0))).first()[0]
    return vocab, counts, int(d)


def _labelled_rows(counts: DataFrame, units: DataFrame, folds: DataFrame | None = None) -> DataFrame:
    """Labelled headlines as sparse rows with their fold in each repeat, written once for the passes of the fit."""
    if folds is None:
        units = units.withColumn("folds", F.array().cast("array<int>"))
    else:
        by_repeat = F.array_sort(F.collect_list(F.struct("repeat", "fold")))["fold"]
        units = units.join(folds.groupBy("headline_id").agg(by_repeat.alias("folds")), "headline_id")
    spark = counts.sparkSession
    rows = dis.docs_as_rows(counts, units).repartition(spark.sparkContext.defaultParallelism)
    return spark.read.parquet(write_table(rows, scratch_dir(spark, "labelled-rows")))


def discriminant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted subject of every labelled headline (7 discriminant directions)."""
    _, counts, d = _pattern_features(spark, data_dir)
    rows = _labelled_rows(counts, labelled_units(spark, data_dir))
    model, = dis.fit_discriminants(rows, d, [None])
    return (rows.select("headline_id", "label")
            .join(dis.predict_classes(rows, model, N_COMPONENTS), "headline_id"))


def predict_headline_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted subject of every headline without a curated label."""
    _, counts, d = _pattern_features(spark, data_dir)
    units = labelled_units(spark, data_dir)
    model, = dis.fit_discriminants(_labelled_rows(counts, units), d, [None])
    heads = read_table(spark, data_dir, "headlines").select("headline_id")
    unlabelled = heads.join(units, "headline_id", "left_anti")
    return dis.predict_classes(dis.docs_as_rows(counts, unlabelled), model, N_COMPONENTS)


def discriminant_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out accuracy over 10 folds x 3 repeats per number of components.

    All 30 training sets are fitted in the same passes over the data, once
    for the largest number of components; smaller ones use its first directions.
    """
    _, counts, d = _pattern_features(spark, data_dir)
    units = labelled_units(spark, data_dir)
    folds = sel.stratified_folds(units, "headline_id", "label", FOLDS, REPEATS, SEED)
    n_classes = units.select("label").distinct().count()
    valid = [g for g in GRID if g <= n_classes - 1]
    accuracy = {}
    if valid:
        held_out = [(repeat, fold) for repeat in range(REPEATS) for fold in range(FOLDS)]
        scores = dis.heldout_accuracy(_labelled_rows(counts, units, folds), d, held_out, valid)
        accuracy = dict(scores.groupBy("n_components").agg(F.avg("accuracy")).collect())
    best_first = sorted(accuracy, key=lambda g: (-accuracy[g], g))
    rows = [(g, g in accuracy, accuracy.get(g), best_first.index(g) + 1 if g in accuracy else None) for g in GRID]
    return spark.createDataFrame(rows, "n_components int, valid boolean, mean_accuracy double, rank int")


# ------------------------------------------------------------ topic count

def heldout_topic_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log perplexity per topic count, repeat and fold on the tuning sample."""
    key = (table_signature(spark, data_dir, ["headlines", "lemma_lexicon"]), id(spark))
    cached = _HELDOUT.get(key)
    if cached is not None:
        return spark.createDataFrame(cached, "k int, repeat int, fold int, log_perplexity double")
    sample = tx.corpus_sample(read_table(spark, data_dir, "headlines"), SAMPLE_SIZE, SEED)
    # The sample is at most SAMPLE_SIZE rows: spread it over the cores for the text work.
    sample = sample.repartition(spark.sparkContext.defaultParallelism, "headline_id")
    lemmas = tx.lemma_corpus(sample, cp.lexicon(spark, data_dir)).select(
        "headline_id", "tokens").cache()
    vocab, _ = fe.vectorize_pattern(lemmas, min_df=PATTERN_MIN_DF)
    terms = fe.pattern_terms(lemmas, "tokens", "terms")
    vectors = fe.count_vectors(terms, vocab, "terms").select("headline_id", "features")
    folds = sel.stratified_folds(lemmas, "headline_id", None, FOLDS, REPEATS, SEED)
    heldout = sel.heldout_perplexity(vectors, folds, TOPIC_COUNTS, max_iter=10, seed=SEED)
    rows = [tuple(r) for r in heldout.collect()]
    lemmas.unpersist()
    _HELDOUT[key] = rows
    return spark.createDataFrame(rows, "k int, repeat int, fold int, log_perplexity double")


def tune_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out perplexity per topic count; the best one feeds the full fit."""
    return sel.choose_topic_count(heldout_topic_perplexity(spark, data_dir))
