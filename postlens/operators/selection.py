"""Model selection: stratified folds, and cross-validated held-out perplexity
for choosing the number of topics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window, functions as F

from postlens.operators import topics as tp

# Most topic-model fits submitted at once during tuning.
MAX_CONCURRENT_FITS = 32


# ---------------------------------------------------------------- folds

def stratified_folds(units: DataFrame, key: str, label: str | None, folds: int = 10,
                     repeats: int = 3, seed: int = 1, buckets: int = 64) -> DataFrame:
    """Repeated folds that keep each class's share equal in every fold.

    Within each repeat and class, units are put in a seeded random order
    and dealt to folds in turn, so fold sizes differ by at most one.  To
    avoid one task per class (a class may hold a large share of all units),
    units are ranked within hash buckets and each bucket's start is offset by
    the sizes of the buckets before it.
    """
    lab = F.col(label) if label else F.lit(0)
    rep = (units.select(key, lab.alias("__label"))
           .select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat")))
    rep = (rep.withColumn("__h", F.xxhash64(F.lit(seed), F.col("repeat"), F.col(key)))
           .withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets))))
    within = Window.partitionBy("repeat", "__label", "__b").orderBy("__h", key)
    rep = rep.withColumn("__rn", F.row_number().over(within) - 1)
    sizes = rep.groupBy("repeat", "__label", "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy("repeat", "__label").orderBy("__b")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("repeat", "__label", "__b",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (rep.join(F.broadcast(offsets), ["repeat", "__label", "__b"])
            .select(key, F.col("repeat").cast("int").alias("repeat"),
                    ((F.col("__off") + F.col("__rn")) % folds).cast("int").alias("fold")))


# ---------------------------------------------------------------- topic count

def heldout_perplexity(vectors: DataFrame, folds: DataFrame, ks, key: str = "headline_id",
                       max_iter: int = 10, seed: int = 1, parallelism: int | None = None) -> DataFrame:
    """Held-out log perplexity for every k, repeat and fold.

    Each fit trains on the other folds and scores the held-out fold.  Fits
    are independent Spark jobs, submitted from a small thread pool so the
    cluster stays busy; the fold-labelled vectors are cached once.
    """
    spark = vectors.sparkSession
    # The tuning sample is small and fits run side by side, so each fit
    # gets few partitions: task overhead, not data, dominates its cost.
    data = tp.stable_layout(vectors.join(folds, key), key, partitions=2).cache()
    plan = [(k, r, f) for k in ks
            for r, f in sorted((row["repeat"], row["fold"])
                               for row in folds.select("repeat", "fold").distinct().collect())]

    def one(task):
        k, r, f = task
        in_repeat = data.where(F.col("repeat") == r)
        train = in_repeat.where(F.col("fold") != f)
        test = in_repeat.where(F.col("fold") == f)
        model = tp.fit_topics(train, k, max_iter=max_iter, seed=seed)
        return (int(k), int(r), int(f), float(model.logPerplexity(test)))

    # Each fit is a chain of small jobs whose latency is mostly scheduling,
    # so running about two fits per core keeps the executors busy.
    workers = parallelism or min(len(plan), max(2, 2 * spark.sparkContext.defaultParallelism),
                                 MAX_CONCURRENT_FITS)
    try:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            rows = list(pool.map(one, plan))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "k int, repeat int, fold int, log_perplexity double")


def choose_topic_count(heldout: DataFrame) -> DataFrame:
    """Mean held-out log perplexity per k; the smallest mean wins, ties to the smaller k."""
    means = heldout.groupBy("k").agg(F.avg("log_perplexity").alias("mean_log_perplexity"))
    w = Window.orderBy(F.col("mean_log_perplexity").asc(), F.col("k").asc())
    return means.select(F.col("k").cast("int"), "mean_log_perplexity",
                        (F.row_number().over(w) == 1).alias("is_best"))
