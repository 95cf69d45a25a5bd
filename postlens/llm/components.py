"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (``a``, ``b``, both bigint).

    The root is the smallest node of the component.  Each step hangs every
    node's larger neighbours, then its smaller ones, under its smallest
    neighbour; the steps needed grow with the logarithm of the longest path.
    Every step is written to the shared folder, so a lost executor costs one
    step at most.  Minima are combined before the shuffle, and no node's
    neighbours are gathered in one place.  Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    path = scratch_dir(spark, "components")

    def written(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{path}/{step}")
        df = spark.read.parquet(f"{path}/{step}")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, state = written(pairs, 0)
    step = 0
    while state[0]:
        step += 1
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("m").alias("b"))))
        pairs, new_state = written(small, step)
        if new_state == state:
            break
        state = new_state
    roots = pairs.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
