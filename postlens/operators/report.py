"""Topic report numbers (Sievert and Shirley, 2014): prevalence, term
relevance and saliency, inter-topic distances and a 2-D topic map."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def topic_prevalence(doc_topics: DataFrame, lengths: DataFrame,
                     key: str = "headline_id") -> DataFrame:
    """Share of all tokens per topic, ``p(t) ∝ Σ_d θ_dt · len_d``, ranked.

    One row per topic reaches the ranking window, so its single partition
    is model-sized.
    """
    joined = doc_topics.join(lengths, key)
    mass = (joined.groupBy("topic")
            .agg(F.sum(F.col("weight") * F.col("n_tokens")).alias("mass")))
    total = F.sum("mass").over(Window.partitionBy())
    w = Window.orderBy(F.col("share").desc(), F.col("topic").asc())
    shares = mass.select("topic", F.when(total > 0, F.col("mass") / total)
                         .otherwise(F.lit(0.0)).alias("share"))
    return shares.select(F.row_number().over(w).cast("int").alias("rank"),
                         F.col("topic").cast("int"), "share")


def smoothed_topic_terms(tokens: DataFrame, doc_topic: DataFrame, vocab: DataFrame,
                         key: str = "headline_id") -> DataFrame:
    """φ(t, w) = (c(t, w) + 1) / (Σ_w c(t, w) + V) for documents with one topic each.

    ``doc_topic`` maps each document to one topic.  Counts are aggregated
    per (topic, term); every pair of topic and vocabulary term gets a row.
    """
    v = vocab.select("term_id", "term")
    counts = (tokens.join(doc_topic, key)
              .select("topic", F.explode("tokens").alias("term"))
              .join(F.broadcast(v), "term")
              .groupBy("topic", "term_id").agg(F.count(F.lit(1)).alias("c")))
    # The topics are the distinct labels: few, collected to lay out the
    # topic x term grid without a cross join.
    topics = sorted(r[0] for r in doc_topic.select("topic").distinct().collect())
    grid = v.select("term_id", F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"))
    full = grid.join(counts, ["topic", "term_id"], "left").fillna(0, ["c"])
    size = F.count(F.lit(1)).over(Window.partitionBy("topic"))
    tot = F.sum("c").over(Window.partitionBy("topic"))
    return full.select("topic", "term_id", ((F.col("c") + 1) / (tot + size)).alias("phi"))


def topic_term_relevance(phi: DataFrame, prevalence: DataFrame, vocab: DataFrame,
                         lam: float = 0.6, n: int = 30) -> DataFrame:
    """Rank each topic's words by relevance, with their weight, overall share and saliency.

    relevance = λ·ln φ(t,w) + (1-λ)·ln(φ(t,w)/p(w)), p(w) = Σ_t p(t)·φ(t,w);
    saliency(w) = Σ_t p(t)·φ(t,w)·ln(φ(t,w)/p(w)).
    """
    p = prevalence.select("topic", F.col("share").alias("pt"))
    weighted = phi.join(F.broadcast(p), "topic")
    marg = (weighted.groupBy("term_id")
            .agg(F.sum(F.col("pt") * F.col("phi")).alias("pw")))
    with_pw = weighted.join(marg, "term_id")
    lift = F.log(F.col("phi") / F.col("pw"))
    sal = (with_pw.groupBy("term_id")
           .agg(F.sum(F.col("pt") * F.col("phi") * lift).alias("saliency")))
    rel = with_pw.select("topic", "term_id", F.col("phi").alias("weight"), F.col("pw").alias("overall"),
                         (F.lit(lam) * F.log("phi") + F.lit(1 - lam) * lift).alias("relevance"))
    w = Window.partitionBy("topic").orderBy(F.col("relevance").desc(), F.col("term_id").asc())
    ranked = rel.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return (ranked.join(sal, "term_id")
            .join(F.broadcast(vocab.select("term_id", "term")), "term_id")
            .select(F.col("topic").cast("int"), "rank", F.col("term_id").cast("int"),
                    "term", "weight", "overall", "relevance", "saliency"))


def topic_distances(phi: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence (natural log) between every pair of topics a < b.

    The join pairs topics per vocabulary term: its size is topics² × terms,
    bounded by the model, not by the corpus.
    """
    a = phi.select(F.col("topic").alias("topic_a"), "term_id", F.col("phi").alias("pa"))
    b = phi.select(F.col("topic").alias("topic_b"), "term_id", F.col("phi").alias("pb"))
    pairs = a.join(b, "term_id").where(F.col("topic_a") < F.col("topic_b"))
    m = (F.col("pa") + F.col("pb")) / 2

    def part(x):
        return F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / m)).otherwise(F.lit(0.0))

    return (pairs.groupBy("topic_a", "topic_b")
            .agg((0.5 * F.sum(part("pa")) + 0.5 * F.sum(part("pb"))).alias("jsd"))
            .select(F.col("topic_a").cast("int"), F.col("topic_b").cast("int"), "jsd"))


def principal_coordinates(spark: SparkSession, distances: DataFrame,
                          prevalence: DataFrame) -> DataFrame:
    """2-D classical scaling of the topic distance matrix, sized by prevalence.

    The k×k distance matrix is model-sized; it is the only thing collected.
    """
    rows = distances.collect()
    topics = sorted({r["topic_a"] for r in rows} | {r["topic_b"] for r in rows}
                    | {r["topic"] for r in prevalence.select("topic").collect()})
    index = {t: i for i, t in enumerate(topics)}
    k = len(topics)
    d = np.zeros((k, k))
    for r in rows:
        i, j = index[r["topic_a"]], index[r["topic_b"]]
        d[i, j] = d[j, i] = r["jsd"]
    if k >= 2:
        j_mat = np.eye(k) - np.ones((k, k)) / k
        b = -0.5 * j_mat @ (d ** 2) @ j_mat
        vals, vecs = np.linalg.eigh(b)
        order = np.argsort(vals)[::-1][:2]
        coords = vecs[:, order] * np.sqrt(np.clip(vals[order], 0, None))
        if coords.shape[1] < 2:
            coords = np.hstack([coords, np.zeros((k, 2 - coords.shape[1]))])
    else:
        coords = np.zeros((k, 2))
    pts = spark.createDataFrame([(int(t), float(coords[index[t], 0]), float(coords[index[t], 1]))
                                 for t in topics], "topic int, x double, y double")
    return pts.join(prevalence.select("topic", "share"), "topic", "left")
