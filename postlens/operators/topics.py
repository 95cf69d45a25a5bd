"""Latent Dirichlet allocation topic models with Spark MLlib.

The model is fitted with MLlib's online variational Bayes optimizer
(Hoffman, Blei and Bach, 2010).  Its outputs are exposed as long-form
DataFrames keyed by topic, term and document id, never by position in a
weight-sorted list.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from postlens.operators.text import stem_corpus


def stable_layout(vectors: DataFrame, key: str = "headline_id",
                  partitions: int | None = None) -> DataFrame:
    """Hash-partition by document id and sort within partitions.

    MLlib's seeded mini-batch sampling is reproducible only for the same
    partitioning; fixing the layout makes a seed reproduce the same fit.
    """
    n = partitions or vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.repartition(n, key).sortWithinPartitions(key)


def fit_topics(vectors: DataFrame, k: int, max_iter: int = 10, seed: int = 1,
               subsampling_rate: float = 0.05, learning_offset: float = 1024.0,
               features_col: str = "features") -> LDAModel:
    """Fit an LDA model with ``k`` topics on count vectors."""
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online",
              featuresCol=features_col, subsamplingRate=subsampling_rate,
              learningOffset=learning_offset)
    return lda.fit(vectors)


def topic_term_matrix(model: LDAModel) -> DataFrame:
    """Every topic's full distribution over the vocabulary:
    ``topic, term_id, weight``; weights within a topic sum to 1."""
    topics = model.describeTopics(model.vocabSize())
    pairs = F.arrays_zip(F.col("termIndices").alias("term_id"),
                         F.col("termWeights").alias("weight"))
    return (topics.select(F.col("topic").cast("int").alias("topic"),
                          F.explode(pairs).alias("p"))
            .select("topic", F.col("p.term_id").cast("int").alias("term_id"),
                    F.col("p.weight").cast("double").alias("weight")))


def topic_top_words(phi: DataFrame, vocab: DataFrame, n: int = 10) -> DataFrame:
    """Each topic's ``n`` heaviest terms (ties to the smaller id), with words.

    ``phi`` has one row per topic and term, so each window partition holds
    one topic's vocabulary: model-sized.  The vocabulary is capped and
    broadcast.
    """
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    top = phi.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return (top.join(F.broadcast(vocab.select("term_id", "term")), "term_id")
            .select("topic", "rank", "term_id", "term", "weight"))


def fit_scores(spark: SparkSession, model: LDAModel, vectors: DataFrame,
               counts: DataFrame) -> DataFrame:
    """Log-likelihood bound, log perplexity and in-vocabulary tokens of a corpus."""
    ll = float(model.logLikelihood(vectors))
    n_tokens = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long")).first()[0]
    # Perplexity is the bound per token, so it needs no second pass.
    return spark.createDataFrame([(ll, -ll / n_tokens if n_tokens else None, int(n_tokens))],
                                 "log_likelihood double, log_perplexity double, n_tokens bigint")


def leading_topics(texts: DataFrame, assigner: PipelineModel, text_col: str = "text") -> DataFrame:
    """Add ``n_terms``, ``topic`` and ``weight``: the heaviest topic of each text (ties to the lower one).

    ``n_terms`` counts the text's vocabulary terms; a text without any has no topic.
    """
    mixed = assigner.transform(stem_corpus(texts, text_col))
    theta = vector_to_array("topicDistribution")
    read = mixed.select(*texts.columns, theta.alias("theta"),
                        F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x).cast("long").alias("n_terms"))
    found = F.col("n_terms") > 0
    return read.select(*texts.columns, "n_terms",
                       F.when(found, F.array_position("theta", F.array_max("theta")) - 1).cast("int").alias("topic"),
                       F.when(found, F.array_max("theta")).alias("weight"))


def document_topics(model: LDAModel, vectors: DataFrame, key: str = "headline_id") -> DataFrame:
    """Topic mixture of every document, with its dominant topic marked.

    A document without vocabulary terms gets weight 0 everywhere and no
    dominant topic.  The dominant topic is the first position of the
    largest weight (ties to the lower topic), computed per row.
    """
    mixed = model.transform(vectors).select(
        key, vector_to_array("topicDistribution").alias("theta"),
        F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x).alias("mass"))
    mixed = mixed.withColumn(
        "theta", F.when(F.col("mass") > 0, F.col("theta"))
        .otherwise(F.transform("theta", lambda _: F.lit(0.0))))
    dominant = F.when(F.col("mass") > 0,
                      F.array_position("theta", F.array_max("theta")) - 1)
    # For an inner explode Spark would filter on the mixture's size, and infer every mixture twice.
    return (mixed.select(key, dominant.alias("dominant"),
                         F.posexplode_outer("theta").alias("topic", "weight"))
            .select(key, F.col("topic").cast("int").alias("topic"),
                    F.col("weight").cast("double").alias("weight"),
                    F.coalesce(F.col("dominant") == F.col("topic"), F.lit(False))
                    .alias("is_dominant")))


def group_texts_by_topic(doc_topics: DataFrame, k: int) -> DataFrame:
    """Documents led by each topic, including topics that lead none."""
    spark = doc_topics.sparkSession
    counts = (doc_topics.where("is_dominant").groupBy("topic")
              .agg(F.count(F.lit(1)).cast("long").alias("n_docs")))
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    return (topics.join(counts, "topic", "left")
            .select("topic", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs")))


def topic_trends_by_day(doc_topics: DataFrame, docs: DataFrame,
                        key: str = "headline_id", date_col: str = "publish_date") -> DataFrame:
    """Headlines per publication day and dominant topic."""
    led = doc_topics.where("is_dominant").select(key, "topic")
    dated = docs.select(key, date_col).where(F.col(date_col).isNotNull())
    return (led.join(dated, key).groupBy(date_col, "topic")
            .agg(F.count(F.lit(1)).cast("long").alias("n_docs")))
