"""Topic-model jobs over the headline corpus: fit, scores, words, mixtures,
the written topic report, stand-in topics from labels, and the topic map."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import alignment as al
from postlens.operators import features as fe
from postlens.operators import report as rp
from postlens.operators import text as tx
from postlens.operators import topics as tp
from postlens.plans import corpus as cp
from postlens.session import scratch_dir
from postlens.sources.tables import read_table, table_signature, write_table

VOCAB_SIZE = 500
MIN_DF = 3
MAX_ITER = 10
SEED = 1

_MODELS: dict = {}
_INPUTS: dict = {}


class TopicInputs:
    """Stemmed tokens, vocabulary, long-form counts and count vectors of the corpus."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.docs = cp.headlines(spark, data_dir)
        # Tokens feed the vocabulary, the counts and the report, and the
        # vectors are scanned once per model iteration: both are persisted
        # (spilling to disk when memory is short) instead of recomputed.
        self.tokens = cp.gathered_stem_tokens(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
        self.vocab = fe.fit_vocabulary(self.tokens, VOCAB_SIZE, MIN_DF).cache()
        self.vocab_size = self.vocab.count()
        if self.vocab_size == 0:
            raise ValueError("no term reaches the minimum document frequency")
        self.counts = fe.vectorize_counts(self.tokens, self.vocab)
        self.vectors = tp.stable_layout(
            fe.count_vectors(self.tokens, self.vocab).select("headline_id", "features")
        ).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drop the persisted tokens, vocabulary and vectors."""
        for df in (self.vectors, self.vocab, self.tokens):
            df.unpersist()


def chosen_topic_count(spark: SparkSession, data_dir: str) -> int:
    """The topic count chosen by cross-validated held-out perplexity."""
    from postlens.plans import selection
    best = selection.tune_topic_count(spark, data_dir).where("is_best").first()
    return int(best["k"])


def fitted_model(spark: SparkSession, data_dir: str, k: int | None = None
                 ) -> tuple[LDAModel, TopicInputs, int]:
    """Fit (or reuse within this process) the topic model on the whole corpus."""
    if k is None:
        k = chosen_topic_count(spark, data_dir)
    sig = (table_signature(spark, data_dir, ["headlines"]), id(spark))
    inputs = _INPUTS.get(sig)
    if inputs is None:
        for old in _INPUTS.values():
            old.release()
        _INPUTS.clear()
        inputs = TopicInputs(spark, data_dir)
        _INPUTS[sig] = inputs
    key = sig + (k,)
    model = _MODELS.get(key)
    if model is None:
        model = tp.fit_topics(inputs.vectors, k, max_iter=MAX_ITER, seed=SEED)
        _MODELS[key] = model
    return model, inputs, k


def topic_term_weights(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Each topic's full distribution over the vocabulary."""
    model, _, _ = fitted_model(spark, data_dir, k)
    return tp.topic_term_matrix(model)


def topic_fit_scores(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Log-likelihood bound and log perplexity of the fitted model on its corpus."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    return tp.fit_scores(spark, model, inputs.vectors, inputs.counts)


def topic_top_words(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Each topic's ten heaviest words."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    return tp.topic_top_words(tp.topic_term_matrix(model), inputs.vocab, 10)


def document_topic_mixture(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Each headline's topic mixture with its dominant topic."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    return tp.document_topics(model, inputs.vectors)


def group_texts_by_topic(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Headlines per dominant topic."""
    model, inputs, k = fitted_model(spark, data_dir, k)
    return tp.group_texts_by_topic(tp.document_topics(model, inputs.vectors), k)


def topic_trends_by_day(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Headlines per publication day and dominant topic."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    return tp.topic_trends_by_day(tp.document_topics(model, inputs.vectors), inputs.docs)


def topic_map_coordinates(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Fitted topics on a 2-D map by principal coordinates of their
    Jensen-Shannon divergences, with each topic's prevalence share."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    phi = tp.topic_term_matrix(model).withColumnRenamed("weight", "phi")
    doc_topics = tp.document_topics(model, inputs.vectors)
    prevalence = rp.topic_prevalence(doc_topics, tx.doc_lengths(inputs.tokens))
    return rp.principal_coordinates(spark, rp.topic_distances(phi), prevalence)


def fit_topic_report(spark: SparkSession, data_dir: str, k: int | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Fit on the whole corpus and write the topic report tables.

    Written: term weights for the whole vocabulary, document mixtures,
    document lengths, the vocabulary with corpus term counts, the fit
    scores and each topic's ten heaviest words.  Returns the topics ranked
    by prevalence.
    """
    model, inputs, k = fitted_model(spark, data_dir, k)
    out = out_dir or scratch_dir(spark, "topic-report")
    phi = tp.topic_term_matrix(model)
    write_table(phi, f"{out}/topic_term_weights")
    doc_topics_path = write_table(tp.document_topics(model, inputs.vectors),
                                  f"{out}/document_topics")
    lengths_path = write_table(tx.doc_lengths(inputs.tokens), f"{out}/doc_lengths")
    term_freq = fe.vocab_term_frequency(inputs.tokens, inputs.vocab).select(
        "term_id", F.col("tf").alias("term_frequency"))
    write_table(inputs.vocab.join(term_freq, "term_id").select(
        "term_id", "term", "tf", "df", "term_frequency"), f"{out}/vocabulary")
    write_table(tp.fit_scores(spark, model, inputs.vectors, inputs.counts), f"{out}/fit_scores")
    write_table(tp.topic_top_words(phi, inputs.vocab, 10), f"{out}/top_words")
    prevalence = rp.topic_prevalence(spark.read.parquet(doc_topics_path),
                                     spark.read.parquet(lengths_path))
    write_table(prevalence, f"{out}/prevalence")
    return spark.read.parquet(f"{out}/prevalence")


def publish_topic_explorer(spark: SparkSession, data_dir: str, k: int | None = None,
                           out_dir: str | None = None, n: int = 30, lam: float = 0.6) -> DataFrame:
    """Write what an interactive topic report shows, all from one fitted model, and return the word panel.

    Written: each topic's ``n`` words by relevance (``word_panel``), the ``n``
    most salient words of the vocabulary (``salient_words``), the distance
    between topics (``topic_distances``) and the topics' places on a map
    (``topic_map``).
    """
    model, inputs, _ = fitted_model(spark, data_dir, k)
    out = out_dir or scratch_dir(spark, "topic-explorer")
    phi = spark.read.parquet(write_table(tp.topic_term_matrix(model).withColumnRenamed("weight", "phi"),
                                         f"{out}/topic_terms"))
    prevalence = spark.read.parquet(write_table(
        rp.topic_prevalence(tp.document_topics(model, inputs.vectors), tx.doc_lengths(inputs.tokens)),
        f"{out}/prevalence"))
    words = spark.read.parquet(write_table(
        rp.topic_term_relevance(phi, prevalence, inputs.vocab, lam, inputs.vocab_size), f"{out}/all_words"))
    write_table(words.where(F.col("rank") <= n), f"{out}/word_panel")
    write_table(words.select("term_id", "term", "overall", "saliency").dropDuplicates(["term_id"])
                .orderBy(F.desc("saliency"), "term_id").limit(n), f"{out}/salient_words")
    distances = spark.read.parquet(write_table(rp.topic_distances(phi), f"{out}/topic_distances"))
    write_table(rp.principal_coordinates(spark, distances, prevalence), f"{out}/topic_map")
    return spark.read.parquet(f"{out}/word_panel").select(
        "topic", "rank", "term_id", "term", "weight", "overall", "relevance", "saliency")


def align_refitted_topics(spark: SparkSession, data_dir: str, k: int | None = None, store: str | None = None) -> DataFrame:
    """Match the topics fitted on all headlines with those fitted before the latest day of publication.

    The earlier fit is stored as a day's run leaves it for the next one; under
    ``store`` also lie today's term weights, numbered like the topics that
    they continue.
    """
    store = store or scratch_dir(spark, "topic-fits")
    model, inputs, k = fitted_model(spark, data_dir, k)
    latest = inputs.docs.agg(F.max("publish_date")).first()[0]
    earlier = inputs.vectors.join(inputs.docs.where(F.col("publish_date") < F.lit(latest)).select("headline_id"), "headline_id")
    earlier = tp.stable_layout(earlier).persist()
    schema = "topic int, term_id int, weight double"
    if earlier.where(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x) > 0).isEmpty():
        before = spark.createDataFrame([], schema)
    else:
        before = tp.topic_term_matrix(tp.fit_topics(earlier, k, max_iter=MAX_ITER, seed=SEED))
    earlier.unpersist()
    write_table(before, f"{store}/before")
    phi = tp.topic_term_matrix(model)
    matches = al.match_topics(al.topic_divergences(phi, spark.read.parquet(f"{store}/before")))
    write_table(al.keep_numbers(phi, matches), f"{store}/today")
    return matches


def text_assigner(spark: SparkSession, data_dir: str, k: int | None = None) -> PipelineModel:
    """The fitted topic model behind its vocabulary: gives stemmed ``tokens`` their topic mixture."""
    model, inputs, _ = fitted_model(spark, data_dir, k)
    return PipelineModel([fe.count_model(inputs.vocab), model])


# ------------------------------------------------------------ stand-in topics

def _label_topics(spark: SparkSession, data_dir: str):
    tokens = cp.stem_tokens(spark, data_dir)
    labels = (read_table(spark, data_dir, "doc_labels")
              .select("headline_id", F.col("label").cast("int").alias("topic"))
              .dropDuplicates(["headline_id"]))
    labelled = tokens.join(labels, "headline_id")
    return tokens, labels, labelled


def label_topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence of stand-in topics: each curated label is a topic with weight 1."""
    tokens, labels, _ = _label_topics(spark, data_dir)
    doc_topics = labels.select("headline_id", "topic", F.lit(1.0).alias("weight"))
    return rp.topic_prevalence(doc_topics, tx.doc_lengths(tokens))


def _label_phi(spark: SparkSession, data_dir: str):
    tokens, labels, _ = _label_topics(spark, data_dir)
    vocab = fe.fit_vocabulary(tokens, VOCAB_SIZE, MIN_DF)
    phi = rp.smoothed_topic_terms(tokens, labels, vocab)
    doc_topics = labels.select("headline_id", "topic", F.lit(1.0).alias("weight"))
    prevalence = rp.topic_prevalence(doc_topics, tx.doc_lengths(tokens))
    return phi, prevalence, vocab


def label_topic_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 words of each stand-in topic by relevance (λ = 0.6), with saliency."""
    phi, prevalence, vocab = _label_phi(spark, data_dir)
    return rp.topic_term_relevance(phi, prevalence, vocab, lam=0.6, n=30).drop("weight", "overall")


def label_topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon divergence between every pair of stand-in topics."""
    phi, _, _ = _label_phi(spark, data_dir)
    return rp.topic_distances(phi)
