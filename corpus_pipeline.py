"""From raw documents to a training corpus on disk, in five stages.

Toxic documents go, one document of each group of near copies stays,
documents with benchmark passages go, the rest is mixed by source and stored
as token ids in the mixed order.  Each stage's result is written and read
back, so a lost executor or a failed stage never repeats the ones before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm.decontaminate import drop_contaminated
from postlens.llm.mixing import add_mix_position
from postlens.llm.similar_sets import drop_near_duplicates
from postlens.llm.token_files import store_tokens
from postlens.llm.toxicity import drop_toxic
from postlens.session import scratch_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the labelled ones, does not call toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``mix_position``, the order in which the sources mix to their target weights."""
    return add_mix_position(docs)


def store_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the mixed order and say where each document lies."""
    return store_tokens(docs, order_by="mix_position")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", store_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = scratch_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
