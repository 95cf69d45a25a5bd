"""The daily job: ingest, choose the topic count, fit topics, rebuild the dashboard.

The four steps run in that order as one Spark application, each writing its
tables under one output folder.  The topic count chosen in step two is
handed to the fit in step three.  A later run over the same folder skips steps
that finished and whose input files are unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.operators import decode as dec
from postlens.operators import snapshots as snap
from postlens.operators import trends as tr
from postlens.plans import posts, selection, snapshots, topics
from postlens.session import scratch_dir
from postlens.sources.tables import list_names, put_text, read_csv_snapshot, table_signature, write_csv, write_table

# The Parquet tables of each step, by folder.
WRITTEN = [
    (1, "ingest", ["archive", "quarantine", "trends"]),
    (2, "topics", ["choice"]),
    (3, "topics/report", ["topic_term_weights", "document_topics", "doc_lengths", "vocabulary", "fit_scores",
                          "top_words", "prevalence"]),
    (3, "topics/explorer", ["topic_terms", "prevalence", "all_words", "word_panel", "salient_words",
                            "topic_distances", "topic_map"]),
    (4, "dashboard", ["tagged_rows", "map", "top_hashtags", "summary"]),
]


def ingest_topic(spark: SparkSession, data_dir: str, out: str) -> None:
    """Archive the topic's posts, and write bad messages, trend counts and a new full-data-set export."""
    messages = posts.messages(spark, data_dir)
    schema = posts.payload_schema(spark, data_dir)
    decoded = dec.decode_posts(messages, schema, keep=["msg_ts"])
    write_table(decoded.withColumn("publish_date", F.to_date("created_time")),
                f"{out}/ingest/archive", partition_by=["publish_date"])
    archived = spark.read.parquet(f"{out}/ingest/archive")
    write_table(dec.quarantine_bad_messages(messages, schema), f"{out}/ingest/quarantine")
    write_table(tr.windowed_hashtag_counts(dec.explode_hashtags(archived)), f"{out}/ingest/trends")
    write_csv(snap.full_data_set(archived), f"{out}/ingest/export")


def choose_topic_count(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the held-out perplexity of every topic count on a sample of the corpus."""
    write_table(selection.tune_topic_count(spark, data_dir), f"{out}/topics/choice")


def fit_topics(spark: SparkSession, data_dir: str, out: str) -> None:
    """Fit the topic model on the whole corpus with the chosen count; write its report and explorer."""
    k = int(spark.read.parquet(f"{out}/topics/choice").where("is_best").first()["k"])
    topics.fit_topic_report(spark, data_dir, k=k, out_dir=f"{out}/topics/report")
    topics.publish_topic_explorer(spark, data_dir, k=k, out_dir=f"{out}/topics/explorer")


def rebuild_dashboard(spark: SparkSession, data_dir: str, out: str) -> None:
    """Rebuild the dashboard tables from the newest snapshot export."""
    snapshots.dashboard_from_snapshot(spark, data_dir, out_dir=f"{out}/dashboard")


#: The steps in their order, each with the stored tables that it depends on.
STEPS = [
    (ingest_topic, ("post_messages",)),
    (choose_topic_count, ("headlines", "lemma_lexicon")),
    (fit_topics, ("headlines", "lemma_lexicon")),
    (rebuild_dashboard, ("mention_snapshots",)),
]


def run_steps(spark: SparkSession, data_dir: str, out: str, steps: list = STEPS) -> list[str]:
    """Run the steps whose tables changed since they last finished in ``out``; returns their names.

    A finished step leaves a small file named for the state of its inputs
    (paths, sizes and times of their files).  So a run that was cut short goes
    on with the step that it was in, which writes its tables anew.
    """
    marks = sorted(name.split("-") for name in list_names(spark, f"{out}/finished") if name[0] not in "._")
    latest = {name: inputs for _, name, inputs in marks}
    ran = []
    for step, tables in steps:
        files = repr(table_signature(spark, data_dir, tables))
        inputs = hashlib.sha256(files.encode()).hexdigest()
        if latest.get(step.__name__) != inputs:
            step(spark, data_dir, out)
            put_text(spark, f"{out}/finished/{len(marks) + len(ran):08}-{step.__name__}-{inputs}", files)
            ran.append(step.__name__)
    return ran


def run_daily_analysis(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Run the daily chain and return one row per written table with its number of rows.

    Ingest, choice of the topic count, topic fit and dashboard follow each
    other.  With the ``out_dir`` of an earlier run, only steps with changed or
    unfinished work run again.
    """
    out = out_dir or scratch_dir(spark, "daily")
    run_steps(spark, data_dir, out)

    export = snap.full_data_set(spark.read.parquet(f"{out}/ingest/archive"))
    written = [(step, f"{folder}/{name}") for step, folder, names in WRITTEN for name in names]
    rows = [(step, name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()) for step, name in written]
    rows.append((1, "ingest/export", f"{out}/ingest/export",
                 read_csv_snapshot(spark, f"{out}/ingest/export", export.schema).count()))
    return spark.createDataFrame(sorted(rows), "step int, name string, path string, n bigint")
