"""The post topic: message tables, message streams and publishing back to a topic.

A message row has the columns ``msg_partition``, ``msg_offset``, ``msg_ts``,
``msg_topic`` and ``msg_value`` (the raw bytes).  A Kafka source is renamed to
that shape, so every operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

MESSAGE_SCHEMA = ("msg_partition int, msg_offset bigint, msg_ts timestamp, "
                  "msg_topic string, msg_value binary")

# Columns that identify one message; rows equal in them are stored copies.
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the message shape."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("topic").alias("msg_topic"),
        F.col("value").alias("msg_value"),
    )


def read_message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                        options: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the post topic as a streaming DataFrame.

    ``fmt="kafka"`` reads a broker topic (pass ``kafka.bootstrap.servers``,
    ``subscribe`` and ``startingOffsets`` in ``options``); any file format
    reads landed message files from ``path`` with the fixed message schema.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for key, value in options.items():
            reader = reader.option(key, value)
        return from_kafka_columns(reader.load())
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per stored message: copies (same partition and offset) collapse.

    Copies are byte-identical, so any copy may be kept.  This is one hash
    shuffle on the message key, which is close to unique and so never skewed.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def publish_posts(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                  options: dict | None = None, mode: str = "append") -> None:
    """Publish rows with a binary ``value`` column as unkeyed topic messages.

    ``fmt="kafka"`` writes to a broker topic (pass ``kafka.bootstrap.servers``
    and ``topic`` in ``options``); any file format appends the messages to
    the folder ``path``.  Only ``value`` is written: the messages have no key.
    """
    writer = df.select("value").write.format(fmt).mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(path)
