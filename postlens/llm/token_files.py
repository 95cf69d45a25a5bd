"""Token-id files: a corpus as coded id blocks in a chosen document order, written and read in parallel.

The files are Parquet.  Each row is a segment of whole documents: their ids
as independently coded, checksummed blocks, and the documents' lengths.
Spark's commit protocol covers executors that are lost while writing.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postlens.llm.range_coder import BLOCK_IDS, MAX_LANES, decode_ids, encode_ids
from postlens.llm.textscan import text_slices
from postlens.llm.tokenizer import read_tokenizer, shared_encoder
from postlens.session import scratch_dir, ship_package

SEGMENT_IDS = BLOCK_IDS * MAX_LANES
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int64()), ("n_ids", pa.int64()), ("base_bits", pa.int32()),
    ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("block_words", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64())), ("blocks", pa.binary())])
SEGMENT_SCHEMA = ("part int, segment bigint, n_ids bigint, base_bits int, doc_id array<bigint>, n_tokens array<bigint>, "
                  "block_words array<int>, block_crc32 array<bigint>, blocks binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, order_by: str = "doc_id") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending ``order_by``.

    Null texts count as empty; null keys come first; rows with the same key
    are ordered by their text.  Only ``doc_id``, ``text`` and the key are
    used.  An empty table gives files without segments.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        encoder = shared_encoder(vocabulary.value)
        part, segment = TaskContext.get().partitionId(), 0
        held, lengths, doc_ids = [], [], []

        def pack():
            ids = np.concatenate(held)
            payload, n_words, checksums, base_bits = encode_ids(ids)
            row = [part, segment, len(ids), base_bits, doc_ids, lengths, n_words, checksums, payload]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT)], schema=_SEGMENT)

        for batch in batches:
            own_ids = batch.column(0).to_pylist()
            for piece in text_slices(batch.column(1)):
                ids, bounds = encoder.encode_slice(piece)
                ids = np.insert(ids, bounds[1:], end_id)
                n = np.diff(bounds) + 1
                if held and sum(map(len, held)) + len(ids) > SEGMENT_IDS:
                    yield pack()
                    segment += 1
                    held, lengths, doc_ids = [], [], []
                held.append(ids)
                lengths.extend(n.tolist())
                doc_ids.extend(own_ids[piece.row:piece.row + len(n)])
        if held:
            yield pack()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text", F.col(order_by).alias("key"))
               .repartitionByRange("key").sortWithinPartitions("key", "text").select("doc_id", "text"))
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, and its ``ids`` if asked for.

    ``start`` counts the ids of all documents before it.  A damaged block fails the job.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)
    schema = "part int, segment bigint, doc_id bigint, local_start bigint, n_tokens bigint, ids_crc32 bigint"

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["blocks"], row["block_words"], row["block_crc32"], row["base_bits"], row["n_ids"])
                bounds = np.concatenate([[0], np.cumsum(row["n_tokens"], dtype=np.int64)])
                checksums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                count = len(checksums)
                columns = [pa.array(np.full(count, row["part"], np.int32)), pa.array(np.full(count, row["segment"])),
                           pa.array(row["doc_id"], pa.int64()), pa.array(bounds[:-1]), pa.array(np.diff(bounds)),
                           pa.array(checksums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in full_schema.split(", ")])

    full_schema = schema + ", ids array<bigint>" * with_ids
    # One number per file part, then one per segment of a part: no window sees the documents.
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("part_start")))
    starts = (segments.select("part", "segment", "n_ids").join(parts, "part")
              .select("part", "segment", (F.col("part_start") - F.col("n_ids") + F.sum("n_ids").over(
                  W.partitionBy("part").orderBy("segment"))).alias("before")))
    return (segments.mapInArrow(decode, full_schema).join(starts, ["part", "segment"])
            .select("doc_id", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * with_ids))


def store_tokens(docs: DataFrame, order_by: str = "doc_id", tokenizer_path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and describe the documents as read back."""
    path = scratch_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path, read_tokenizer(tokenizer_path), order_by=order_by)
    return read_token_files(docs.sparkSession, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids in ascending id order and report where each lies."""
    return store_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
