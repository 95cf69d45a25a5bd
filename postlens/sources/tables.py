"""Table scans and file sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


# How a null is written in CSV exports (a lone NUL character).
NULL_MARKER = "\u0000"


def table_path(base_dir: str, name: str) -> str:
    """Path of a stored Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_signature(spark: SparkSession, base_dir: str, names) -> tuple:
    """Identity of stored tables: every file's path, size and modification time.

    Used to remember small derived results (a discovered schema, a chosen
    topic count) for as long as the input files stay the same.
    """
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path and the path itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    files, path = _file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers find whole or not at all."""
    files, target = _file_system(spark, path)
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    stream = files.create(unfinished, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not files.rename(unfinished, target):
        raise FileExistsError(path)


def read_table(spark: SparkSession, base_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Batch scan of a stored table; column pruning and filters reach the scan."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(base_dir, name))
    return spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write a batch DataFrame as a table; returns the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Export a DataFrame as CSV files with a header row.

    Every value is quoted and quotes are escaped by doubling them, so text
    with commas, quotes, tabs, newlines and surrounding spaces survives.
    Spark's CSV reader cannot tell an empty field from an empty quoted one,
    so nulls are written as ``NULL_MARKER`` and an empty string as ``""``;
    ``read_csv_snapshot`` maps the marker back to null.  Only a text made of
    exactly that one control character would be misread.
    """
    (df.write.mode(mode)
       .option("header", True)
       .option("quoteAll", True)
       .option("escape", '"')
       .option("nullValue", NULL_MARKER)
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_csv_snapshot(spark: SparkSession, path: str,
                      schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header, allowing quoted values that span lines.

    With ``schema`` the types are fixed; without it they are inferred, which
    costs an extra pass over the data and should be avoided on large inputs.
    """
    reader = (spark.read.option("header", True)
              .option("multiLine", True)
              .option("escape", '"')
              .option("quote", '"')
              .option("nullValue", NULL_MARKER)
              .option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def newest_file(spark: SparkSession, folder: str, pick: str = "newest",
                glob: str | None = None) -> str | None:
    """Path of the newest (or oldest) file in ``folder`` by modification time.

    Only the file listing is scanned (no content), and only one path reaches
    the driver.  Ties on modification time go to the larger path.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(folder).select("path", "modificationTime")
    if pick == "newest":
        order = [F.col("modificationTime").desc(), F.col("path").desc()]
    elif pick == "oldest":
        order = [F.col("modificationTime").asc(), F.col("path").desc()]
    else:
        raise ValueError("pick must be 'newest' or 'oldest'")
    row = listing.orderBy(*order).select("path").first()
    return row["path"] if row else None


def export_path(spark: SparkSession, folder: str, file: str) -> str:
    """The export that ``file`` belongs to: the entry directly below ``folder`` that is or holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    return f"{base}/{file[len(base) + 1:].split('/')[0]}"


def read_snapshot_by_mtime(spark: SparkSession, folder: str, fmt: str = "csv",
                           pick: str = "newest", schema: StructType | str | None = None,
                           glob: str | None = None) -> DataFrame:
    """Load the newest (or oldest) stored export in ``folder``, with all its part files."""
    newest = newest_file(spark, folder, pick=pick, glob=glob)
    if newest is None:
        raise FileNotFoundError(f"no files under {folder}")
    path = export_path(spark, folder, newest)
    if fmt == "csv":
        return read_csv_snapshot(spark, path, schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give CPU-heavy row work (JSON parsing, text chains) every core.

    A large input already scans as many partitions and is returned as is.
    A small one (few files or row groups) is hash-partitioned on ``keys``
    to the cluster's default parallelism: the explicit count keeps adaptive
    execution from coalescing it back into one task by byte size, and a
    later aggregate on the same keys reuses this partitioning.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
