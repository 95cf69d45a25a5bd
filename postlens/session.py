"""Session helpers: time zone, adaptive execution and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on.  Event times are UTC
# instants, and adaptive query execution re-plans joins, coalesces small
# shuffle partitions and splits skewed ones (a hot hashtag holds a large
# share of all mentions).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming window state (windows x hashtags) can outgrow the JVM heap;
    # RocksDB keeps it off-heap and on local disk, checkpointed as usual.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only each batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "postlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event times are compared as UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.sparkContext.getCheckpointDir(),
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, set up for local sessions that lack one."""
    base = _configured_checkpoint_dir(spark)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Name a fresh folder for job outputs, checkpoints and stream state.

    Spark creates it when it first writes there, in whatever store it lies.

    The folder lives under the shared checkpoint directory that the cluster
    names in ``spark.checkpoint.dir``.  Only when that is unset and Spark runs
    in local mode (tests, a laptop) does the session get a checkpoint folder
    of its own.  On a cluster without a shared checkpoint directory this
    raises, because a machine-local folder would not be visible to executors.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Spark's Python workers.

    Python UDFs (the stemmer, descriptor canonicalisation, partial
    statistics) run in worker processes that may not have the package on
    their path.  The package is zipped once per application and added with
    ``SparkContext.addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="postlens-pkg-")
    target = os.path.join(staging, "postlens")
    shutil.copytree(package_dir, target, ignore=shutil.ignore_patterns("__pycache__", "*.pyc"))
    archive = shutil.make_archive(os.path.join(staging, "postlens"), "zip",
                                  root_dir=staging, base_dir="postlens")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
