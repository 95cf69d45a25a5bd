"""Dashboard jobs over exported mention snapshots (``mention_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import snapshots as snap
from postlens.session import ensure_utc, scratch_dir
from postlens.sources.tables import read_table, write_table


def _newest(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return snap.newest_snapshot_rows(read_table(spark, data_dir, "mention_snapshots"))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.tagged_rows(_newest(spark, data_dir))


def newest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest export with post times as UTC timestamps."""
    return _newest(spark, data_dir)


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and distinct posts per location in the newest export."""
    return snap.location_counts(_tagged(spark, data_dir))


def approx_posts_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct posts per location in the newest export."""
    return snap.approx_posts_per_location(_tagged(spark, data_dir))


def location_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per location and hashtag in the newest export."""
    return snap.location_hashtag_counts(_tagged(spark, data_dir))


def location_top_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's leading hashtag and its share of the location's mentions."""
    return snap.location_top_hashtag(_tagged(spark, data_dir))


def snapshot_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned hashtags of the newest export."""
    return snap.snapshot_top_hashtags(_tagged(spark, data_dir), 10)


def verify_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that each cumulative export gained and lost against the one before, to spot cut-off files."""
    ensure_utc(spark)
    return snap.compare_exports(read_table(spark, data_dir, "mention_snapshots"))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest location-hashtag count and the latest event time of the newest export."""
    return snap.dashboard_summary(_tagged(spark, data_dir))


def dashboard_from_snapshot(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the dashboard's map, top-hashtag and summary tables; return the map.

    The newest export's tagged rows are written once and the three tables
    are computed from that copy, so the export is scanned and filtered once.
    """
    out = out_dir or scratch_dir(spark, "dashboard")
    tagged_path = write_table(_tagged(spark, data_dir), f"{out}/tagged_rows")
    tagged = spark.read.parquet(tagged_path)
    write_table(snap.location_map_points(tagged), f"{out}/map")
    write_table(snap.snapshot_top_hashtags(tagged, 10), f"{out}/top_hashtags")
    write_table(snap.dashboard_summary(tagged), f"{out}/summary")
    return spark.read.parquet(f"{out}/map")


NEWEST_EXPORT_SQL = """
WITH exports AS (
  SELECT snapshot_key, max(snapshot_modified) AS mtime
  FROM mention_snapshots GROUP BY snapshot_key
), newest AS (
  SELECT snapshot_key FROM exports ORDER BY mtime DESC, snapshot_key DESC LIMIT 1
)
SELECT s.* FROM mention_snapshots s JOIN newest USING (snapshot_key)
"""

# Reference SQL for the snapshot jobs, written for DuckDB over the same tables.
NEWEST_SNAPSHOT_ROWS_SQL = f"""
WITH n AS ({NEWEST_EXPORT_SQL})
SELECT post_id, hashtag, location,
       make_timestamp(((created_time - created_time % 1000) // 1000) * 1000000) AS event_time,
       long_, lat
FROM n
"""

TAGGED_SQL = f"""
SELECT post_id, hashtag, coalesce(location, '') AS location, created_time, long_, lat
FROM ({NEWEST_EXPORT_SQL}) WHERE hashtag IS NOT NULL
"""

LOCATION_COUNTS_SQL = f"""
SELECT location, count(*) AS n_mentions, count(DISTINCT post_id) AS n_posts
FROM ({TAGGED_SQL}) GROUP BY location
"""

LOCATION_HASHTAG_COUNTS_SQL = f"""
SELECT location, hashtag, count(*) AS n_in_hashtag
FROM ({TAGGED_SQL}) GROUP BY location, hashtag
"""

LOCATION_TOP_HASHTAG_SQL = f"""
WITH c AS ({LOCATION_HASHTAG_COUNTS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY n_in_hashtag DESC, hashtag) AS r,
         sum(n_in_hashtag) OVER (PARTITION BY location) AS total
  FROM c
)
SELECT location, hashtag, n_in_hashtag, n_in_hashtag / total AS share FROM r WHERE r = 1
"""

SNAPSHOT_TOP_HASHTAGS_SQL = f"""
WITH c AS (SELECT hashtag, count(*) AS n FROM ({TAGGED_SQL}) GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM c ORDER BY n DESC, hashtag LIMIT 10
"""

DASHBOARD_SUMMARY_SQL = f"""
WITH t AS ({TAGGED_SQL})
SELECT (SELECT max(n) FROM (SELECT count(*) AS n FROM t GROUP BY location, hashtag)) AS max_in_hashtag,
       (SELECT max(make_timestamp(((created_time - created_time % 1000) // 1000) * 1000000)) FROM t)
         AS last_update
"""

DASHBOARD_MAP_SQL = f"""
WITH t AS ({TAGGED_SQL}),
c AS (SELECT location, hashtag, count(*) AS n_in_hashtag FROM t GROUP BY location, hashtag),
l AS (SELECT location, count(*) AS n_mentions, avg(long_) AS lon, avg(lat) AS lat
      FROM t GROUP BY location)
SELECT c.location, c.hashtag, c.n_in_hashtag, l.n_mentions, l.lon, l.lat,
       CAST(l.n_mentions AS VARCHAR) || '<br>' || 'Twits in ' || c.location AS label
FROM c JOIN l USING (location)
"""

VERIFY_EXPORTS_SQL = """
WITH e AS (
  SELECT snapshot_key, max(snapshot_modified) AS modified, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
         CAST(row_number() OVER (ORDER BY max(snapshot_modified), snapshot_key) AS INTEGER) AS position
  FROM mention_snapshots WHERE snapshot_key IS NOT NULL GROUP BY snapshot_key),
p AS (SELECT DISTINCT position, post_id FROM mention_snapshots JOIN e USING (snapshot_key) WHERE post_id IS NOT NULL)
SELECT snapshot_key, modified, position, n_rows, n_posts,
       (SELECT count(*) FROM p WHERE p.position = e.position
          AND post_id NOT IN (SELECT post_id FROM p AS q WHERE q.position = e.position - 1)) AS n_new,
       (SELECT count(*) FROM p WHERE p.position = e.position - 1
          AND post_id NOT IN (SELECT post_id FROM p AS q WHERE q.position = e.position)) AS n_lost
FROM e
"""
