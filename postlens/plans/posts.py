"""Jobs over the post topic (``post_messages``): decoding, quarantine,
mentions, copies, trends and republishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from postlens.operators import decode as dec
from postlens.operators import snapshots as snap
from postlens.operators import trends as tr
from postlens.operators.tracking import match_phrases
from postlens.session import ensure_utc, scratch_dir
from postlens.sources.messages import publish_posts
from postlens.sources.tables import (
    read_snapshot_by_mtime, read_table, spread, table_signature, write_csv, write_table)


_SCHEMAS: dict = {}


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored message table of the post topic."""
    ensure_utc(spark)
    return spread(read_table(spark, data_dir, "post_messages"), "msg_partition", "msg_offset")


def payload_schema(spark: SparkSession, data_dir: str) -> StructType:
    """The payload schema the topic's envelopes declare most often.

    Discovery reads the whole topic once; the result is remembered for the
    same input files (path, size, modification time) within this process,
    so jobs run one after another do not repeat the pass.
    """
    key = table_signature(spark, data_dir, ["post_messages"])
    schema = _SCHEMAS.get(key)
    if schema is None:
        schema = dec.discover_payload_schema(messages(spark, data_dir))
        _SCHEMAS[key] = schema
    return schema


def discover_envelope_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the payload schema the topic's envelopes declare most often."""
    return dec.envelope_schema_fields(spark, messages(spark, data_dir))


def schema_descriptor_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per distinct schema descriptor, to spot producers that changed schema."""
    return dec.schema_descriptor_census(messages(spark, data_dir))


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat post row per decodable message."""
    return dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Messages that give no post, with the reason, written to their own table."""
    bad = dec.quarantine_bad_messages(messages(spark, data_dir), payload_schema(spark, data_dir))
    path = out_dir or scratch_dir(spark, "quarantine")
    write_table(bad, path)
    return spark.read.parquet(path)


def hashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence of every decoded post."""
    return dec.hashtag_mentions(messages(spark, data_dir), payload_schema(spark, data_dir))


def tracked_posts(spark: SparkSession, data_dir: str, phrases: DataFrame, lang: str = "en") -> DataFrame:
    """Posts in a language that hold all words of a tracked phrase, for a table of ``phrase`` of any length."""
    posts = dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir))
    return match_phrases(posts.where(F.col("lang") == lang), phrases)


def recover_bare_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts that were sent without an envelope, from the quarantined messages.

    Under ``out_dir`` lie the archive of posts with them and the quarantine
    without them.  Both are written anew from the topic, so another run adds
    nothing twice.
    """
    out = out_dir or scratch_dir(spark, "recovered")
    topic, schema = messages(spark, data_dir), payload_schema(spark, data_dir)
    write_table(dec.quarantine_bad_messages(topic, schema), f"{out}/set_aside")
    set_aside = spark.read.parquet(f"{out}/set_aside")
    write_table(dec.recover_bare_posts(set_aside, schema), f"{out}/recovered")
    recovered = spark.read.parquet(f"{out}/recovered")
    write_table(dec.decode_posts(topic, schema).unionByName(recovered), f"{out}/archive")
    write_table(set_aside.join(recovered, ["msg_partition", "msg_offset"], "left_anti"), f"{out}/quarantine")
    return recovered


def describe_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that tell what each hashtag's posts are about."""
    return tr.describe_hashtags(dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir)))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used in the same posts and how closely, to show the tags of one story."""
    path = scratch_dir(spark, "hashtag-pairs")
    write_table(tr.hashtag_pair_counts(hashtag_mentions(spark, data_dir)), path)
    return tr.related_hashtags(spark.read.parquet(path))


def deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id with its earliest delivery and number of deliveries."""
    return dec.deduplicate_posts(messages(spark, data_dir), payload_schema(spark, data_dir))


def export_full_data_set(spark: SparkSession, data_dir: str, exports: str | None = None) -> DataFrame:
    """Write the topic's mentions as a new CSV export beside the earlier ones and load the newest export.

    The dashboard reads the export with the newest modification time under
    ``exports``, which is the one just written.
    """
    exports = exports or scratch_dir(spark, "exports")
    posts = dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir), keep=["msg_ts"])
    rows = snap.full_data_set(posts)
    write_csv(rows, f"{exports}/{uuid.uuid4().hex}")
    return read_snapshot_by_mtime(spark, exports, schema=rows.schema)


def windowed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute windows sliding every five minutes, all mentions, late ones included."""
    return tr.windowed_hashtag_counts(hashtag_mentions(spark, data_dir))


def ranked_window_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts with each hashtag's rank in its window, newest window first."""
    return tr.order_trends(tr.rank_window_trends(windowed_hashtag_counts(spark, data_dir)))


def top_hashtags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten leading hashtags of every sliding window."""
    return tr.top_hashtags_per_window(windowed_hashtag_counts(spark, data_dir), 10)


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per UTC hour and hashtag."""
    return tr.hourly_hashtag_counts(hashtag_mentions(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned hashtags of the whole topic."""
    return tr.top_hashtags(hashtag_mentions(spark, data_dir), 10)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of posts per event hour, to choose the lateness bound."""
    posts = dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir),
                             keep=["msg_ts"])
    return tr.arrival_delay_profile(posts)


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag with bounded error and memory."""
    posts = dec.decode_posts(messages(spark, data_dir), payload_schema(spark, data_dir),
                             with_author=True)
    mentions = dec.explode_hashtags(posts, carry=["author_id"])
    return tr.approx_hashtag_reach(mentions)


def republish_filtered_posts(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """English posts with the tracked word, as unkeyed JSON messages in a folder.

    The folder holds one ``value`` column of bytes, the shape a topic sink
    takes; ``post_id`` is kept alongside for inspection.
    """
    out = dec.republish_filtered_posts(messages(spark, data_dir),
                                       payload_schema(spark, data_dir))
    path = out_dir or scratch_dir(spark, "republish")
    write_table(out, f"{path}/kept")
    kept = spark.read.parquet(f"{path}/kept")
    publish_posts(kept, f"{path}/topic")
    return kept


def hashtag_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per hashtag and hour with the change from the hour before."""
    return tr.hashtag_momentum(hashtag_mentions(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance, first post and usage of every hashtag."""
    return tr.hashtag_first_seen(hashtag_mentions(spark, data_dir))


# Reference SQL for DuckDB over the same tables.  It restates the decoding
# rules for the post fields this topic's envelopes declare (the common
# descriptor reads created_at as text), field by field: a field of the wrong
# JSON type is null, a number read as text keeps its JSON text, and a typed
# array with an element of the wrong type is null as a whole.
DECODED_POSTS_SQL = r"""
WITH msgs AS (
  SELECT msg_partition, msg_offset, timezone('UTC', any_value(msg_ts)) AS msg_ts,
         any_value(msg_value) AS msg_value
  FROM post_messages GROUP BY msg_partition, msg_offset
),
txt AS (SELECT *, try(decode(msg_value)) AS v FROM msgs),
ok AS (
  SELECT * FROM txt
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.payload') = 'OBJECT'
),
f AS (
  SELECT msg_partition, msg_offset, msg_ts,
    CASE WHEN json_type(v, '$.payload.id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(v, '$.payload.id') AS BIGINT) END AS id,
    json_extract_string(v, '$.payload.created_at') AS created_at,
    json_extract_string(v, '$.payload.text') AS text,
    json_extract_string(v, '$.payload.lang') AS lang,
    CASE WHEN json_type(v, '$.payload.user') = 'OBJECT'
         THEN json_extract_string(v, '$.payload.user.location') END AS location,
    CASE WHEN json_type(v, '$.payload.coordinates') = 'OBJECT'
          AND json_type(v, '$.payload.coordinates.coordinates') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(
                json_extract(v, '$.payload.coordinates.coordinates[*]'),
                lambda x: json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), true)
         THEN json_extract(v, '$.payload.coordinates.coordinates') END AS coords,
    CASE WHEN json_type(v, '$.payload.entities') = 'OBJECT'
          AND json_type(v, '$.payload.entities.hashtags') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(
                json_extract(v, '$.payload.entities.hashtags[*]'),
                lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
         THEN list_transform(json_extract(v, '$.payload.entities.hashtags[*]'),
                             lambda x: json_extract_string(x, '$.text')) END AS hashtags
  FROM ok
)
SELECT msg_partition, msg_offset, msg_ts, id,
  CASE
    WHEN regexp_full_match(created_at, '-?[0-9]{1,15}')
      THEN make_timestamp(CAST(created_at AS BIGINT) * 1000)
    WHEN regexp_full_match(created_at,
           '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
      THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'
    WHEN regexp_full_match(created_at,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      THEN try_cast(replace(created_at, ',', '.')
                    || CASE WHEN regexp_matches(created_at, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                            THEN '' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  END AS created_time,
  text, lang, location,
  CAST(json_extract(coords, '$[0]') AS DOUBLE) AS lon,
  CAST(json_extract(coords, '$[1]') AS DOUBLE) AS lat,
  hashtags
FROM f
"""

DECODE_POSTS_SQL = f"""
SELECT msg_partition, msg_offset, id, created_time, text, lang, location, lon, lat, hashtags
FROM ({DECODED_POSTS_SQL})
"""

HASHTAG_MENTIONS_SQL = f"""
WITH p AS ({DECODED_POSTS_SQL}),
e AS (
  SELECT msg_partition, msg_offset, id, created_time,
         unnest(hashtags) AS tag, unnest(generate_series(0, len(hashtags) - 1)) AS pos
  FROM p WHERE hashtags IS NOT NULL AND len(hashtags) > 0
)
SELECT msg_partition, msg_offset, CAST(pos AS INTEGER) AS pos, id, lower(tag) AS hashtag,
       created_time
FROM e
"""

WINDOWED_HASHTAG_COUNTS_SQL = f"""
WITH m AS ({HASHTAG_MENTIONS_SQL}),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, created_time) - o * INTERVAL 5 MINUTE AS window_start,
         hashtag
  FROM m, (VALUES (0), (1)) AS offsets(o)
  WHERE created_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, hashtag, count(*) AS n
FROM w GROUP BY window_start, hashtag
"""

RANKED_WINDOW_TRENDS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                  ORDER BY n DESC, hashtag ASC NULLS LAST) AS INTEGER) AS rank
FROM ({WINDOWED_HASHTAG_COUNTS_SQL})
"""

TOP_HASHTAGS_PER_WINDOW_SQL = f"""
SELECT * FROM ({RANKED_WINDOW_TRENDS_SQL}) WHERE rank <= 10
"""

HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT date_trunc('hour', created_time) AS window_start,
       date_trunc('hour', created_time) + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS n
FROM ({HASHTAG_MENTIONS_SQL}) WHERE created_time IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_HASHTAGS_SQL = f"""
WITH c AS (
  SELECT hashtag, count(*) AS n FROM ({HASHTAG_MENTIONS_SQL})
  WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY hashtag
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM c ORDER BY n DESC, hashtag LIMIT 10
"""

ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH p AS (
  SELECT date_trunc('hour', created_time) AS hour_start,
         epoch_us(msg_ts) // 1000 - epoch_us(created_time) // 1000 AS delay
  FROM ({DECODED_POSTS_SQL}) WHERE created_time IS NOT NULL
)
SELECT hour_start, count(*) AS n_posts, count(*) FILTER (WHERE delay > 600000) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_ahead, max(delay) AS max_delay_ms
FROM p GROUP BY hour_start
"""

DEDUPLICATE_POSTS_SQL = f"""
WITH p AS (
  SELECT id, msg_partition, msg_offset, msg_ts,
         row_number() OVER (PARTITION BY id ORDER BY msg_ts, msg_partition, msg_offset) AS r,
         count(*) OVER (PARTITION BY id) AS n_copies
  FROM ({DECODED_POSTS_SQL}) WHERE id IS NOT NULL
)
SELECT id, msg_partition, msg_offset, msg_ts, n_copies FROM p WHERE r = 1
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH msgs AS (
  SELECT msg_partition, msg_offset, timezone('UTC', any_value(msg_ts)) AS msg_ts,
         any_value(msg_value) AS msg_value
  FROM post_messages GROUP BY msg_partition, msg_offset
),
t AS (SELECT *, try(decode(msg_value)) AS v FROM msgs),
r AS (
  SELECT msg_partition, msg_offset, msg_ts, msg_value AS raw,
    CASE WHEN msg_value IS NULL THEN 'null'
         WHEN v IS NULL THEN 'encoding'
         WHEN NOT json_valid(v) OR json_type(v) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(v, '$.payload'), '') <> 'OBJECT' THEN 'no_envelope'
    END AS reason
  FROM t
)
SELECT msg_partition, msg_offset, msg_ts, reason, raw FROM r WHERE reason IS NOT NULL
"""

HASHTAG_MOMENTUM_SQL = f"""
WITH h AS (
  SELECT date_trunc('hour', created_time) AS hour_start, hashtag, count(*) AS n
  FROM ({HASHTAG_MENTIONS_SQL})
  WHERE created_time IS NOT NULL AND hashtag IS NOT NULL AND hashtag <> ''
  GROUP BY 1, 2
)
SELECT a.hour_start, a.hashtag, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change
FROM h a LEFT JOIN h b ON b.hashtag = a.hashtag AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH m AS (SELECT * FROM ({HASHTAG_MENTIONS_SQL}) WHERE hashtag IS NOT NULL AND hashtag <> ''),
f AS (
  SELECT hashtag, created_time AS first_seen, id AS first_post_id,
         row_number() OVER (PARTITION BY hashtag ORDER BY created_time, id NULLS FIRST) AS r
  FROM m WHERE created_time IS NOT NULL
),
c AS (
  SELECT hashtag, count(*) AS n_mentions,
         count(DISTINCT (msg_partition, msg_offset)) AS n_messages
  FROM m GROUP BY hashtag
)
SELECT c.hashtag, f.first_seen, f.first_post_id, c.n_mentions, c.n_messages
FROM c LEFT JOIN f ON f.hashtag = c.hashtag AND f.r = 1
"""

RELATED_HASHTAGS_SQL = f"""
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, hashtag FROM ({HASHTAG_MENTIONS_SQL}) WHERE hashtag <> ''),
n AS (SELECT hashtag, count(*) AS n FROM m GROUP BY hashtag),
p AS (SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_both
      FROM m a JOIN m b USING (msg_partition, msg_offset) WHERE a.hashtag < b.hashtag GROUP BY 1, 2)
SELECT hashtag_a, hashtag_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS overlap
FROM p JOIN n a ON a.hashtag = hashtag_a JOIN n b ON b.hashtag = hashtag_b
"""

EXPORT_FULL_DATA_SET_SQL = f"""
WITH p AS ({DECODED_POSTS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_ts, msg_partition, msg_offset) AS delivery
      FROM p WHERE id IS NOT NULL),
t AS (SELECT *, unnest(CASE WHEN len(hashtags) > 0 THEN hashtags ELSE [NULL] END) AS tag FROM f WHERE delivery = 1)
SELECT id AS post_id, lower(tag) AS hashtag, location, epoch_ms(created_time) AS created_time, lon AS long_, lat
FROM t
"""

RECOVER_BARE_POSTS_SQL = f"""
WITH stored AS (SELECT * FROM post_messages),
wrapped AS (
  SELECT msg_partition, msg_offset, msg_ts, encode('{{"payload":' || v || '}}') AS msg_value
  FROM (SELECT *, try(decode(msg_value)) AS v FROM stored)
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND NOT list_contains(json_keys(v), 'payload')
)
SELECT msg_partition, msg_offset, id, created_time, text, lang, location, lon, lat, hashtags
FROM ({DECODED_POSTS_SQL.replace("FROM post_messages", "FROM wrapped")}) WHERE id IS NOT NULL
"""

DESCRIBE_HASHTAGS_SQL = rf"""
WITH p AS (
  SELECT row_number() OVER () AS post,
         list_distinct(list_transform(list_filter(hashtags, lambda t: t <> ''), lambda t: lower(t))) AS tags,
         list_distinct(list_transform(regexp_extract_all(
           regexp_replace(text, '(^|[\s\x0B\x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}])#[^\s\x0B\x{{85}}\p{{Z}}]*', '\1 ', 'g'),
           '\p{{L}}+'), lambda w: lower(w))) AS words
  FROM ({DECODED_POSTS_SQL}) WHERE text IS NOT NULL
),
w AS (SELECT post, unnest(words) AS word FROM p),
t AS (SELECT post, unnest(tags) AS hashtag FROM p),
both_ AS (SELECT hashtag, word, count(*) AS n_both FROM w JOIN t USING (post) GROUP BY ALL),
x AS (
  SELECT *, n_both * (SELECT count(*) FROM p) - n_tag * n_word AS excess_posts
  FROM both_ JOIN (SELECT word, count(*) AS n_word FROM w GROUP BY word) USING (word)
             JOIN (SELECT hashtag, count(*) AS n_tag FROM t GROUP BY hashtag) USING (hashtag)
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY excess_posts DESC, word) AS INTEGER) AS rank,
       word, n_both, n_tag, n_word, excess_posts / (SELECT count(*) FROM p) AS excess
FROM x WHERE excess_posts > 0 QUALIFY rank <= 10
"""
