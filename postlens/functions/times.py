"""Event-time parsing.  All results are UTC instants (``TimestampType``)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tweet-style creation time, e.g. "Sat Mar 01 00:00:39 +0000 2025".  The
# weekday is redundant and Spark's parser rejects "EEE" patterns, so the
# first four characters are skipped before parsing.
TWEET_TIME_RE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
TWEET_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# ISO-8601 date-time with optional seconds, fraction and zone.
ISO_TIME_RE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
EPOCH_MS_RE = r"^-?[0-9]+$"
# A timestamp holds microseconds in 64 bits.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def parse_created_at(col: Column | str) -> Column:
    """Creation time as a timestamp, or null when it is not a recognised form.

    Accepted: tweet-style text, ISO-8601 text, and whole epoch milliseconds
    given as a JSON number or as digits.  Anything else (junk, empty text,
    impossible dates) gives null instead of failing the job.
    """
    s = F.col(col) if isinstance(col, str) else col
    s = s.cast("string")
    ms = s.try_cast("bigint")
    return (F.when(s.rlike(EPOCH_MS_RE), F.timestamp_millis(F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms)))
             .when(s.rlike(TWEET_TIME_RE),
                   F.try_to_timestamp(F.substring(s, 5, 1000), F.lit(TWEET_TIME_FORMAT)))
             .when(s.rlike(ISO_TIME_RE), F.try_to_timestamp(F.regexp_replace(s, ",", ".")))
             .otherwise(F.lit(None).cast("timestamp")))


def epoch_ms_to_time(col: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp, truncated to whole seconds.

    1539202764999 gives 2018-10-10 20:19:24.  Integer division keeps the
    conversion exact and independent of the session time zone.
    """
    ms = (F.col(col) if isinstance(col, str) else col).cast("bigint")
    whole_seconds = ((ms - ms % F.lit(1000)) / F.lit(1000)).cast("bigint")
    return F.timestamp_seconds(whole_seconds)
