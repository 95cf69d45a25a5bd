import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.times import epoch_ms_to_time, parse_created_at
from postlens.operators.decode import filter_posts

TIMES = [
    ("Sat Mar 01 00:00:39 +0000 2025", dt.datetime(2025, 3, 1, 0, 0, 39)),
    ("Sat Mar 01 02:00:39 +0200 2025", dt.datetime(2025, 3, 1, 0, 0, 39)),
    ("2025-03-01T00:00:39.123Z", dt.datetime(2025, 3, 1, 0, 0, 39, 123000)),
    ("2025-03-01T02:00:39+02:00", dt.datetime(2025, 3, 1, 0, 0, 39)),
    ("2025-03-01T00:00:39", dt.datetime(2025, 3, 1, 0, 0, 39)),
    ("1740787239000", dt.datetime(2025, 3, 1, 0, 0, 39)),
    ("yesterday", None),
    ("", None),
    ("2025-13-45 99:00", None),
    ("n/a", None),
    ("99999999999999999999", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", TIMES)
def test_parse_created_at(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(
        parse_created_at("s").alias("t")).first().t
    assert got == want


def test_epoch_ms_truncates_to_seconds(spark):
    rows = spark.createDataFrame([(1539202764999,), (None,)], "ms bigint").select(
        epoch_ms_to_time("ms").alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2018, 10, 10, 20, 19, 24), None]


def test_tracked_word_is_a_whole_word_ignoring_case(spark):
    rows = [(1, "A cat", "en"), (2, "cat", "en"), (3, "abc a1", "en"), (4, "x, a!", "en"),
            (5, "a dog", "fr"), (6, None, "en"), (7, "a", None)]
    df = spark.createDataFrame(rows, "id int, text string, lang string")
    kept = sorted(r.id for r in filter_posts(df, ["a"], ["en"]).collect())
    assert kept == [1, 4]
