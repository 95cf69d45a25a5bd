"""Physical-plan properties the jobs rely on at scale."""

import re

from postlens.plans import posts, snapshots


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(text):
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_snapshot_jobs_prune_columns_and_push_the_newest_key(spark, sf001):
    text = plan(snapshots.location_counts(spark, sf001))
    schemas = read_schemas(text)
    assert schemas and all("created_time" not in s and "long_" not in s for s in schemas)
    assert re.search(r"PushedFilters: [^\n]*EqualTo\(snapshot_key,", text)
    assert "partial_count" in text


def test_trend_counts_parse_once_and_combine_before_the_shuffle(spark, sf001):
    text = plan(posts.windowed_hashtag_counts(spark, sf001))
    assert all("msg_topic" not in s for s in read_schemas(text))
    # The only other parse is for messages with a text that looks like a number.
    parses = re.findall(r"(RLIKE\((?:(?!THEN)[^\n])*)?THEN from_json\(", text)
    assert len(parses) == text.count("from_json(") == 2 and sum(not guard for guard in parses) == 1
    assert re.search(r"HashAggregate[^\n]*\n[\s\S]*partial_count", text)


def test_top_hashtags_use_a_bounded_top_k(spark, sf001):
    text = plan(posts.top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in text or "limit=10" in text.replace(" ", "")


def test_stemmer_runs_as_an_arrow_batched_udf(spark, sf001):
    from postlens.plans import corpus
    text = plan(corpus.stem_corpus(spark, sf001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
