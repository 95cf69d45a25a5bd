import datetime as dt
import os
from collections import Counter

import pytest

from oracle import assert_same, duck
from postlens.plans import posts as posts_plan
from postlens.plans import snapshots as plan

QUERIES = [
    (plan.newest_snapshot_rows, plan.NEWEST_SNAPSHOT_ROWS_SQL),
    (plan.location_counts, plan.LOCATION_COUNTS_SQL),
    (plan.location_hashtag_counts, plan.LOCATION_HASHTAG_COUNTS_SQL),
    (plan.location_top_hashtag, plan.LOCATION_TOP_HASHTAG_SQL),
    (plan.snapshot_top_hashtags, plan.SNAPSHOT_TOP_HASHTAGS_SQL),
    (plan.dashboard_summary, plan.DASHBOARD_SUMMARY_SQL),
    (plan.dashboard_from_snapshot, plan.DASHBOARD_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_approx_posts_within_error(spark, sf001):
    exact = {r.location: r.n_posts for r in plan.location_counts(spark, sf001).collect()}
    approx = {r.location: r.posts for r in plan.approx_posts_per_location(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_dashboard_writes_its_side_tables(spark, odd):
    import tempfile
    out = tempfile.mkdtemp(prefix="dashboard-", dir="/tmp")
    plan.dashboard_from_snapshot(spark, odd, out_dir=out)
    top = spark.read.parquet(f"{out}/top_hashtags")
    summary = spark.read.parquet(f"{out}/summary")
    assert sorted(map(tuple, top.collect())) == \
        sorted(map(tuple, plan.snapshot_top_hashtags(spark, odd).collect()))
    assert summary.collect() == plan.dashboard_summary(spark, odd).collect()


def test_each_export_is_kept_and_the_newest_is_read(spark, odd, tmp_path):
    first = posts_plan.export_full_data_set(spark, odd, str(tmp_path)).collect()
    again = posts_plan.export_full_data_set(spark, odd, str(tmp_path)).collect()
    assert len(os.listdir(tmp_path)) == 2
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
