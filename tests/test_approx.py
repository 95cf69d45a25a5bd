from pyspark.sql import functions as F

from postlens.operators import decode as dec
from postlens.plans import posts


def test_reach_within_error_bounds(spark, sf001):
    approx = {r.hashtag: r.authors for r in posts.approx_hashtag_reach(spark, sf001).collect()}
    decoded = dec.decode_posts(posts.messages(spark, sf001), with_author=True)
    mentions = dec.explode_hashtags(decoded, carry=["author_id"])
    exact = {r.hashtag: r.n for r in
             mentions.where("hashtag IS NOT NULL AND author_id IS NOT NULL")
             .groupBy("hashtag").agg(F.count_distinct("author_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_each_timed_mention_lands_in_one_hour_and_two_slides(spark, odd):
    timed = posts.hashtag_mentions(spark, odd).where("created_time IS NOT NULL").count()
    hourly = posts.hourly_hashtag_counts(spark, odd).agg(F.sum("n")).first()[0]
    sliding = posts.windowed_hashtag_counts(spark, odd).agg(F.sum("n")).first()[0]
    assert hourly == timed and sliding == 2 * timed
