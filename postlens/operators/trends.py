"""Hashtag trends over event time: sliding and tumbling windows, rankings,
leaders, arrival delays and approximate reach.

All counts are grouped aggregations, which Spark combines map side before the
shuffle, so a hashtag that appears in a large share of all mentions is
reduced to one partial count per task instead of gathering its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postlens.session import scratch_dir


def windowed_hashtag_counts(mentions: DataFrame, size: str = "10 minutes",
                            slide: str = "5 minutes", time_col: str = "created_time",
                            tag_col: str = "hashtag") -> DataFrame:
    """Mentions per event-time window and hashtag.

    Windows start at every multiple of ``slide`` since the epoch (UTC) and
    are half-open, ``[start, start + size)``; a mention with a null time is
    left out.  A null hashtag is its own group.  Works on batch and
    streaming input alike.
    """
    win = F.window(F.col(time_col), size, slide)
    return (mentions.where(F.col(time_col).isNotNull())
            .groupBy(win.alias("window"), F.col(tag_col).alias("hashtag"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "hashtag", F.col("n").cast("long").alias("n")))


def hourly_hashtag_counts(mentions: DataFrame, time_col: str = "created_time") -> DataFrame:
    """Mentions per whole UTC hour and hashtag (a tumbling window)."""
    return windowed_hashtag_counts(mentions, "1 hour", "1 hour", time_col)


def rank_window_trends(counts: DataFrame) -> DataFrame:
    """Rank hashtags within each window by count, then hashtag (null last).

    The window function partitions by window start, so each window is ranked
    in one task; a window holds one row per distinct hashtag, which is
    bounded by the vocabulary of tags, not by the number of mentions.
    """
    w = Window.partitionBy("window_start").orderBy(
        F.col("n").desc(), F.col("hashtag").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def order_trends(ranked: DataFrame) -> DataFrame:
    """Display order: newest window first, then rank."""
    return ranked.orderBy(F.col("window_start").desc(), F.col("rank").asc())


def top_hashtags_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading hashtags of every window.

    Filtering on the rank lets Spark plan a per-window group limit, so only
    the top rows of each window survive the sort.
    """
    return rank_window_trends(counts).where(F.col("rank") <= k)


def top_hashtags(mentions: DataFrame, k: int = 10, tag_col: str = "hashtag") -> DataFrame:
    """The ``k`` most mentioned hashtags (null and empty tags left out).

    Each mention counts once.  The top ``k`` is taken with a bounded
    ``limit`` after a map-side-combined count, so only ``k`` rows per task
    reach the final merge.
    """
    counts = (mentions.where(F.col(tag_col).isNotNull() & (F.col(tag_col) != ""))
              .groupBy(F.col(tag_col).alias("hashtag"))
              .agg(F.count(F.lit(1)).alias("n")))
    return rank_top(counts, k)


def rank_top(counts: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` largest ``n`` (ties by hashtag) and number them from 1."""
    top = counts.orderBy(F.col("n").desc(), F.col("hashtag").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("hashtag").asc())
    # At most k rows reach this window, so a single partition is fine.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag",
                      F.col("n").cast("long").alias("n"))


def arrival_delay_profile(posts: DataFrame, late_after_ms: int = 600_000) -> DataFrame:
    """How late posts reach the topic, per UTC hour of their event time.

    ``delay`` is broker time minus event time in milliseconds (negative when
    the event time is after the broker time).
    """
    delay = F.unix_millis("msg_ts") - F.unix_millis("created_time")
    return (posts.where(F.col("created_time").isNotNull())
            .select(F.date_trunc("hour", "created_time").alias("hour_start"),
                    delay.alias("delay"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count(F.when(F.col("delay") > late_after_ms, 1)).alias("n_late"),
                 F.count(F.when(F.col("delay") < 0, 1)).alias("n_ahead"),
                 F.max("delay").alias("max_delay_ms"))
            .select("hour_start", *(F.col(c).cast("long").alias(c) for c in
                                    ("n_posts", "n_late", "n_ahead", "max_delay_ms"))))


def approx_hashtag_reach(mentions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct authors per hashtag, using HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per hashtag and the sketches are
    merged after the shuffle, so memory does not grow with the number of
    accounts.  ``rsd`` is the target relative standard deviation.
    """
    return (mentions.where(F.col("hashtag").isNotNull() & F.col("author_id").isNotNull())
            .groupBy("hashtag")
            .agg(F.approx_count_distinct("author_id", rsd).alias("authors"))
            .select("hashtag", F.col("authors").cast("long").alias("authors")))


def hashtag_momentum(mentions: DataFrame, time_col: str = "created_time") -> DataFrame:
    """Hour-over-hour change of each hashtag's mentions.

    One row per UTC hour and hashtag with mentions: ``n`` this hour,
    ``prev_n`` in the calendar hour before (0 when none) and ``change``.
    The previous hour is found by an equi-join on (hashtag, hour), not by a
    window over a hashtag's rows, so a hashtag present in a large share of
    all mentions is never gathered into one task.
    """
    hourly = (mentions.where(F.col(time_col).isNotNull() & F.col("hashtag").isNotNull()
                             & (F.col("hashtag") != ""))
              .groupBy(F.date_trunc("hour", time_col).alias("hour_start"), "hashtag")
              .agg(F.count(F.lit(1)).alias("n")))
    before = hourly.select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                           "hashtag", F.col("n").alias("prev_n"))
    joined = hourly.join(before, ["hour_start", "hashtag"], "left")
    prev = F.coalesce(F.col("prev_n"), F.lit(0)).cast("long")
    return joined.select("hour_start", "hashtag", F.col("n").cast("long").alias("n"),
                         prev.alias("prev_n"), (F.col("n") - prev).cast("long").alias("change"))


def hashtag_first_seen(mentions: DataFrame, time_col: str = "created_time") -> DataFrame:
    """When each hashtag first appeared, in which post, and how much it is used.

    ``first_seen`` is the earliest event time of a mention and
    ``first_post_id`` that mention's post (ties to the smaller id).  Counts
    cover all mentions, timed or not.  Everything is one map-side-combined
    aggregate per hashtag.
    """
    tagged = mentions.where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
    timed = F.when(F.col(time_col).isNotNull(), F.struct(F.col(time_col).alias("t"),
                                                          F.col("id").alias("id")))
    return (tagged.groupBy("hashtag")
            .agg(F.min(timed).alias("first"),
                 F.count(F.lit(1)).alias("n_mentions"),
                 F.count_distinct("msg_partition", "msg_offset").alias("n_messages"))
            .select("hashtag", F.col("first.t").alias("first_seen"),
                    F.col("first.id").alias("first_post_id"),
                    F.col("n_mentions").cast("long"), F.col("n_messages").cast("long")))


def hashtag_pair_counts(mentions: DataFrame) -> DataFrame:
    """Messages per pair of hashtags used together; a hashtag paired with itself counts all its messages."""
    tags = (mentions.where("hashtag <> ''").groupBy("msg_partition", "msg_offset")
            .agg(F.collect_set("hashtag").alias("tags")))
    return (tags.select("tags", F.explode("tags").alias("hashtag_a"))
            .select("hashtag_a", F.explode(F.filter("tags", lambda tag: tag >= F.col("hashtag_a"))).alias("hashtag_b"))
            .groupBy("hashtag_a", "hashtag_b").agg(F.count("*").alias("n_both")))


def related_hashtags(counts: DataFrame) -> DataFrame:
    """Share of the messages with either hashtag that hold both, from ``hashtag_pair_counts``."""
    n_a, n_b = (counts.where("hashtag_a = hashtag_b").select(F.col("hashtag_a").alias(f"hashtag_{side}"),
                                                             F.col("n_both").alias(f"n_{side}")) for side in "ab")
    return (counts.where("hashtag_a <> hashtag_b").join(n_a, "hashtag_a").join(n_b, "hashtag_b")
            .select("hashtag_a", "hashtag_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("overlap")))


def describe_hashtags(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that set each hashtag's posts apart: ``hashtag, rank, word, n_both, n_tag, n_word, excess``.

    Words are the different runs of letters in a post's text without its
    hashtags, lower-cased.  ``excess`` is how many posts with the hashtag hold
    the word beyond what chance would give, and only words above 0 count.
    Posts with a null text are left out.
    """
    plain = F.regexp_replace("text", r"(?U)(?<!\S)#\S*", " ")
    words = F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    tags = F.array_distinct(F.transform(F.filter("hashtags", lambda t: t != ""), F.lower))
    read = posts.where(F.col("text").isNotNull()).select(tags.alias("tags"), words.alias("words"))
    path = scratch_dir(posts.sparkSession, "tagged-words")
    read.write.parquet(path)
    read = posts.sparkSession.read.parquet(path)

    n_posts = read.count()
    by_word = read.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    by_tag = read.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count("*").alias("n_tag"))
    both = (read.select(F.explode("tags").alias("hashtag"), "words").select("hashtag", F.explode("words").alias("word"))
            .groupBy("hashtag", "word").agg(F.count("*").alias("n_both")))
    # The excess times the number of posts is whole, which keeps the order exact.
    exact = f"n_both * {n_posts}BD - cast(n_tag as decimal(19, 0)) * n_word"
    found = both.join(by_word, "word").join(by_tag, "hashtag").withColumn("order", F.expr(exact)).where("order > 0")
    w = Window.partitionBy("hashtag").orderBy(F.desc("order"), "word")
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("hashtag", "rank", "word", "n_both", "n_tag", "n_word",
                    (F.col("order").cast("double") / n_posts).alias("excess")))
