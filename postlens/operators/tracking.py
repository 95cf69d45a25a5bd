"""Match posts against a list of tracked phrases of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import words_of
from postlens.session import scratch_dir
from postlens.sources.messages import MESSAGE_KEY


def match_phrases(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``msg_partition, msg_offset, phrase, id`` for every post and each phrase whose words it all holds.

    Order, distance, case and repeats of words don't matter.  ``posts`` has
    the message key, ``id`` and ``text``; ``phrases`` has ``phrase``, of which
    equal ones count once.  Phrases without words and null texts match nothing.

    A phrase is looked up by the word of it that the fewest posts hold; only
    posts with that word are compared with the whole phrase.
    """
    spark = posts.sparkSession
    path = scratch_dir(spark, "post-words")
    (posts.select(*MESSAGE_KEY, "id", words_of("text").alias("words")).where(F.size("words") > 0)
     .write.parquet(path))
    posts = spark.read.parquet(path)
    post_words = posts.select(*MESSAGE_KEY, F.explode("words").alias("word"))

    phrases = phrases.select("phrase").distinct().withColumn("needed", words_of("phrase"))
    phrase_words = phrases.select("phrase", "needed", F.explode("needed").alias("word"))
    holders = (post_words.join(phrase_words.select("word").distinct(), "word", "left_semi")
               .groupBy("word").agg(F.count("*").alias("n_posts")))
    # A word that no post holds has no holders: its phrases match nothing and drop out.
    looked_up = (phrase_words.join(holders, "word").groupBy("phrase", "needed")
                 .agg(F.count("*").alias("n_found"), F.min(F.struct("n_posts", "word")).alias("rarest"))
                 .where(F.col("n_found") == F.size("needed"))
                 .select("phrase", "needed", F.col("rarest.word").alias("word")))
    candidates = (post_words.join(looked_up, "word").groupBy(*MESSAGE_KEY)
                  .agg(F.collect_list(F.struct("phrase", "needed")).alias("candidates")))
    matched = F.filter("candidates", lambda c: F.size(F.array_except(c["needed"], F.col("words"))) == 0)
    return (posts.join(candidates, MESSAGE_KEY)
            .select(*MESSAGE_KEY, F.explode(matched).alias("match"), "id")
            .select(*MESSAGE_KEY, "match.phrase", "id"))
