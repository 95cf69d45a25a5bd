"""Tracked phrases against a plain search, on made-up posts."""

import re

import numpy as np

from postlens.operators.decode import filter_posts
from postlens.operators.tracking import match_phrases


def words(text):
    return {word.lower() for word in re.findall(r"[^\W_]+", text or "")}


def test_phrases_match_as_in_a_plain_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["a", "the", "Dog", "dogs", "Ärger", "x1", "日本", "run", "RUNNING", "rare"]
    weights = np.array([30, 20, 5, 5, 3, 2, 2, 2, 2, 1]) / 72

    def text():
        return str(rng.choice([" ", ", ", "-", "_", "\n"])).join(rng.choice(vocabulary, rng.integers(0, 9), p=weights))

    posts = [(i % 3, i, i // 2, text()) for i in range(300)] + [(0, 900, 1, None), (1, 900, 1, "dog " * 20_000 + "rare")]
    phrases = [text() for _ in range(150)] + ["Dog? Dogs!", "dogs  dog", "unheard dog", "?!", "", None, "dogs", "dogs"]
    got = match_phrases(spark.createDataFrame([(*post, "x") for post in posts], "msg_partition int, msg_offset long, id long, text string, phrase string"),
                        spark.createDataFrame([(phrase, 1) for phrase in phrases], "phrase string, id int")).collect()
    want = {(p, o, phrase, i) for p, o, i, post in posts for phrase in phrases if words(phrase) and words(phrase) <= words(post)}
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_filter_takes_phrases(spark):
    posts = spark.createDataFrame([("Dogs? A dog!", "en"), ("dogs", "en"), ("a dog, dogs", "de"), (None, "en")], "text string, lang string")
    assert [row.text for row in filter_posts(posts, ["dogs dog"], ["en"]).collect()] == ["Dogs? A dog!"]
    assert filter_posts(posts, ["?"], ["en"]).count() == filter_posts(posts, [], ["en"]).count() == 0
