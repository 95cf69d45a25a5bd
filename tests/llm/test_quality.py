import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import quality
from postlens.llm.textscan import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\t\r#é世", max_size=60)), max_size=6),
       st.sampled_from([8, 1 << 20]))
def test_statistics_equal_brute_force(texts, limit):
    got = [row[:5].tolist() for piece in text_slices(pa.array(texts, pa.string()), limit)
           for row in quality.text_statistics(piece)]
    assert got == [brute(text) for text in texts]


def test_forest_learns_and_keeps_directions():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    good = (x[:, 0] < 0.6) & (x[:, 1] > 0.2)
    forest = quality.fit_forest(x[:3000], good[:3000], [-1, 0, -1])
    assert ((quality.predict(forest, x[3000:]) >= 0.5) == good[3000:]).mean() > 0.97
    for feature in (0, 2):
        grid = np.repeat(x[3000:3050], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(-1, 2, 40), 50)
        assert (np.diff(quality.predict(forest, grid).reshape(50, 40), axis=1) <= 1e-12).all()


@pytest.mark.parametrize("labels", [[], [(1, None), (None, 1)], [(1, 1), (1, 1), (2, 0)]])
def test_odd_rows(spark, labels):
    docs = spark.createDataFrame(
        [(1, "one two three four five six seven eight nine ten", "x"), (1, None, "y"), (None, "", None),
         (2, "a b c d e a b c d e", None)], "doc_id long, text string, n_words string")
    rows = quality.judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    got = {(r.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {(1, 10, 0, False), (1, 0, 0, True), (None, 0, 0, True), (2, 10, 10, True)}
    assert quality.judge_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
