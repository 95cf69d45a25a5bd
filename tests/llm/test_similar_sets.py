import re

import numpy as np
import pytest

from postlens.llm import similar_sets
from postlens.llm.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return sorted((doc_id, len(s), least[find(k)]) for k, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def edited_copies(seed):
    """Made-up texts: clusters whose copies differ in a few words, so that many pairs lie near the limit."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([f"w{k}" for k in range(400)])
    texts = []
    for length, copies in ((1100, 25), (60, 60), (150, 40), (25, 30), (8, 10), (2, 4)):
        base = rng.choice(vocabulary, length)
        for _ in range(copies):
            own = base.copy()
            own[rng.integers(0, length, rng.integers(0, 1 + length // 25 + (length > 8)))] = rng.choice(vocabulary)
            texts.append(" ".join(own[:length - rng.integers(0, 2)]))
    texts += [" ".join(rng.choice(vocabulary, 40)) for _ in range(30)] + ["", " \n", "W1  w2\tW3", "w1 w2 w3"]
    return [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]


@pytest.mark.parametrize("size,percent,seed", [(3, 90, 1), (5, 80, 2), (1, 70, 3)])
def test_components_equal_brute_force(spark, size, percent, seed):
    rows = edited_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_sets.link_documents(docs, size, percent).collect()))
    assert got == brute_force(rows, size, percent)


def test_long_index_lists_give_the_same_components(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "_SHORT_LIST", 3)
    rows = edited_copies(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_sets.link_documents(docs).collect())) == brute_force(rows, 3, 90)


def test_wide_sketches_of_different_lengths_are_compared(spark):
    words = np.random.default_rng(6).permutation(4000).astype(str)
    texts = [words[:1020], words[:1035], words[2000:3035]]
    rows = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "node long, text string")
    sets = similar_sets.describe_sets(rows, 1, 90, np.zeros(0, np.uint64)).localCheckpoint()
    assert {len(r.wide) for r in sets.collect()} == {8, 16}
    pairs = spark.createDataFrame([(0, 1), (0, 2), (2, 0)], "a long, b long")
    assert similar_sets._not_ruled_out(pairs, sets, 90).collect() == [(0, 1)]


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 1), (5, text, 1), (3, text.upper(), 2), (None, text, 3), (7, None, 4), (7, "", 5), (None, None, 6),
            (8, "long " * 50_000, 7), (5, "something else here", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = sorted(map(tuple, similar_sets.link_documents(docs).collect()), key=str)
    assert got == sorted([(5, 5, 3), (5, 5, 3), (3, 5, 3), (None, 5, 3), (7, 0, 7), (7, 0, 7), (None, 0, None),
                          (8, 1, 8), (5, 1, 5)], key=str)
    kept = similar_sets.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [2, 4, 5, 6, 7, 8]
    assert similar_sets.link_documents(docs.limit(0)).count() == 0
    assert similar_sets.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k + 1, k) for k in range(100, 160)]
    edges = path + [(500, k) for k in range(300, 340)] + [(7, 7), (8, None)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == {k: 100 for k in range(100, 161)} | {k: 300 for k in [*range(300, 340), 500]}
