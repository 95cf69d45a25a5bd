import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, min_documents, top_terms):
    docs = [tuple(value or "" for value in row) for row in docs]
    rows = set()
    for lang in {lang for _, lang, _ in docs}:
        own = [(source, TERM.findall(text.translate(FOLD))) for text, own_lang, source in docs if own_lang == lang]
        n_docs = Counter(term for _, terms in own for term in set(terms))
        kept = [term for term, n in n_docs.items() if n >= min_documents]
        counts = {source: Counter() for source, _ in own}
        for source, terms in own:
            counts[source].update(terms)

        def shares(count):
            total = sum(count[term] for term in kept)
            return [1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept]

        p = {source: shares(count) for source, count in counts.items()}
        q = shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(-sum((x - y) ** 2 // (x + y) for x, y in zip(p[source], p[other])), other.encode(), other)
                     for other in counts if other != source]
            terms = [(-((x - y) ** 2 // (x + y)), term.encode(), term) for x, y, term in zip(p[source], q, kept)
                     if counts[source][term] and x > y]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return rows


@given(st.sets(st.integers(0, 2000)), st.sets(st.integers(0, 2000)))
def test_gallop_finds_every_place(wanted, ids):
    wanted, ids = (np.array(sorted(x), np.int64) for x in (wanted, ids))
    place = {x: i for i, x in enumerate(ids.tolist())}
    assert sd.gallop(wanted, ids).tolist() == [place.get(x, -1) for x in wanted.tolist()]


def test_terms_counted_in_parts_add_up():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "source": ["a", "a", "b"], "text": ["B a1b É", "b", "a"]})

    def total(held):
        n, n_docs = Counter(), Counter()
        for part in sd.count_terms([batch, batch], held):
            for row in part.to_pylist():
                n[row["source"], row["term"]] += row["n"]
                n_docs[row["source"], row["term"]] += row["n_docs"]
        return n, n_docs

    assert total(1) == total(1000) == (
        {("a", "b"): 6, ("a", "a"): 2, ("a", "É"): 2, ("b", "a"): 2},
        {("a", "b"): 4, ("a", "a"): 2, ("a", "É"): 2, ("b", "a"): 2})


@pytest.mark.parametrize("bucket_terms", [3, 1 << 14])
def test_equals_brute_force(spark, monkeypatch, bucket_terms):
    monkeypatch.setattr(sd, "BUCKET_TERMS", bucket_terms)
    rng = np.random.default_rng(3)
    words = ["The", "the", "of", "été", "ÉTÉ", "a1b", "x", "naïve", "世界", "and", "zz", "Zz-top", "\U0001F600"]
    docs = [(" ".join(rng.choice(words[:4 + i % 9], rng.integers(0, 12))), ["en", "fr", None][i % 3],
             ["s1", "s2", None, "é", "hot", "hot"][i % 6 if i % 5 else 4]) for i in range(150)]
    docs += docs[:4] + [(None, "en", "only nulls"), ("", "xx", "a"), ("12 !", "xx", "b"), ("word", "alone", "one"),
                        ("long " * 50_000, "en", "s1")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "text string, lang string, source string, term int")
    got = [tuple(row) for row in sd.audit_sources(table, min_documents=3, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs, 3, 4)


def test_ranks_have_no_gaps_and_empty_table(spark):
    table = spark.createDataFrame([("a b", "en", s) for s in "xyz"], "text string, lang string, source string")
    rows = sd.audit_sources(table, min_documents=1).orderBy("source", "part", "rank").collect()
    assert all(b.rank in (1, a.rank + 1) for a, b in pairwise(rows))
    assert sd.audit_sources(table.limit(0)).count() == 0
