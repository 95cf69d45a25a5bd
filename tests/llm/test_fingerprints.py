import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import fingerprints as fp
from postlens.llm.textscan import text_slices

RANKS = np.arange(fp.LEVELS)[::-1].copy()


def prose(rng, n_words):
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstuvwy"), rng.integers(2, 10))) for _ in range(n_words))


@given(st.binary(min_size=fp.WINDOW + 1, max_size=200))
def test_running_entropy_equals_its_definition(data):
    levels = fp.entropy_levels(np.frombuffer(data, np.uint8))
    for at in range(len(data) - fp.WINDOW + 1):
        count = Counter(data[at:at + fp.WINDOW]).values()
        entropy = sum(-n / fp.WINDOW * math.log2(n / fp.WINDOW) for n in count)
        assert levels[at] == pytest.approx(entropy / math.log2(fp.WINDOW) * (fp.LEVELS - 1), abs=1.01)


def plain_features(text):
    """Features found window by window."""
    if len(text) < fp.WINDOW:
        return {text} - {b""}
    rank = [RANKS[level] for level in fp.entropy_levels(np.frombuffer(text + bytes(1), np.uint8))[:-1]]
    leads = Counter()
    for first in range(1 - fp.NEIGHBOURS, len(rank)):
        near = range(max(0, first), min(first + fp.NEIGHBOURS, len(rank)))
        leads[min(near, key=lambda at: (rank[at], at))] += 1
    return {text[at:at + fp.WINDOW] for at, n in leads.items() if n >= fp.MIN_LEADS}


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(alphabet="abcdé \n", max_size=150), min_size=1, max_size=5))
def test_features_equal_plain_search(texts):
    for piece in text_slices(pa.array(texts)):
        number, hashes = fp.find_features(piece, RANKS)
        for i, text in enumerate(texts):
            plain = plain_features(text.encode())
            alone = [fp.find_features(next(text_slices(pa.array([part.decode(errors="surrogateescape")]))), RANKS)[1][0]
                     for part in plain if len(text.encode()) < fp.WINDOW]
            own = hashes[number == i]
            assert len(own) == len(plain) == len(set(own.tolist())) and set(alone) <= set(own.tolist())


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    rng = np.random.default_rng(1)
    text = prose(rng, 3000)
    alone, = fp.fingerprints(pa.array([text]), RANKS).to_pylist()
    assert len(alone) > 2 * fp.FILTER_BITS // 6
    others = [None, "", "x", prose(rng, 40)]
    among = fp.fingerprints(pa.array([*others, text, "y", text]), RANKS).to_pylist()
    assert among[4] == among[6] == alone and among[:2] == ["", ""] and among[2] != among[5]


def test_likeness_follows_the_shared_part():
    rng = np.random.default_rng(2)
    text, other = prose(rng, 2000), prose(rng, 2000)
    texts = [text, text[:len(text) // 2] + other[:len(other) // 2], other, text.replace("a", "a", 1) + " end", ""]
    a, half, b, longer, empty = fp.fingerprints(pa.array(texts), RANKS).to_pylist()
    assert fp.likeness(a, a) == fp.likeness(empty, empty) == 1 and fp.likeness(a, empty) == 0
    assert fp.likeness(a, b) < 0.1 < 0.4 < fp.likeness(a, half) < 0.65 < 0.95 < fp.likeness(a, longer)
    assert fp.likeness(half, a) == fp.likeness(a, half)


@pytest.mark.parametrize("together", [2, 5, 4096])
def test_every_document_meets_the_next(spark, monkeypatch, together):
    monkeypatch.setattr(fp, "ORDERED_TOGETHER", together)
    rng = np.random.default_rng(4)
    texts = {int(i): prose(rng, int(rng.integers(1, 60))) for i in rng.permutation(50)[:23] * 7 - 40}
    texts |= {1000: None, 1001: "", 1002: "é\U0001F600x", 1003: "z", 1004: "long words " * 20_000}
    table = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, part int").repartition(5)
    got = {row.doc_id: row for row in fp.fingerprint_edits(table).collect()}
    order = sorted(texts)
    assert sorted(got) == order
    for at, following in zip(order, order[1:] + order[:1]):
        text, after, row = texts[at] or "", texts[following] or "", got[at]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_next == fp.likeness(row.fingerprint, got[following].fingerprint)
        assert row.near_edited == fp.likeness(row.fingerprint, row.edited_fingerprint)


def test_odd_rows(spark):
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), (1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = fp.fingerprint_edits(table).collect()
    assert sorted((row.doc_id or 0, row.n_chars) for row in got) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    assert fp.fingerprint_edits(table.limit(0)).count() == 0
    alone, = fp.fingerprint_edits(table.where("text = 'a'")).collect()
    assert alone.near_edited == alone.near_next == 1
