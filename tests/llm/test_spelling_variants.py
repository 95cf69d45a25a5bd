import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import spelling_variants as sv

RUN = re.compile("[A-Za-zÀ-ÿ]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_words(docs):
    count = Counter()
    for doc_id, text in docs:
        for run in RUN.findall(text or ""):
            run = run.translate(FOLD)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if drawn % 97 == 0:
                run = run[:drawn % len(run)] + run[drawn % len(run) + 1:]
            count[run] += len(run) >= 5
    return {word: n for word, n in count.items() if n >= 3}


def brute_groups(words):
    forms, rows = {}, {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if is_near(word, other))
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        rows[word] = len(near)
    result = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result.add((word, form, root, n, rows[word], words[form] if form else None))
    return result


@settings(max_examples=80, deadline=None)
@given(st.sets(st.text(alphabet="abÿ", min_size=5, max_size=8), min_size=1, max_size=60), st.integers(5, 9), st.booleans())
def test_list_gives_all_pairs_of_equal_halves(words, longest, backwards):
    words = [word for word in words if len(word) in (longest, longest - 1)]
    if not words:
        return
    half = longest // 2
    table = pa.table({"word": words, "n": [len(set(w)) for w in words], "longest": [longest] * len(words),
                      "backwards": [backwards] * len(words)})
    expected = {}
    for a in words:
        near = [b for b in words if is_near(a, b) and max(len(a), len(b)) == longest and (a[:half] != b[:half]) == backwards]
        if near:
            n, form = min((-len(set(b)), b) for b in near)
            expected[a] = (a, len(near), form, -n)
    assert {tuple(row.values()) for row in sv.near_words(table).to_pylist()} == set(expected.values())


@pytest.mark.parametrize("listed", [10, 200_000])
def test_equals_brute_force(spark, monkeypatch, listed):
    monkeypatch.setattr(sv, "LISTED_WORDS", listed)
    rng = np.random.default_rng(6)
    letters = list("abcéÀ")
    stems = ["".join(rng.choice(letters, rng.integers(4, 9))) for _ in range(60)]
    docs = []
    for doc_id in range(120):
        chosen = [stems[int(i)] for i in rng.integers(0, 60, 30) * rng.random(30)]
        typed = [w[:int(rng.integers(len(w)))] + str(rng.choice(letters)) + w[int(rng.integers(len(w))):] if rng.random() < 0.3 else w
                 for w in chosen]
        docs.append((doc_id, str(rng.choice([" ", "-", " ", "世", "1"])).join(typed)))
    docs += [(None, "Letter letter LETTER lettér"), (500, None), (501, ""), (502, "word " * 30_000 + "wordy " * 5),
             (503, ("x" * 3000 + " ") * 3 + ("x" * 3001 + " ") * 9)] + docs[:3]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, n int")
    got = [tuple(row) for row in sv.group_spellings(table).collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == brute_groups(brute_words(docs))
    assert sv.group_spellings(table.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    links = [(f"w{i}", f"w{i + 1}") for i in range(20)] + [("v", "w7")]
    roots = sv.follow_forms(spark.createDataFrame(links, "word string, form string"))
    assert {tuple(row) for row in roots.collect()} == {(word, "w20") for word, _ in links}
