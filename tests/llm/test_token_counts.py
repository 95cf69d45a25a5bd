import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import token_counts as t
from postlens.llm.textscan import text_slices
from postlens.llm.tokenizer import WordEncoder, read_tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return WordEncoder(vocabulary)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdeXY'.,1 \n", max_size=60), st.lists(st.tuples(st.integers(0, 60), st.integers(0, 9),
       st.text(alphabet="ab c'1\n", max_size=6)), max_size=4))
def test_edited_counts_equal_counting_the_edited_text(encoder, text, drawn):
    edits, at = [], 0
    for start, length, new in sorted(drawn):
        start, end = max(start, at), min(max(start, at) + length, len(text))
        if start <= end:
            edits.append(t.Edit(start, end, new.encode()))
            at = end + 1
    expected, at = "", 0
    for edit in edits:
        expected, at = expected + text[at:edit.start] + edit.text.decode(), edit.end
    expected += text[at:]
    piece = next(text_slices(pa.array([text])))
    tree = t.CountTree(text.encode(), *encoder.count_slice(piece))
    assert tree.total == encoder.count_text(text.encode())
    tree.apply(edits, encoder.count_text)
    assert tree.total == encoder.count_text(expected.encode())


def test_odd_rows(spark, vocabulary, encoder):
    # The address and the number are made up for the test.
    text = "Write to no.one@example.com or 5550001234, please. " + "word " * 40_000
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (2, None, 2), (None, "", 3), (3, "plain words", None)],
                                 "doc_id long, text string, n_tokens int")
    rows = t.count_after_edits(docs, t.redactions, vocabulary).collect()
    edited = text.replace("no.one@example.com", "email").replace("5550001234", "number")
    first = (1, encoder.count_text(text.encode()), 2, encoder.count_text(edited.encode()), len("email") + len("number,"))
    assert sorted(map(tuple, rows), key=str) == sorted([first, first, (2, 0, 0, 0, 0), (None, 0, 0, 0, 0), (3, 2, 0, 2, 0)], key=str)
    assert t.count_after_edits(docs.limit(0), t.redactions, vocabulary).count() == 0
