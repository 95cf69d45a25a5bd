import itertools

import numpy as np
import pyarrow as pa

from postlens.llm import decontaminate as d
from postlens.llm.textscan import text_slices


def words(n, seed):
    rng = np.random.default_rng(seed)
    return ["w" + "".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n)]


def test_any_two_replaced_words_of_thirteen_are_found():
    item = words(13, 1)
    index = d.build_index([(7, " ".join(item))])
    texts = []
    for bad in itertools.combinations(range(13), 2):
        own = [("x" if k in bad else w) for k, w in enumerate(item)]
        texts.append(" ".join(words(20, 100 + bad[0]) + own + words(5, 200 + bad[1])).upper())
    found = [m for piece in text_slices(pa.array(texts)) for m in d.match_texts(piece, index)]
    assert found == [(k, 0, 13, 11, 20) for k in range(len(texts))]


def test_odd_rows(spark):
    item, short = " ".join(words(30, 2)), " ".join(words(9, 3))
    long_text = " ".join(words(60_000, 4)) + "\n" + item
    docs = spark.createDataFrame(
        [(1, item, "a"), (1, item, "a"), (2, None, None), (3, "", "b"), (None, long_text, "c"), (4, short, "d"),
         (5, " ".join(words(50, 6)), "e"), (6, " ".join(item.split()[:12]), "f")],
        "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(9, item, "x"), (9, item, "y"), (10, None, None), (None, item, None),
                                       (11, short, None), (12, "", None)], "item_id long, text string, doc_id string")
    rows = sorted(map(tuple, d.find_overlaps(docs, benchmark).collect()), key=str)
    assert rows == [(1, 9, 30, 30, 0), (1, 9, 30, 30, 0), (None, 9, 30, 30, 60_000)]
    kept = d.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert d.find_overlaps(docs, benchmark.limit(0)).count() == 0
    assert d.drop_contaminated(docs, benchmark.limit(0)).count() == 8
    assert d.find_overlaps(docs.limit(0), benchmark).count() == 0


def test_blocks_give_the_same_as_one_index(spark):
    texts = [" ".join(words(20, k)) for k in range(9)]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    blocks = list(d.index_blocks(benchmark, block_words=50))
    assert len(blocks) == 3
    piece = next(text_slices(pa.array(texts)))
    assert sum(len(d.match_texts(piece, index)) for index in blocks) == 9
