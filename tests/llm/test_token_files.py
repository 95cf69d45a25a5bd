import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import range_coder, token_files, tokenizer
from postlens.session import scratch_dir


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return tokenizer.WordEncoder(vocabulary)


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(max_size=40),
                                st.text(alphabet="aZé.,' \n\t́Σ <|endoftext|>s3", max_size=40)), max_size=5))
def test_words_encode_as_whole_texts(encoder, texts):
    ids, bounds = encoder.encode_column(pa.array(texts, pa.string()))
    whole = encoder._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in whole]


@pytest.mark.parametrize("n", [0, 1, 4095, 4096, 4097, 30_000])
@pytest.mark.parametrize("kind", ["random", "skewed", "constant", "wide"])
def test_blocks_round_trip(n, kind):
    rng = np.random.default_rng(n)
    ids = {"random": rng.integers(0, 49408, n), "skewed": np.minimum(rng.zipf(1.3, n), 49407),
           "constant": np.full(n, 7), "wide": rng.integers(0, 1 << 21, n)}[kind].astype(np.uint32)
    coded = range_coder.encode_ids(ids)
    assert (range_coder.decode_ids(*coded, n) == ids).all()
    if kind == "constant" and n > 4000:
        assert len(coded[0]) < n / 20


def test_a_block_decodes_alone_and_damage_is_found():
    ids = np.random.default_rng(0).integers(0, 49408, 9000).astype(np.uint32)
    payload, n_words, checksums, base_bits = range_coder.encode_ids(ids)
    second = payload[2 * n_words[0]:2 * (n_words[0] + n_words[1])]
    assert (range_coder.decode_ids(second, n_words[1:2], checksums[1:2], base_bits, 4096) == ids[4096:8192]).all()
    damaged = payload[:5000] + bytes([payload[5000] ^ 1]) + payload[5001:]
    with pytest.raises(ValueError):
        range_coder.decode_ids(damaged, n_words, checksums, base_bits, 9000)
    with pytest.raises(ValueError):
        range_coder.encode_ids(np.array([1 << 21]))


def test_files_round_trip_with_odd_rows(spark, vocabulary, encoder):
    rows = [(5, "Hello there, world", "a"), (3, None, "b"), (None, "no id", "c"), (4, "", None), (4, "tie", None),
            (9, "A long text. " * 40_000, "e"), (3, None, "b")] + [(k, f"text number {k}", "f") for k in range(10, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, path, vocabulary)
    got = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text, _) in zip(got, expected, strict=True):
        ids = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.store_tokens(docs.limit(0)).count() == 0
