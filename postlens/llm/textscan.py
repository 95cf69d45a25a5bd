"""Vectorised scanning of Arrow text batches: slices, words, word hashes and shingles.

A word is a run of bytes other than space and the controls tab to carriage
return.  Texts are handled in slices of about a megabyte, so memory does not
follow the batch size; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3],
                  dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = max(length, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; on large arrays sorting beats the hash table of ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: first row, their bytes joined, and each text's byte bounds."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``limit`` bytes; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        bounds = offsets[row:end + 1]
        yield TextSlice(row, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        row = end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans from ``start`` to ``end``, from one running sum over the data."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def window_byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """``span_hashes`` of the ``size`` bytes from each byte on that has as many."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:len(data) - size + 1] + np.uint64(size))


class Words(NamedTuple):
    """Words of a slice: byte starts and ends, 64-bit hashes, and each text's bounds in words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def scan_words(piece: TextSlice, fold_case: bool = True) -> Words:
    """Find and hash every word of a slice; ``fold_case`` treats A-Z as a-z."""
    data = piece.data
    word = np.empty(len(data) + 2, bool)
    word[0] = word[-1] = False
    np.logical_not(IS_SPACE[data], out=word[1:-1])
    begins = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    # Neighbouring texts touch in the buffer: a word also ends and begins at a text's bound.
    inner = piece.bounds[1:-1]
    split = inner[word[inner] & word[inner + 1]] if len(inner) else inner
    begins[split] = True
    ends[split] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(start, end, span_hashes(data, start, end, fold_case), np.searchsorted(start, piece.bounds))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and which of these windows lie inside one text."""
    total = len(words.hash)
    runs = np.zeros(total, np.uint64)
    for place in range(min(size, total)):
        factor = _PLACE[place % len(_PLACE)] + np.uint64(2 * (place // len(_PLACE)))
        runs[:total - place] += words.hash[place:] * factor
    room = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(total)
    return mix(runs), room >= size


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's bounds in them.

    A text with fewer words, but at least one, gives its whole sequence as
    one shingle; a text without words gives none.
    """
    runs, keep = window_hashes(words, size)
    count = np.diff(words.bounds)
    for text in np.flatnonzero((count > 0) & (count < size)):
        first = words.bounds[text]
        own = words.hash[first:words.bounds[text + 1]]
        runs[first] = mix((own * _PLACE[np.arange(len(own)) % len(_PLACE)]).sum(keepdims=True)
                          + np.uint64(len(own)))[0]
        keep[first] = True
    n_shingles = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return runs[keep], np.concatenate([[0], np.cumsum(n_shingles)])


def distinct_within(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and the texts' bounds in them."""
    hashes = hashes.copy()
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
