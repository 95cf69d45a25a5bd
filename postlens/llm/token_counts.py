"""Token counts that follow edits without encoding a text again.

A text's pre-tokens are the leaves of a segment tree that holds their token
counts.  An edit replaces the counts of the pre-tokens it touches, with the
neighbours up to the next white space as boundary context, and updates the
sums above them; the rest of the text is not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textscan import text_slices
from postlens.llm.tokenizer import read_tokenizer, shared_encoder
from postlens.session import ship_package


class Edit(NamedTuple):
    """Bytes ``start`` to ``end`` of the original text become ``text``."""

    start: int
    end: int
    text: bytes


class CountTree:
    """Segment tree over the token counts of one text's pre-tokens."""

    def __init__(self, text: bytes, starts: np.ndarray, counts: np.ndarray):
        self.text, self.starts = text, starts
        self._leaves = 1 << max(0, len(counts) - 1).bit_length()
        level = np.zeros(self._leaves, np.int64)
        level[:len(counts)] = counts
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        #: Node ``i`` holds the sum of the nodes ``2i`` and ``2i + 1``; node 1 is the whole text.
        self.sums = np.concatenate([[0], *levels[::-1]])

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, first: int, last: int, count: int) -> None:
        """Give the leaves ``first`` to ``last`` (not included) ``count`` tokens in all."""
        low, high = self._leaves + first, self._leaves + max(last, first + 1) - 1
        self.sums[low:high + 1] = 0
        self.sums[low] = count
        while low > 1:
            low, high = low >> 1, high >> 1
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2:2] + self.sums[2 * low + 1:2 * high + 2:2]

    def apply(self, edits: Sequence[Edit], count: Callable[[bytes], int]) -> int:
        """Apply all edits of the text, which must not overlap; returns how many bytes were encoded."""
        encoded, waiting = 0, sorted(edits)
        while waiting:
            left, right, used = *self._context(waiting[0].start, waiting[0].end), 1
            while used < len(waiting) and waiting[used].start <= right:
                right = max(right, self._context(waiting[used].start, waiting[used].end)[1])
                used += 1
            parts, at = [], left
            for edit in waiting[:used]:
                parts += [self.text[at:edit.start], edit.text]
                at = edit.end
            region = b"".join([*parts, self.text[at:right]])
            first, last = np.searchsorted(self.starts, [left, right])
            own = count(region)
            encoded += len(region)
            if first < last or own:
                # New text between two gaps has no leaf of its own: the one beside it takes its tokens too.
                if first == last:
                    first = min(first, max(0, len(self.starts) - 1))
                    own += int(self.sums[self._leaves + first])
                    last = first + 1
                self._set(int(first), int(last), own)
            waiting = waiting[used:]
        return encoded

    def _context(self, start: int, end: int) -> tuple[int, int]:
        """The edit's span, widened to the white space (space or line feed) around it."""
        left = max(self.text.rfind(b" ", 0, start), self.text.rfind(b"\n", 0, start)) + 1
        ends = [at for at in (self.text.find(b" ", end), self.text.find(b"\n", end)) if at >= 0]
        return left, min(ends, default=len(self.text))


#: What redaction replaces: e-mail addresses and runs of seven or more digits.
PERSONAL = re.compile(rb"[^\s@]{1,64}@[^\s@]+|\d{7,}")


def redactions(text: bytes) -> list[Edit]:
    """Edits that replace e-mail addresses and long numbers by placeholders."""
    if b"@" not in text and not re.search(rb"\d{7}", text):
        return []
    return [Edit(*m.span(), b"email" if b"@" in m[0] else b"number") for m in PERSONAL.finditer(text)]


def count_after_edits(docs: DataFrame, find_edits: Callable[[bytes], list[Edit]], tokenizer_json: str) -> DataFrame:
    """``doc_id, n_tokens, n_edits, n_tokens_edited, bytes_encoded_again`` for every row of ``docs``.

    Whole texts are counted.  Null and empty texts have no tokens, repeated
    rows get equal results, other columns are ignored, and an empty table
    gives no rows.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ("n_tokens", "n_edits", "n_tokens_edited", "bytes_encoded_again")

    @F.arrow_udf(", ".join(f"{name} bigint" for name in names))
    def count(column: pa.Array) -> pa.Array:
        encoder, rows = shared_encoder(vocabulary.value), []
        for piece in text_slices(column):
            starts, counts = encoder.count_slice(piece)
            at = np.searchsorted(starts, piece.bounds)
            raw = piece.data.tobytes()
            for begin, end, first, last in zip(piece.bounds, piece.bounds[1:], at, at[1:]):
                tree = CountTree(raw[begin:end], starts[first:last] - begin, counts[first:last])
                before, edits = tree.total, find_edits(tree.text)
                again = tree.apply(edits, encoder.count_text)
                rows.append((before, len(edits), tree.total, again))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T], names=list(names))

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after personal values are redacted."""
    return count_after_edits(spark.read.parquet(f"{data_dir}/documents.parquet"), redactions, read_tokenizer())
