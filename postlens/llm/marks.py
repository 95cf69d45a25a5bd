"""Bitmaps of fixed size that let scans skip most rows before an exact join.

A bitmap may mark values beyond the wanted ones, never fewer, so it changes
the cost of a job and not its result; its size does not follow the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_of(value: Column | str, bits: int) -> Column:
    """The slot of a value among ``2**bits``."""
    return F.pmod(F.xxhash64(value), F.lit(1 << bits))


def collect_marks(slots: DataFrame, bits: int) -> np.ndarray:
    """Packed bitmap (little bit order) of the slots in the first column, built by Spark in pieces of 4 KB."""
    column = F.col(slots.columns[0]) + 1
    marks = np.zeros((1 << bits) // 8, np.uint8)
    pieces = slots.groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("bits"))
    for bucket, piece in pieces.collect():
        marks[(bucket - 1) * len(piece):bucket * len(piece)] = np.frombuffer(piece, np.uint8)
    return marks


def is_marked(marks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (marks[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 > 0
