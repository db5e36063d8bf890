"""A set of 64-bit keys as a bitmap of fixed size, small enough to broadcast.

``may_hold`` is never wrong about a key that is in the set. Keys outside it
pass at a rate that grows with the set, so callers join what passes with the
exact keys; the bitmap only spares most rows the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB, and at most 2**20 rows of 64 bits to the driver


def bits_for(keys: int, most: int = 28) -> int:
    """Size that lets about one in 32 to 64 other keys through; beyond 2**23 keys
    more pass (32 MB is the largest bitmap sent out)."""
    return min(most, max(16, keys.bit_length() + 5))


def bitmap_of(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The bitmap of the non-null values of a long column."""
    slot: Column = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (keys.where(F.col(column).isNotNull())
             .select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("word")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["at"].to_numpy()] = words["word"].to_numpy()
    return out.view(np.uint64)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.view(np.uint64) & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
