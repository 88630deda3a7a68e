"""A bitmap of hashes, of fixed size whatever the data, that tells tasks which rows cannot match.

A hash that was put in is always found; others are found by chance, more often
as the bitmap fills up. Whatever is found must still be joined exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2^27 bits are 16 MB


def broadcast_bitmap(hashes: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Send the bitmap of a column of 64-bit hashes to all tasks."""
    slot = F.shiftrightunsigned(column, 64 - bits) + 1
    buckets = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("part"))
    out = np.zeros(2**bits // 8, dtype=np.uint8)
    for bucket, part in buckets.collect():  # at most 2^bits / 8 bytes
        at = (bucket - 1) * 4096
        out[at: at + 4096] = np.frombuffer(part, np.uint8)[: len(out) - at]
    return hashes.sparkSession.sparkContext.broadcast(out)


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been put in."""
    slots = hashes >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
