"""Bit sets of fixed size that Spark gathers from a table and sends to all tasks."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of one part of a bit set, as Spark's bitmap functions build it.
_PART = 4096


def shared_bits(slots: DataFrame, bits: int) -> Broadcast:
    """Set the bits that the column ``slot`` names (0 to ``bits`` - 1) and broadcast the set."""
    place = F.col("slot") + 1  # the functions below count from 1
    parts = slots.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = bytearray(bits // 8)
    for row in parts.toLocalIterator():
        found[(row["part"] - 1) * _PART:row["part"] * _PART] = row["bits"]
    return slots.sparkSession.sparkContext.broadcast(bytes(found))


def is_set(bits: Broadcast, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    held = np.frombuffer(bits.value, dtype=np.uint8)
    return (held[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
