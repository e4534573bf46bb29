"""A filter of fixed size that tells which rows can have a partner in another table.

Sending whole texts through a shuffle to meet a few small rows is wasteful. The
filter has one bit per slot; ids whose slot is empty certainly have no partner
and can stay where they are. Ids that share a slot by chance only travel in
vain, so results never depend on the filter or on its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


class IdFilter:
    """``slot`` gives the column to compute for a row, ``test`` reads it in a task."""

    def __init__(self, shared):
        self.shared = shared

    @staticmethod
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS)).cast("int")

    @classmethod
    def build(cls, ids: DataFrame, column: str) -> IdFilter:
        """Gathers at most ``BITS / 64`` words of 64 slots each."""
        slots = ids.select(cls.slot(column).alias("slot"))
        words = (slots.groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, slot & 63))").alias("bits")).toArrow())
        bits = np.zeros(BITS // 64, dtype=np.int64)
        bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        return cls(ids.sparkSession.sparkContext.broadcast(bits))

    def test(self, slots: pa.Array) -> np.ndarray:
        s = slots.to_numpy(zero_copy_only=False)
        return (self.shared.value[s >> 6] >> (s & 63)) & 1 == 1
