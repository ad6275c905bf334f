"""A filter of bounded size that tells which values may be in a large table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwise.llm.words import mixed

#: Bits of the smallest and of the largest filter (2 MB and 128 MB).
LEAST_BITS, MOST_BITS = 1 << 24, 1 << 30
BITS_A_VALUE = 32


def bits_for(values: int) -> int:
    """The power of two that gives each value BITS_A_VALUE bits, within the bounds."""
    return min(max(LEAST_BITS, 1 << (values * BITS_A_VALUE - 1).bit_length()), MOST_BITS) if values else LEAST_BITS


def slots_of(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each value."""
    spread = mixed(values.view(np.uint64))
    return spread % np.uint64(bits), (spread >> np.uint64(32)) % np.uint64(bits)


class IdFilter(NamedTuple):
    """Two bits of a table for each value; never misses one, and lets others through the fuller it is."""

    table: np.ndarray

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), bool)
        for slot in slots_of(values, 64 * len(self.table)):
            found &= (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        return found


def build_filter(df: DataFrame, column: str) -> IdFilter:
    """Gather the non-null 64-bit integers of a column into a filter whose size follows their number, up to MOST_BITS."""
    bits = bits_for(df.count())

    def slots(batches):
        table = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            for slot in slots_of(batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64), bits):
                np.bitwise_or.at(table, slot >> np.uint64(6), np.uint64(1) << (slot & np.uint64(63)))
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used].view(np.int64))], names=["place", "bits"])

    parts = df.select(column).mapInArrow(slots, "place long, bits long")
    rows = parts.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return IdFilter(table)
