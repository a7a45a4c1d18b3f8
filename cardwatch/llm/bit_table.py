"""A table of bits that tells which hashes can't belong to a set, however large the set is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """Mark every value of the only column of ``hashes`` in ``bits`` bits, a power of two."""
    place = F.col(hashes.columns[0]).bitwiseAND(bits - 1)
    marked = hashes.select(F.shiftright(place, 6).alias("slot"), place.bitwiseAND(63).cast("int").alias("bit"))
    found = marked.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is marked; true for all of the set and for a few others."""
    place = hashes & np.uint64(64 * len(table) - 1)
    return (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
