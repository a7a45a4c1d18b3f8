"""Amount arithmetic and repeatable pseudo-random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53
#: Splits a double into two halves of its digits.
_SPLITTER = float((1 << 27) + 1)


def round_amount(amount, digits: int = 2) -> Column:
    """Round to ``digits`` decimals by the double's exact value, true halves to even.

    A value like 2.675 lies just below the half that its text shows. The product with
    the scale may round that away, so its error is worked out and decides.
    """
    c = (F.col(amount) if isinstance(amount, str) else amount).cast("double")
    scale = F.lit(float(10**digits))
    product = c * scale
    high = c * _SPLITTER - (c * _SPLITTER - c)
    error = (high * scale - product) + (c - high) * scale
    below = F.floor(product)
    half = (product - below == 0.5) & (error != 0)
    return F.when(half, F.when(error < 0, below).otherwise(below + 1)).otherwise(F.rint(product)) / scale


def unit_hash(*parts) -> Column:
    """A repeatable draw in ``[0, 1)`` from the given key columns.

    The value depends only on the key values, never on partitioning or task
    order, so retries and re-runs draw the same number for the same row.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))
