"""Exact places in the order of many numbers, without sorting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1000


def around_rank(values: DataFrame, below: int) -> tuple[float, float]:
    """The ``below``-th smallest number in the only column of ``values`` and the next one.

    ``below`` is less than the number of rows; for 0 both are the smallest. Rows are counted
    by steps of their value, then those of one step by smaller steps, until the place is known.
    """
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    if not below:
        return low, low
    while low < high:
        step = F.least(F.floor((value - low) / (high - low) * STEPS), F.lit(STEPS - 1))
        counted = values.where(value.between(low, high)).groupBy(step.alias("step"))
        last = None
        for r in counted.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).orderBy("step").collect():
            if not below:
                return last, r.low
            if below < r.n:
                low, high = r.low, r.high
                break
            below, last = below - r.n, r.high
    return low, low
