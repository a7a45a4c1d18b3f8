"""Spreading CPU-heavy parsing over the cluster when the input has few splits."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism if it has fewer partitions.

    JSON and text parsing cost far more per row than reading does.  An input of
    a few large files (or one unsplittable file) would parse in a few tasks;
    spreading it first uses every core.  Inputs that already have enough
    splits are returned unchanged, so large tables pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
