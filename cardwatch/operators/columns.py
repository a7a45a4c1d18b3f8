"""Renames, projections and unions of transaction columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import INGEST_METADATA_COLUMNS, INTERNAL_COLUMNS, MASKED_FIELDS, WIRE_FIELDS


def _by_lower(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def mask_columns(df: DataFrame) -> DataFrame:
    """Hide the eight published names as ``V0..V7``; values and types unchanged.

    This hides names only and is not anonymisation.  Names match
    case-insensitively.
    """
    names = _by_lower(df)
    mapping = {names[b.lower()]: m for b, m in zip(WIRE_FIELDS, MASKED_FIELDS) if b.lower() in names}
    return df.withColumnsRenamed(mapping)


def unmask_columns(df: DataFrame) -> DataFrame:
    """Restore the business names of ``V0..V7``; the inverse of :func:`mask_columns`."""
    names = _by_lower(df)
    mapping = {names[m.lower()]: b for m, b in zip(MASKED_FIELDS, WIRE_FIELDS) if m.lower() in names}
    return df.withColumnsRenamed(mapping)


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Remove the simulator-only columns before publishing or training."""
    names = _by_lower(df)
    return df.drop(*[names[c.lower()] for c in INTERNAL_COLUMNS if c.lower() in names])


def drop_metadata(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Remove ingest metadata fields; the ingest time stays."""
    return df.drop(*(names or INGEST_METADATA_COLUMNS))


def with_ingest_time(df: DataFrame, clock: Column | None = None, name: str = "ingest_ts") -> DataFrame:
    """Stamp each row with its arrival time; ``clock`` lets tests pin the time."""
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def source_union(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; a column missing on one side is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
