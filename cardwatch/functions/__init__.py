"""Column-level functions: time conversions, amounts, distances and text parsing.

Every function maps Columns to a Column built from Spark's native expressions,
so it stays inside whole-stage code generation.
"""

from cardwatch.functions.amounts import round_amount, unit_hash
from cardwatch.functions.geometry import euclidean_distance
from cardwatch.functions.time import (
    DATASET_ORIGIN,
    datetime_to_epoch_ms,
    day_second_offsets,
    epoch_ms_to_datetime,
    iso_timestamp_format,
    night_flag,
    offset_to_datetime,
)

__all__ = [
    "DATASET_ORIGIN",
    "datetime_to_epoch_ms",
    "day_second_offsets",
    "euclidean_distance",
    "night_flag",
    "offset_to_datetime",
    "round_amount",
    "unit_hash",
]
