"""Distances on the flat simulation plane (not latitude and longitude)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(x1, y1, x2, y2) -> Column:
    """``sqrt(dx^2 + dy^2)`` in double precision; null if any coordinate is null."""
    c = [F.col(v) if isinstance(v, str) else v for v in (x1, y1, x2, y2)]
    dx = c[0] - c[2]
    dy = c[1] - c[3]
    return F.sqrt(dx * dx + dy * dy)
