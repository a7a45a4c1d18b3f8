"""Vectors in Spark tables: usable rows, packed blocks of a cell, and cluster centres."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def is_usable(id_column: str, vector_column: str) -> Column:
    """Whether a row has an id and a vector that is not zero and has only finite components."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(id_column).isNotNull() & finite & F.exists(vector_column, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable rows as ``id, vector``."""
    return vectors.where(is_usable(id_column, vector_column)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )


def shape(rows: DataFrame, *more: str) -> str:
    """Schema of mapped rows: the id, the vector as it is stored, and ``more`` columns."""
    return ", ".join(["id long", f"vector {rows.schema['vector'].dataType.simpleString()}", *more])


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Usable vectors of one length as the rows of a matrix, in single precision only if they are stored so."""
    lengths = pc.min_max(pc.list_value_length(vectors)).as_py()
    if lengths["min"] != lengths["max"]:
        raise ValueError(f"vectors have {lengths['min']} to {lengths['max']} components")
    values = np.asarray(pc.list_flatten(vectors))
    return values.astype(np.float32 if values.dtype == np.float32 else np.float64, copy=False).reshape(len(vectors), -1)


def sample_matrix(rows: DataFrame, count: int, limit: int) -> np.ndarray:
    """About ``limit`` vectors at most, evenly drawn, to fit an index on."""
    drawn = rows if count <= limit else rows.where(F.pmod(F.xxhash64("id"), F.lit(count)) < limit)
    found = drawn.select("vector").limit(2 * limit).collect()
    return np.array([r.vector for r in found], dtype=np.float64)


def packed(rows: DataFrame, sizes: dict[int, int], name: str, *more: str) -> DataFrame:
    """Group rows ``cell, id, vector`` into blocks of about ``BLOCK_ROWS`` rows of one cell.

    ``sizes`` has the rows of each cell; ``more`` names further columns to carry. A cell of any size is spread over as many
    blocks as it needs, so no task holds a whole cell.
    """
    crowded = {cell: ceil(size / BLOCK_ROWS) for cell, size in sizes.items() if size > BLOCK_ROWS}
    parts = F.lit(1)
    if crowded:
        table = F.create_map(*(F.lit(x) for pair in crowded.items() for x in pair))
        parts = F.coalesce(table[F.col("cell")], F.lit(1))
    blocked = rows.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    return blocked.groupBy("cell", "part").agg(F.collect_list(F.struct("id", "vector", *more)).alias(name)).drop("part")


def centres(points: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """K-means centres of at most ``count`` non-empty clusters of ``points``."""
    distinct = np.unique(points, axis=0)
    chosen = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        owner = nearest(points, chosen)
        members = np.bincount(owner, minlength=len(chosen))
        sums = np.zeros_like(chosen)
        np.add.at(sums, owner, points)
        chosen = sums[members > 0] / members[members > 0, None]
    return chosen


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every other point."""
    found = (points**2).sum(axis=1)[:, None] - 2 * points @ others.T + (others**2).sum(axis=1)
    return np.maximum(found, 0)


def nearest(points: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Position of the nearest centre of each point."""
    return squared_distances(points, chosen).argmin(axis=1)
