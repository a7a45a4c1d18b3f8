"""Near-duplicate embeddings: all pairs above a cosine, found over an inverted multi-index.

Each half of a unit vector has its own codebook; the pair of nearest centres is the
vector's cell. A query visits cells in the order of the summed distances of its halves
to their centres, as many as are measured to hold nearly all vectors at the cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.links import components
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.vectors import centres, is_usable, nearest, packed, sample_matrix, shape, squared_distances, usable_vectors

SAMPLE_ROWS = 20_000
MOST_CODES = 64
#: Vectors that a cell holds on average, as long as the codebooks can grow.
CELL_ROWS = 512
#: Share of vectors just at the cosine that lie in visited cells; nearer ones are missed less.
RECALL = 0.998


def _unit(vectors) -> np.ndarray:
    matrix = np.array(list(vectors), dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


class ProductGrid:
    """Codebooks of both vector halves and the cells their pairs form."""

    def __init__(self, sample: np.ndarray, codes: int):
        self.half, self.codes = sample.shape[1] // 2, codes
        self.books = [centres(part, codes) for part in self._halves(sample)]

    def _halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, : self.half], points[:, self.half :]

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = (nearest(part, book) for part, book in zip(self._halves(points), self.books, strict=True))
        return first * self.codes + second

    def traversal(self, points: np.ndarray) -> np.ndarray:
        """All cells for each point, the nearest first."""
        first, second = (squared_distances(part, book) for part, book in zip(self._halves(points), self.books, strict=True))
        order = (first[:, :, None] + second[:, None, :]).reshape(len(points), -1).argsort(axis=1, kind="stable")
        return order // second.shape[1] * self.codes + order % second.shape[1]

    def calibrate(self, points: np.ndarray, cosine: float, recall: float = RECALL) -> int:
        """Fewest cells to visit so that ``recall`` of all vectors at ``cosine`` lie in them.

        The vectors are the sample's own, each turned by that angle in a random direction.
        """
        points = points[:2048]
        aside = np.random.default_rng(9).normal(size=points.shape)
        aside -= (aside * points).sum(axis=1, keepdims=True) * points
        aside /= np.maximum(np.sqrt((aside**2).sum(axis=1, keepdims=True)), 1e-300)
        turned = cosine * points + np.sqrt(1 - cosine**2) * aside
        places = (self.traversal(points) == self.cells(turned)[:, None]).argmax(axis=1)
        return int(np.quantile(places, recall, method="higher")) + 1


def _spread_labels(linked: np.ndarray) -> np.ndarray:
    """For each column of a link matrix, the first row it is connected with over any links."""
    height = len(linked)
    rows = np.arange(height)
    while True:
        columns = np.where(linked, rows[:, None], height).min(axis=0)
        lower = np.minimum(rows, np.where(linked, columns, height).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _linked(cosine: float, grid: ProductGrid, visits: int):
    """Mapper of two blocks to link counts and edges that connect what is linked.

    A pair counts for both ends. The end in the second block counts it itself if its own
    search visits the other one's cell, and is told of it here if not.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for queries, rows in zip(frame.queries, frame.rows, strict=True):
                names, ids = (np.array([x["id"] for x in side], np.int64) for side in (queries, rows))
                left, right = (_unit(x["vector"] for x in side) for side in (queries, rows))
                copies, query_copies = (np.array([x["copies"] for x in side], np.int64) for side in (rows, queries))
                near = left @ right.T
                linked = near >= cosine + 1e-9
                a, b = np.nonzero(~linked & (near >= cosine - 1e-9))
                linked[a, b] = (left[a] * right[b]).sum(axis=1) >= cosine
                linked &= names[:, None] != ids
                a, b = (np.flatnonzero(linked.any(axis=axis)) for axis in (1, 0))
                if len(a):
                    row_labels, column_labels = _spread_labels(linked[np.ix_(a, b)])
                    counts = linked[a] @ copies
                    yield pd.DataFrame({"a": names[a], "b": names[a][row_labels], "links": counts})
                    visited = grid.traversal(right[b])[:, :visits]
                    unseen = ~(visited[None] == grid.cells(left[a])[:, None, None]).any(axis=2)
                    told = query_copies[a] @ (linked[np.ix_(a, b)] & unseen)
                    yield pd.DataFrame({"a": ids[b], "b": names[a][column_labels], "links": told})

    return compare


def linked_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, whatever else their rows hold.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id).
    Vectors that are null, zero or hold null or non-finite components link with
    nothing. No link is below the cosine; ``RECALL`` bounds those that the search misses.
    Equal vectors are compared once and counted as often as they occur. All
    vectors must have one length.
    """
    scratch = Scratch(spark, "linked-vectors")
    rows = usable_vectors(vectors, id_column, vector_column)
    distinct = scratch.keep(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    count = distinct.count()
    ids = vectors.select(F.col(id_column).cast("long").alias(id_column))
    if not count:
        return ids.withColumns(
            {"n_links": F.lit(0).cast("long"), "component_id": F.col(id_column), "kept": F.col(id_column).isNotNull()}
        )
    sample = _unit(sample_matrix(distinct, count, SAMPLE_ROWS))
    grid = ProductGrid(sample, max(2, min(MOST_CODES, round(sqrt(count / CELL_ROWS)))))
    visits = grid.calibrate(sample, cosine)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=grid.cells(_unit(frame.vector)))

    columns = shape(distinct, "copies long", "cell long")
    distinct = distinct.select("id", "vector", "copies")
    placed = scratch.keep(distinct.mapInPandas(place, columns))
    sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    filled = np.isin(np.arange(grid.codes**2), list(sizes))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 1024):
                part = frame.iloc[low : low + 1024]
                cells = grid.traversal(_unit(part.vector))[:, :visits]
                at, place = np.nonzero(filled[cells])
                yield part.iloc[at].assign(cell=cells[at, place])

    routed = scratch.keep(distinct.mapInPandas(route, columns))
    loads = {r.cell: r["count"] for r in routed.groupBy("cell").count().collect()}
    blocks = packed(placed, sizes, "rows", "copies").join(packed(routed, loads, "queries", "copies"), "cell")
    found = scratch.keep(blocks.select("queries", "rows").mapInPandas(_linked(cosine, grid, visits), "a long, b long, links long"))

    labels = components(spark, found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(counts, "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "id").alias("component_id"),
        )
    )
    matched = rows.join(groups, "vector").select(F.col("id").alias(id_column), "n_links", "component_id")
    unusable = vectors.where(~is_usable(id_column, vector_column))
    own = F.col(id_column).cast("long")
    alone = unusable.select(own.alias(id_column), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"))
    return matched.union(alone).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))


def run_linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by a cosine of 0.95 or more."""
    return linked_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
