"""Approximate nearest neighbours by inner product, over a tree of k-means clusters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.vectors import centres, matrix, nearest, sample_matrix, shape, usable_vectors

SAMPLE_ROWS = 20_000
LEAF_ROWS = 256
BRANCHES = 8
CALIBRATION_QUERIES = 256
GROUP_BYTES = 48 << 20  # vectors of one side that a task compares at once
TILE_ROWS = 4096
TILE_QUERIES = 512
EXACT_PAIRS = 1 << 16


@dataclass
class ClusterTree:
    """Hierarchical k-means: each inner node holds its children's centres.

    ``children[n]`` are positions of nodes, or ``-1 - leaf`` for leaves.
    """

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf_centres: list[np.ndarray] = field(default_factory=list)
    root: int = -1

    @classmethod
    def fit(cls, points: np.ndarray) -> ClusterTree:
        tree = cls()
        tree.root = tree._split(points)
        return tree

    def _split(self, points: np.ndarray) -> int:
        chosen = centres(points, BRANCHES) if len(points) > LEAF_ROWS else points[:1]
        owner = nearest(points, chosen)
        if (owner == owner[0]).all():
            self.leaf_centres.append(points.mean(axis=0))
            return -len(self.leaf_centres)
        node = len(self.centres)
        self.centres.append(chosen)
        self.children.append([])
        self.children[node] = [self._split(points[owner == child]) for child in np.unique(owner)]
        self.centres[node] = chosen[np.unique(owner)]
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        leaf, waiting = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                leaf[rows] = -1 - node
            elif len(rows):
                owner = nearest(points[rows], self.centres[node])
                waiting += [(child, rows[owner == place]) for place, child in enumerate(self.children[node])]
        return leaf

    def order(self, queries: np.ndarray) -> np.ndarray:
        """For each query all leaves, the most promising centre first."""
        return np.argsort(-(queries @ np.array(self.leaf_centres).T), axis=1, kind="stable")

    def calibrate(self, points: np.ndarray, k: int, recall: float) -> int:
        """Fewest leaves to visit so that sampled queries reach ``recall`` of their true neighbours."""
        leaf = self.leaf_of(points)
        own = np.arange(0, len(points), max(1, len(points) // CALIBRATION_QUERIES))
        needed = np.zeros(len(self.leaf_centres), np.int64)
        for query, order in zip(own, self.order(points[own]), strict=True):
            scores = points @ points[query]
            scores[query] = -np.inf
            best = np.argsort(-scores, kind="stable")[: min(k, len(points) - 1)]
            np.add.at(needed, np.argsort(order)[leaf[best]], 1)
        reached = np.cumsum(needed) / max(1, needed.sum())
        return int(np.searchsorted(reached, recall)) + 1


@dataclass
class Layout:
    """How the rows, in the order of their leaves, are cut into ``groups`` of equal size."""

    sizes: np.ndarray
    groups: int

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _group(self, place: np.ndarray) -> np.ndarray:
        return place * self.groups // max(1, self.sizes.sum())

    def group_of(self, ids: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """The group of each row; a leaf that spans several spreads its rows by id."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return self._group(self.starts[leaf] + (mixed * self.sizes[leaf].astype(np.float64) / 2**32).astype(np.int64))

    def touched(self, leaves: np.ndarray) -> np.ndarray:
        """Which groups hold rows of the marked ``leaves``, for each query."""
        groups = np.arange(self.groups)
        first, last = self._group(self.starts), self._group(self.starts + np.maximum(self.sizes, 1) - 1)
        held = (first[:, None] <= groups) & (groups <= last[:, None]) & (self.sizes > 0)[:, None]
        return leaves.astype(np.float32) @ held.astype(np.float32) > 0


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among the ``k`` nearest: of equal vectors, those with the ``k + 1`` smallest ids."""
    words = np.ascontiguousarray(vectors).view(np.uint32).astype(np.uint64)
    key = words @ np.random.default_rng(5).integers(1, 2**63, words.shape[1], np.uint64)
    order = np.lexsort((ids, key))
    new_vector = np.ones(len(ids), bool)
    new_vector[1:] = (key[order][1:] != key[order][:-1]) | (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    new_id = new_vector.copy()
    new_id[1:] |= ids[order][1:] != ids[order][:-1]
    place = np.cumsum(new_id)
    first = np.maximum.accumulate(np.where(new_vector, place, 0))
    return np.sort(order[place - first <= k])


class _Best:
    """The ``k`` best rows so far of some queries, and the score a row must reach to be among them."""

    def __init__(self, names: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
        self.names, self.queries, self.ids, self.rows, self.k = names, queries, ids, rows, k
        self.query, self.row, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.limit = np.full(len(names), -np.inf)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, query: np.ndarray, row: np.ndarray) -> None:
        self._new.append((query, row))
        self.waiting += len(query)

    def settle(self) -> None:
        """Compare the added pairs by their exact scores."""
        for query, row in self._new:
            other = self.ids[row] != self.names[query]
            query, row = query[other], row[other]
            # equal rows must get equal scores, which a product of blocks doesn't promise
            parts = [
                (self.rows[row[low : low + EXACT_PAIRS]].astype(np.float64) * self.queries[query[low : low + EXACT_PAIRS]]).sum(axis=1)
                for low in range(0, len(row), EXACT_PAIRS)
            ]
            self.query, self.row = np.append(self.query, query), np.append(self.row, row)
            self.score = np.concatenate([self.score, *parts])
        self._new, self.waiting = [], 0
        order = np.lexsort((self.ids[self.row], -self.score, self.query))
        query = self.query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        last = order[place == self.k - 1]
        self.limit[self.query[last]] = self.score[last]
        self.query, self.row, self.score = self.query[kept], self.row[kept], self.score[kept]


def search(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of ``rows`` for each query, among those in leaves that it visits.

    Returns one row per query, whose ``found`` lists negative scores and ids. Products in
    single precision leave out nearly all pairs; the others are scored in double precision.
    """
    ids, vectors, leaf = rows["id"].to_numpy(), matrix(rows["vector"]), rows["leaf"].to_numpy()
    kept = _without_spare_copies(ids, vectors, k)
    kept = kept[np.argsort(leaf[kept], kind="stable")]
    ids, vectors, leaf = ids[kept], vectors[kept], leaf[kept]
    names, queries = asked["id"].to_numpy(), matrix(asked["vector"])
    visited = np.frombuffer(b"".join(asked["leaves"].to_pylist()), np.uint8).reshape(len(names), -1)

    longest = max(float(np.linalg.norm(vectors[low : low + TILE_ROWS].astype(np.float64), axis=1).max()) for low in range(0, len(ids), TILE_ROWS))
    slack = (vectors.shape[1] + 4) * 2.0**-22
    ordered = np.sort(ids)
    own = np.searchsorted(ordered, names, "right") - np.searchsorted(ordered, names)
    reach = k + int(own.max(initial=0))
    edges = np.append(np.flatnonzero(np.diff(leaf, prepend=-1)), len(ids))
    tiles = [
        (low, min(low + TILE_ROWS, end)) for start, end in zip(edges[:-1], edges[1:], strict=True) for low in range(start, end, TILE_ROWS)
    ]
    tables = []
    for first in range(0, len(names), TILE_QUERIES):
        part = slice(first, first + TILE_QUERIES)
        wanted = np.unpackbits(visited[part], axis=1).astype(bool)
        exact = queries[part].astype(np.float64)
        lengths = np.linalg.norm(exact, axis=1)
        rough_queries = (exact / lengths[:, None]).astype(np.float32)
        best = _Best(names[part], exact, ids, vectors, k)
        floor = np.full(len(exact), -np.inf, np.float32)
        for low, high in tiles:
            at = np.flatnonzero(wanted[:, leaf[low]])
            rough = rough_queries[at] @ (vectors[low:high] / longest).astype(np.float32).T
            near = rough >= floor[at, None]
            crowded = np.flatnonzero(np.count_nonzero(near, axis=1) > 2 * reach)
            if len(crowded):
                reached = np.partition(rough[crowded], -reach, axis=1)[:, -reach]
                floor[at[crowded]] = np.maximum(floor[at[crowded]], reached - slack)
                near[crowded] = rough[crowded] >= floor[at[crowded], None]
            query, row = np.nonzero(near)
            best.add(at[query], row + low)
            if best.waiting > 8 * reach * len(exact):
                best.settle()
                floor = np.maximum(floor, best.limit / lengths / longest - slack).astype(np.float32)
        best.settle()
        found = pa.StructArray.from_arrays([pa.array(-best.score), pa.array(ids[best.row])], ["minus_score", "vec_id"])
        ends = np.searchsorted(best.query, np.arange(len(exact) + 1)).astype(np.int32)
        tables.append(pa.table({"query_id": names[part], "found": pa.ListArray.from_arrays(pa.array(ends), found)}))
    return pa.concat_tables(tables)


_FOUND = "query_id long, found array<struct<minus_score: double, vec_id: long>>"


def nearest_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find for each query the ``k`` rows of ``vectors`` with the largest inner product.

    Both tables have ``id_column`` and ``vector_column``; a query's own id is no
    candidate. Vectors that are null, zero or hold null or non-finite components take
    no part. Returns ``query_id, rank, vec_id, score``, ties to the smaller id, fewer
    than ``k`` rows only if there are fewer candidates.

    The tree is fitted on about ``SAMPLE_ROWS`` rows and indexes all. How many leaves a
    query visits is measured against exact search in that sample. All vectors must have
    one length.

    Neighbouring leaves form groups of about ``GROUP_BYTES``. A query goes once to each
    group with leaves that it visits, and brings back one list from there.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    asked = usable_vectors(queries, id_column, vector_column)
    count = rows.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = sample_matrix(rows, count, SAMPLE_ROWS)
    tree = ClusterTree.fit(sample)
    visits = tree.calibrate(sample, k, recall)

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(tree.leaf_centres), np.int64)
        for batch in batches:
            if len(batch):
                sizes += np.bincount(tree.leaf_of(matrix(batch["vector"])), minlength=len(sizes))
        leaf = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"leaf": leaf, "n": sizes[leaf]})

    sizes = np.zeros(len(tree.leaf_centres), np.int64)
    for r in rows.select("vector").mapInArrow(count_leaves, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).collect():
        sizes[r.leaf] = r.n
    row_bytes = 4 * sample.shape[1]
    busy = min(2 * spark.sparkContext.defaultParallelism, ceil(count / TILE_ROWS))
    layout = Layout(sizes, max(busy, ceil(count * row_bytes / GROUP_BYTES)))
    slices = max(1, ceil(asked.count() * row_bytes / GROUP_BYTES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaf = tree.leaf_of(matrix(batch["vector"]))
                group = layout.group_of(batch["id"].to_numpy(), leaf)
                yield batch.append_column("leaf", pa.array(leaf)).append_column("group", pa.array(group))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), TILE_QUERIES):
                batch = whole.slice(low, TILE_QUERIES)
                order = tree.order(matrix(batch["vector"]).astype(np.float64))
                candidates = np.cumsum(sizes[order], axis=1) - sizes[order]
                leaves = np.zeros(order.shape, bool)
                np.put_along_axis(leaves, order, (np.arange(order.shape[1]) < visits) | (candidates <= k), axis=1)
                query, group = np.nonzero(layout.touched(leaves))
                marks = pa.array([bits.tobytes() for bits in np.packbits(leaves, axis=1)], pa.binary())
                yield batch.append_column("leaves", marks).take(pa.array(query)).append_column("group", pa.array(group))

    placed = rows.mapInArrow(place, shape(rows, "leaf long", "group long"))
    placed = placed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    routed = asked.mapInArrow(route, shape(asked, "leaves binary", "group long"))
    routed = routed.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if len(rows) and len(asked):
            return search(rows, asked, k)
        return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct({"minus_score": pa.float64(), "vec_id": pa.int64()})))})

    found = placed.groupBy("group", "slice").cogroup(routed.groupBy("group", "slice")).applyInArrow(compare, _FOUND)
    merged = found.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    ranked = merged.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("place", "best"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "best.vec_id", (-F.col("best.minus_score")).alias("score"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0"))
