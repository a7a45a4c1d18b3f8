"""K-means in whole numbers, so that every run and every partitioning gives the same clusters.

Vectors are rotated onto the table's principal axes. The leading coordinates and the
length of the rest give a lower bound of the distance to each centroid; only centroids
that the bound leaves open are compared in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.scratch import Scratch

#: Principal coordinates that are stored; the others only by their length.
LEADING = 12
#: Whole-number components from here on could take a distance beyond 64 bits.
COMPONENT_LIMIT = 1 << 27

RESULT = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(rows: DataFrame, *keys: str) -> dict[tuple, int | float]:
    """Sum arrays ``sums`` place by place over all rows with equal keys."""
    spread = rows.select(*keys, F.posexplode("sums").alias("place", "value"))
    found = spread.groupBy(*keys, "place").agg(F.sum("value").alias("value")).collect()
    return {tuple(r)[:-1]: r.value for r in found}


def principal_axes(points: DataFrame, width: int, leading: int) -> np.ndarray:
    """The ``leading`` main directions of all ``point`` arrays, as columns of unit length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            found = np.ones((batch.num_rows, width + 1))
            found[:, 1:] = _matrix(batch.column("point"), width)
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["sums"])

    sums = _summed(points.select("point").mapInArrow(moments, "sums array<double>"))
    total = np.array([sums[i,] for i in range((width + 1) ** 2)]).reshape(width + 1, -1)
    mean = total[0, 1:] / total[0, 0]
    _, axes = np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))
    return axes[:, ::-1][:, :leading]


def _rotated(points: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates and the length of what they leave out."""
    points = points.astype(np.float64)
    leading = points @ axes
    rest = points - leading @ axes.T
    return leading, np.sqrt((rest**2).sum(axis=1))


def nearest_centroid(
    points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid, the exact squared distance, and how many distances that took."""
    others, others_rest = _rotated(centroids, axes)
    sizes = (leading**2).sum(axis=1) + rest**2
    bound = (leading**2).sum(axis=1)[:, None] - 2 * leading @ others.T + (others**2).sum(axis=1)
    bound += (rest[:, None] - others_rest) ** 2
    bound -= 1e-9 * (sizes[:, None] + (others**2).sum(axis=1) + others_rest**2) + 1e-6  # rounding
    owner = bound.argmin(axis=1)
    distance = ((points - centroids[owner]) ** 2).sum(axis=1)
    looked, first = len(points), owner.copy()
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bound[:, number] <= distance) & (first != number))
        found = ((points[open_] - centroid) ** 2).sum(axis=1)
        closer = (found < distance[open_]) | ((found == distance[open_]) & (number < owner[open_]))
        owner[open_[closer]], distance[open_[closer]] = number, found[closer]
        looked += len(open_)
    return owner, distance, looked


def _assigned(run: Callable, width: int, centroids: np.ndarray, axes: np.ndarray):
    """Mapper of stored vectors: ``run`` gets each batch with its points, owners and distances."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in batches:
                points = _matrix(batch.column("point"), width)
                leading, rest = _matrix(batch.column("leading"), axes.shape[1]), batch.column("rest").to_numpy()
                yield batch, points, *nearest_centroid(points, leading, rest, centroids, axes)[:2]

        yield from run(found())

    return assign


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    width: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids, after ``rounds`` updates of them.

    Components become ``floor(scale * x)``. The first centroids are the vectors with the
    smallest SHA-256 of ``seed:id``; each round replaces a centroid by the rounded-down
    mean of its vectors, and one without vectors stays. Equal distances go to the
    centroid with the smaller number. Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distances summed) and ``centroid_sha256``.

    Vectors that are null, have another length than ``width`` or hold null or non-finite
    components are left out, as are those whose distances would not fit 64 bits
    (``COMPONENT_LIMIT``). Repeated rows count each time; without vectors there are no
    rows, and with fewer than ``clusters`` each one starts a centroid.
    """
    scratch = Scratch(spark, "centroid-clusters")
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    usable = vectors.where((F.size(vector_column) == width) & fits)
    points = scratch.keep(usable.select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("point")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.point for r in first], np.int64)
    axes = principal_axes(points, width, min(LEADING, width))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = _rotated(_matrix(batch.column("point"), width), axes)
            bounds = pa.array(np.arange(0, leading.size + 1, leading.shape[1], dtype=np.int32))
            columns = [*batch.columns, pa.ListArray.from_arrays(bounds, pa.array(leading.ravel())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "point", "leading", "rest"])

    stored = scratch.keep(points.mapInArrow(rotate, "vec_id long, point array<long>, leading array<double>, rest double"))

    def sums(found) -> Iterator[pa.RecordBatch]:
        """Per cluster the number of vectors, then their sum."""
        total = np.zeros((len(centroids), width + 1), np.int64)
        for _, points, owner, _ in found:
            for number in np.unique(owner):
                own = points[owner == number]
                total[number, 0] += len(own)
                total[number, 1:] += own.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["cluster", "sums"])

    def owners(found) -> Iterator[pa.RecordBatch]:
        for batch, _, owner, distance in found:
            columns = [batch.column("vec_id"), pa.array(owner.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        partial = stored.mapInArrow(_assigned(sums, width, centroids, axes), "cluster long, sums array<long>")
        total = _summed(partial.select("cluster", F.transform("sums", lambda x: x.cast("decimal(38,0)")).alias("sums")), "cluster")
        means = centroids.copy()
        for number in range(len(centroids)):
            if count := int(total[number, 0]):
                means[number] = [int(total[number, i]) // count for i in range(1, width + 1)]
        centroids = means

    assigned = scratch.keep(
        stored.mapInArrow(_assigned(owners, width, centroids, axes), "vec_id long, cluster int, distance long")
    )
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = [(number, own, sum(inertia.values()), names[number]) for number, own in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(*(part.split()[0] for part in RESULT.split(", ")))


def run_clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings, after three rounds."""
    return cluster_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
