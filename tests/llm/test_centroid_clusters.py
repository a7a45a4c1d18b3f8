"""Whole-number k-means against plain Python, on vectors made up for the test."""

from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from cardwatch.llm.centroid_clusters import _rotated, cluster_vectors, nearest_centroid

SHAPE = "vec_id long, embedding array<float>, cluster string"


def expected(rows, clusters, rounds, width):
    kept = [(i, [floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: sha256(f"1:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        owners = [n for _, n in assign()]
        for n in range(len(centroids)):
            own = [v for (_, v), owner in zip(kept, owners, strict=True) if owner == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted(
        (i, n, d, sum(e for e, m in found if m == n), total, sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for (i, _), (d, n) in zip(kept, found, strict=True)
    )


@pytest.mark.parametrize("many", [400, 5, 1])
def test_equals_plain_python(spark, many):
    rng = np.random.default_rng(8)
    near = rng.normal(size=(many, 12)) + rng.normal(size=(6, 12))[rng.integers(0, 6, many)] * 2
    rows = [(i, v) for i, v in enumerate(near.astype(np.float32).tolist())]
    rows += [(1000 + i, [0.5] * 12) for i in range(9)] + [(7, [0.25] * 12), (7, [0.25] * 12)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 11), (2003, [None] + [1.0] * 11), (2004, [float("nan")] * 12)]
    rows += [(2005, [float("-inf")] + [1.0] * 11), (2006, [0.0] * 12), (2007, [900.0] * 12)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], SHAPE).repartition(5)
    found = cluster_vectors(spark, frame, clusters=7, width=12)
    assert sorted(map(tuple, found.collect())) == expected(rows, 7, 3, 12)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None, None)], SHAPE)
    assert cluster_vectors(spark, frame).count() == 0 == cluster_vectors(spark, frame.limit(0)).count()


def test_bounds_leave_out_most_centroids():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-3000, 3000, (16, 64))
    points = centroids[rng.integers(0, 16, 2000)] + rng.integers(-50, 50, (2000, 64))
    axes = np.linalg.qr(rng.normal(size=(64, 12)))[0]
    owner, distance, looked = nearest_centroid(points, *_rotated(points, axes), centroids, axes)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (owner == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert looked < 2 * len(points)
