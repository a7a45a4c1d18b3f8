"""Vector search and vector links against exact comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import nearest_vectors as search_module
from cardwatch.llm import vector_links
from cardwatch.llm.nearest_vectors import nearest_vectors
from cardwatch.llm.vector_links import linked_vectors

SHAPE = "vec_id long, embedding array<float>, node string"


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    copies = base[rng.integers(0, 40, 2500)] + rng.normal(size=(2500, 16)) * rng.choice([0.05, 0.3, 1], (2500, 1))
    same = np.repeat(base[:1] * 1.5, 1500, axis=0)
    return np.concatenate([copies, same]).astype(np.float32)


@pytest.fixture(scope="module")
def frame(spark, points):
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(9000 + i, vector, None) for i, vector in enumerate(odd)]
    return spark.createDataFrame(rows, SHAPE)


def test_nearest_vectors_are_found(spark, frame, points):
    found = nearest_vectors(spark, frame, frame.where("vec_id % 20 = 0"), k=20).toPandas()
    exact = points.astype(np.float64)
    hits = 0
    queries = range(0, len(points), 20)
    assert set(found.query_id) == set(queries)
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert query not in set(own.vec_id)
        scores = exact @ exact[query]
        np.testing.assert_allclose(own.score, scores[own.vec_id], rtol=1e-12)
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20]
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.95 * 20 * len(queries)


def test_all_clusters_give_the_exact_neighbours(spark, frame, points, monkeypatch):
    # several groups of rows and slices of queries; most rows are in clusters that every query visits
    monkeypatch.setattr(search_module, "GROUP_BYTES", 1 << 13)
    monkeypatch.setattr(search_module, "TILE_ROWS", 100)
    monkeypatch.setattr(search_module.ClusterTree, "calibrate", lambda self, points, k, recall: len(self.leaf_centres))
    found = nearest_vectors(spark, frame, frame.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").toPandas()
    exact = points.astype(np.float64)
    for query, own in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        assert own.vec_id.tolist() == np.lexsort((np.arange(len(scores)), -scores))[:20].tolist()
    assert found.query_id.unique().tolist() == list(range(0, len(points), 20))


def test_a_query_brings_back_one_list_however_many_clusters_it_visits():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 8)).astype(np.float32)
    leaf = np.arange(3000) % 300
    rows = pa.table({"id": np.arange(3000), "vector": pa.array(vectors.tolist(), pa.list_(pa.float32())), "leaf": leaf})
    every = np.packbits(np.ones(300, bool)).tobytes()
    asked = rows.select(["id", "vector"]).slice(0, 40).append_column("leaves", pa.array([every] * 40))
    found = search_module.search(rows, asked, 5)
    assert found["query_id"].to_pylist() == list(range(40))
    scores = vectors.astype(np.float64) @ vectors[:40].T.astype(np.float64)
    scores[np.arange(40), np.arange(40)] = -np.inf
    assert [[x["vec_id"] for x in row] for row in found["found"].to_pylist()] == np.argsort(-scores, axis=0)[:5].T.tolist()


def test_few_candidates(spark):
    rows = [(i, [1.0, float(i)], "x") for i in range(4)]
    frame = spark.createDataFrame(rows, SHAPE)
    found = nearest_vectors(spark, frame, frame, k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found[:3]] == [(0, 1), (0, 2), (0, 3)]
    assert len(found) == 12
    assert nearest_vectors(spark, frame.limit(0), frame).count() == 0


def test_links_are_all_pairs_above_the_cosine(spark, frame, points):
    exact = points.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    found = linked_vectors(spark, frame).toPandas().set_index("vec_id").sort_index()
    assert found.n_links[: len(points)].tolist() == linked.sum(axis=1).tolist()
    assert found.component_id[: len(points)].tolist() == label.tolist()
    assert (found.kept == (found.component_id == found.index)).all()
    assert found.n_links.loc[9000:].tolist() == [0] * 5
    assert found.index[-5:].tolist() == list(range(9000, 9005))


def test_links_without_rows(spark, frame):
    assert linked_vectors(spark, frame.limit(0)).count() == 0
    assert linked_vectors(spark, frame.where("vec_id >= 9000")).count() == 5


def test_both_ends_count_a_link(spark, monkeypatch):
    # pairs of vectors just above the cosine, with a search that visits too few cells for many of them
    monkeypatch.setattr(vector_links.ProductGrid, "calibrate", lambda self, points, cosine: 3)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 16)
    rng = np.random.default_rng(11)
    first = rng.normal(size=(1500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.normal(size=first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.stack([first, second], axis=1).reshape(-1, 32))]
    found = linked_vectors(spark, spark.createDataFrame(rows, SHAPE)).toPandas().set_index("vec_id").sort_index()
    ends = found.n_links.to_numpy().reshape(-1, 2)
    assert (ends[:, 0] == ends[:, 1]).all() and 100 < ends[:, 0].sum() < 1500
    assert ((found.component_id != found.index) == ((found.n_links > 0) & (found.index % 2 == 1))).all()
