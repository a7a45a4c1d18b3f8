"""Rates of documents in a mix, compared with a plain solution over all documents."""

import numpy as np

from cardwatch.llm.source_mix import mix_sources

SCHEMA = "doc_id long, text string, source string"


def plain_rates(sizes, target):
    """Rates ``min(3, exp(tilt * size))`` that take ``target`` words, by bisection over all documents."""
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        rates = np.minimum(3, np.exp(np.minimum(tilt * sizes, 5)))
        low, high = (tilt, high) if (sizes * rates).sum() < target else (low, tilt)
    return rates


def test_documents_are_taken_at_tilted_rates(spark):
    rng = np.random.default_rng(1)
    # one source over its target, one under it, one at the limit of three copies, and one without a name
    names = rng.choice(["big", "rare", "small", None], 6000, p=[0.1, 0.01, 0.59, 0.3])
    rows = [(i, "w " * int(rng.integers(1, 40)), names[i]) for i in range(6000)]
    found = mix_sources(spark, spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 6000 and found.copies.between(0, 3).all()
    ratios = []
    for _, own in found.groupby("source_size"):
        target = own.target.iloc[0]
        ratios.append(target / own["size"].sum())
        assert abs(own.taken.sum() - target) <= 40
        rates = plain_rates(own["size"].to_numpy(), target)
        for size in own["size"].unique():
            same = (own["size"] == size).to_numpy()
            assert abs(own.copies[same].sum() - rates[same].sum()) <= 1.001
    assert min(ratios) < 0.5 and max(ratios) == 3


def test_very_long_documents(spark):
    sizes = [300_000, 90_000, *[2] * 3000, *range(1, 2000)]
    rows = [(i, "w " * size, "abc"[i % 3]) for i, size in enumerate(sizes)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(spark, frame).toPandas()
    for _, own in found.groupby("source_size"):
        assert abs(own.taken.sum() / own.target.iloc[0] - 1) < 0.01
    assert found.sort_values("doc_id").copies.tolist() == mix_sources(spark, frame.repartition(7)).toPandas().sort_values("doc_id").copies.tolist()


def test_sources_without_words(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " ", None), (4, "one two", "b"), (4, "one two", "b"), (None, "three", "b")]
    found = mix_sources(spark, spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 6 and found.where("taken > 3 * size or taken is null or target is null").count() == 0
    assert mix_sources(spark, spark.createDataFrame([], SCHEMA)).count() == 0
