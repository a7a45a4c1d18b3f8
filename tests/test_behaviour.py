"""Look-back features, ranking measures, drift and restated totals on rows made up for the test."""

import bisect
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from cardwatch.operators.distribution import largest_gap, ranking_area, running_totals, summary_statistics


HISTORY = "trx_id long, trx_datetime timestamp, client_id long, terminal_id long, trx_amount double, is_fraud double, on_weekend int"


def payments(count, seed=0):
    rng = np.random.default_rng(seed)
    start = datetime(2024, 7, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(count):
        at = start + timedelta(hours=int(rng.integers(0, 24 * 80)), microseconds=int(rng.integers(0, 2)))
        terminal = None if rng.random() < 0.05 else int(rng.choice([1, 1, 1, 2, 3]))
        amount = None if rng.random() < 0.05 else float(rng.integers(1, 90))
        rows.append((i, at, int(rng.integers(0, 4)), terminal, amount, [0.0, 1.0, None][int(rng.integers(0, 3))], None))
    return rows


def test_ranking_area_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(float(rng.integers(0, 12)) / 4, int(rng.integers(0, 4))) for _ in range(400)]
    frame = spark.createDataFrame([(s, g, g == 0) for s, g in rows], "score double, kind int, clean boolean")
    clean = [s for s, g in rows if g == 0]
    found = {r.kind: r for r in ranking_area(frame, "score", "kind", "clean").collect()}
    for kind in (1, 2, 3):
        own = [s for s, g in rows if g == kind]
        area = sum((a > b) + (a == b) / 2 for a in own for b in clean) / len(own) / len(clean)
        assert found[kind].n == len(own) and found[kind].area == pytest.approx(area)
    assert ranking_area(frame.where("kind = 1"), "score", "kind", "clean").first().area is None


def test_gap_equals_comparing_at_every_value(spark):
    rng = np.random.default_rng(6)
    known = rng.normal(size=300).round(1).tolist()
    rows = [(g, x) for g in range(6) for x in rng.normal(g / 3, 1, 5 + 20 * g).round(1).tolist()] + [(9, x) for x in known]
    reference = spark.createDataFrame([(x,) for x in [*known, None]], "x double")
    found = largest_gap(spark.createDataFrame([*rows, (1, None), (7, None)], "g int, x double"), "g", "x", reference)
    found = {r.g: r for r in found.collect()}
    assert set(found) == {g for g, _ in rows} and found[9].gap == 0

    def share(values, x):
        return bisect.bisect_right(values, x) / len(values)

    known.sort()
    for g in range(6):
        own = sorted(x for h, x in rows if h == g)
        assert found[g].gap == pytest.approx(max(abs(share(own, x) - share(known, x)) for x in {*own, *known}))
    assert largest_gap(spark.createDataFrame(rows, "g int, x double"), "g", "x", reference.limit(0)).first().gap is None


def test_running_totals_and_statistics(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(x)) for g, x in zip(rng.integers(0, 3, 900), rng.integers(-50, 50, 900))]
    frame = spark.createDataFrame([*rows, (5, None), (6, 1.5), (0, None)], "g int, value double")
    counts = frame.groupBy("g", "value").count().withColumnRenamed("count", "n")
    for r in running_totals(counts.dropna(), "value", ["n"], ["g"], pieces=7).collect():
        assert r.n_upto == sum(g == r.g and x <= r.value for g, x in rows) + (r.g == 6)
    found = {r.g: r for r in summary_statistics(counts, ["g"]).collect()}
    for g in range(3):
        own = sorted(x for h, x in rows if h == g)
        assert found[g]["count"] == len(own) and found[g]["mean"] == pytest.approx(np.mean(own))
        assert found[g]["stddev"] == pytest.approx(np.std(own, ddof=1))
        assert [found[g][q] for q in ("min", "25%", "50%", "75%", "max")] == np.quantile(own, [0, 0.25, 0.5, 0.75, 1], method="inverted_cdf").tolist()
    assert tuple(found[5])[1:] == (0, *[None] * 7) and tuple(found[6])[1:] == (1, 1.5, None, *[1.5] * 5)
