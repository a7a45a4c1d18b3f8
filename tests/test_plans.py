"""Properties of the composite jobs on the sf0.01 tables."""

import math

import duckdb
from pyspark.sql import functions as F

from cardwatch.plans import ingest, label_jobs, labelled_dataset, payment_jobs
from cardwatch.plans.spatial_jobs import REACHABLE_PAYMENTS_SQL
from compare import duckdb_rows


def test_labelled_dataset(spark, sf001, workdir):
    out = labelled_dataset.run_build_labelled_dataset(spark, sf001, workdir)
    rows = out.collect()
    n = len(rows)
    assert sorted(r.trx_id for r in rows) == list(range(n))
    assert len({r.payment_id for r in rows}) == n
    by_id = sorted(rows, key=lambda r: r.trx_id)
    assert all(a.trx_seconds <= b.trx_seconds for a, b in zip(by_id, by_id[1:]))
    for r in rows:
        assert r.is_fraud == (1.0 if r.fraud_scenario > 0 else 0.0)
        assert (r.trx_seconds % 86400 < 25200) == (r.on_night == 1)
    # the surviving payments are the valid, reachable ones
    _, ref = duckdb_rows(sf001, f"WITH r AS ({REACHABLE_PAYMENTS_SQL}) SELECT payment_id FROM r "
                                "WHERE trx_seconds - 86400 * trx_days > 0 AND trx_seconds - 86400 * trx_days < 86400")
    assert {r.payment_id for r in rows} == {x[0] for x in ref}
    counts = spark.read.parquet(f"{workdir}/rule_counts").first()
    scen = {s: sum(1 for r in rows if r.fraud_scenario == s) for s in range(4)}
    assert counts.n_rule1 + counts.n_rule2 + counts.n_rule3 == scen[1] + scen[2] + scen[3]
    exported = spark.read.json(f"{workdir}/export_json")
    assert sorted(exported.columns) == [f"V{i}" for i in range(8)] and exported.count() == n
    assert spark.read.option("header", True).csv(f"{workdir}/training_csv").count() == n


def test_exact_fraction_sample_sizes(spark, sf001):
    picks = label_jobs.run_exact_fraction_sample(spark, sf001)
    pool = label_jobs.run_client_window_join(spark, sf001)
    sizes = pool.groupBy("watch_day").count().join(picks.groupBy("watch_day").count().withColumnRenamed("count", "k"), "watch_day", "left")
    for r in sizes.collect():
        assert (r.k or 0) == r["count"] // 3
    assert picks.count() == picks.distinct().count()


def test_label_transactions_consistent(spark, sf001):
    lab = {r.payment_id: r for r in label_jobs.run_label_transactions(spark, sf001).collect()}
    hi = {r.payment_id: r for r in label_jobs.run_label_high_amount(spark, sf001).collect()}
    term = {r.payment_id: r for r in label_jobs.run_label_compromised_terminal(spark, sf001).collect()}
    for pid, r in lab.items():
        if r.n_picks == 0:
            assert r.fraud_scenario == term[pid].fraud_scenario
            assert (r.trx_amount is None and hi[pid].trx_amount is None) or r.trx_amount == hi[pid].trx_amount
        else:
            assert r.fraud_scenario == 3
            if hi[pid].trx_amount is None:
                assert r.trx_amount is None
            else:
                assert math.isclose(r.trx_amount, hi[pid].trx_amount * 5 ** r.n_picks)


def test_batch_summary_close_to_exact(spark, sf001):
    got = {r.statistic: r for r in payment_jobs.run_batch_summary(spark, sf001).collect()}
    con = duckdb.connect()
    p = f"(SELECT DISTINCT * FROM read_parquet('{sf001}/payments.parquet'))"
    n, mean, sd, lo, hi = con.execute(f"SELECT count(trx_amount), avg(trx_amount), stddev_samp(trx_amount), min(trx_amount), max(trx_amount) FROM {p}").fetchall()[0]
    assert got["count"].trx_amount == n and got["min"].trx_amount == lo and got["max"].trx_amount == hi
    assert math.isclose(got["mean"].trx_amount, mean, rel_tol=1e-9) and math.isclose(got["stddev"].trx_amount, sd, rel_tol=1e-9)
    values = sorted(x[0] for x in con.execute(f"SELECT trx_amount FROM {p} WHERE trx_amount IS NOT NULL").fetchall())
    for stat, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        rank = values.index(got[stat].trx_amount)
        assert abs(rank - q * (n - 1)) <= 0.01 * n + 1


def test_ingest_and_fanout(spark, sf001, workdir):
    fan = ingest.run_multi_sink_fanout(spark, sf001, workdir)
    typed = spark.read.parquet(f"{workdir}/ingest/typed")
    expected = {r.TRX_ID: r["count"] for r in typed.groupBy("TRX_ID").count().collect()}
    for sink in ("csv", "topic", "stdout"):
        got = {r.TRX_ID: r.n for r in fan.where(F.col("sink") == sink).collect()}
        assert got == expected, sink
    quarantine = spark.read.parquet(f"{workdir}/ingest/quarantine")
    assert quarantine.where(F.col("raw").isNull()).count() == 0
    keys = typed.select("source", "record_no").union(quarantine.select("source", "record_no"))
    assert keys.count() == keys.distinct().count()


def test_ingest_matches_sql(spark, sf001, workdir):
    from compare import mismatch

    typed = ingest.run_ingest_landed_deliveries(spark, sf001, workdir).drop("ingest_ts")
    assert mismatch(typed, sf001, ingest.TYPED_DELIVERY_RECORDS_SQL) is None


def test_results_survive_repartitioning(spark, sf0001, workdir):
    from cardwatch.operators import labels as L
    from cardwatch.operators import payments as P

    def tables(parts):
        names = ("payments", "cardholders", "terminals", "terminal_watch", "client_watch")
        return [spark.read.parquet(f"{sf0001}/{n}.parquet").repartition(parts) for n in names]

    def labels(parts):
        pay, _, _, tw, cw = tables(parts)
        out = L.label_transactions(P.distinct_payments(pay), tw, cw)
        return sorted(tuple(r) for r in out.select("payment_id", "n_picks", "trx_amount", "fraud_scenario").collect())

    assert labels(1) == labels(7)
    a = labelled_dataset.build_labelled_dataset(*tables(1), f"{workdir}/a")
    b = labelled_dataset.build_labelled_dataset(*tables(5), f"{workdir}/b")
    rows_a = sorted(tuple(r) for r in spark.read.parquet(a["labelled"]).collect())
    rows_b = sorted(tuple(r) for r in spark.read.parquet(b["labelled"]).collect())
    assert rows_a == rows_b
