"""Fraud rules, watchlists and spatial joins on small rows built here."""

import itertools
import math
import random

from pyspark.sql import functions as F

from cardwatch.operators import labels as L
from cardwatch.operators import payments as P
from cardwatch.operators import spatial as S
from cardwatch.operators.scored import current_documents, fraud_dashboard

PAYMENTS = "payment_id long, client_id long, terminal_id long, trx_amount double, trx_seconds int, trx_days int"


def pay(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS)


def test_valid_time_filter_edges(spark):
    rows = [(1, 1, 1, 1.0, 0, 0), (2, 1, 1, 1.0, 1, 0), (3, 1, 1, 1.0, 86399, 0), (4, 1, 1, 1.0, 86400, 0),
            (5, 1, 1, 1.0, -5, 0), (6, 1, 1, 1.0, 86400 + 10, 1)]
    kept = sorted(r.payment_id for r in P.valid_time_filter(pay(spark, rows)).collect())
    assert kept == [2, 3, 6]


def test_repair_negative_amount(spark):
    holders = spark.createDataFrame([(1, 50.0)], "client_id long, average_amount double")
    rows = [(1, 1, 1, -1.0, 10, 0), (2, 1, 1, 0.0, 10, 0), (3, 2, 1, -3.0, 10, 0), (4, 1, 1, None, 10, 0)]
    out = {r.payment_id: r for r in P.repair_negative_amount(pay(spark, rows), holders).collect()}
    assert 0.0 <= out[1].trx_amount < 100.0 and out[1].repaired
    assert out[2].trx_amount == 0.0 and not out[2].repaired
    assert out[3].trx_amount is None and out[3].repaired
    assert out[4].trx_amount is None and not out[4].repaired
    again = {r.payment_id: r.trx_amount for r in P.repair_negative_amount(pay(spark, rows).repartition(3), holders).collect()}
    assert again[1] == out[1].trx_amount


def test_assign_ids_gap_free(spark):
    rows = [(10, 1, 1, 5.0, 100, 0), (11, 2, 1, 5.0, 100, 0), (12, 1, 1, 5.0, 50, 0)]
    ids = {r.payment_id: r.trx_id for r in P.assign_transaction_ids(pay(spark, rows)).collect()}
    assert ids == {12: 0, 10: 1, 11: 2}


def test_radius_join_strict_and_equal_to_cross_product(spark):
    holders = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0), (3, 50.0, 50.0)], "client_id long, x_client_coordinate double, y_client_coordinate double")
    terms = spark.createDataFrame([(10, 3.0, 4.0), (11, 3.0, 3.99), (12, 50.0, 55.0), (13, 54.99, 50.0)], "terminal_id long, x_terminal_coordinate double, y_terminal_coordinate double")
    pairs = {(r.client_id, r.terminal_id) for r in S.radius_join(holders, terms).collect()}
    assert pairs == {(1, 11), (3, 13)}


def test_radius_join_random_matches_brute_force(spark):
    rnd = random.Random(11)
    hs = [(i, rnd.uniform(0, 100), rnd.uniform(0, 100)) for i in range(300)]
    ts = [(1000 + j, float(rnd.randint(0, 20) * 5), rnd.uniform(0, 100)) for j in range(200)]
    holders = spark.createDataFrame(hs, "client_id long, x_client_coordinate double, y_client_coordinate double")
    terms = spark.createDataFrame(ts, "terminal_id long, x_terminal_coordinate double, y_terminal_coordinate double")
    got = {(r.client_id, r.terminal_id) for r in S.radius_join(holders, terms).collect()}
    brute = {(c, t) for (c, x, y), (t, u, v) in itertools.product(hs, ts) if math.sqrt((x - u) * (x - u) + (y - v) * (y - v)) < 5}
    assert got == brute


def test_near_terminals_empty_list_and_reachable(spark):
    holders = spark.createDataFrame([(1, 0.0, 0.0), (2, 90.0, 90.0), (3, None, None)], "client_id long, x_client_coordinate double, y_client_coordinate double")
    terms = spark.createDataFrame([(10, 1.0, 1.0), (11, 2.0, 2.0)], "terminal_id long, x_terminal_coordinate double, y_terminal_coordinate double")
    lists = {r.client_id: (list(r.near_terminals), r.n_near) for r in S.near_terminals(holders, terms).collect()}
    assert lists == {1: ([10, 11], 2), 2: ([], 0), 3: ([], 0)}
    rows = [(1, 1, 10, 5.0, 10, 0), (2, 2, 10, 5.0, 10, 0), (3, 1, None, 5.0, 10, 0), (4, 9, 10, 5.0, 10, 0)]
    kept = [r.payment_id for r in S.reachable_transactions(pay(spark, rows), holders, terms).collect()]
    assert kept == [1]


def test_terminal_window_edges(spark):
    watch = spark.createDataFrame([(5, 7), (5, 7)], "watch_day int, terminal_id long")
    rows = [(i, 1, 7, 1.0, d * 86400 + 5, d) for i, d in enumerate([4, 5, 32, 33])] + [(9, 1, None, 1.0, 500000, 5)]
    kept = sorted(r.payment_id for r in L.terminal_window_join(pay(spark, rows), watch).collect())
    assert kept == [1, 2]


def test_client_window_edges_one_row_per_watch_day(spark):
    watch = spark.createDataFrame([(5, 1), (6, 1), (6, 1)], "watch_day int, client_id long")
    rows = [(i, 1, 7, 1.0, d * 86400 + 5, d) for i, d in enumerate([4, 5, 18, 19, 20])]
    pool = sorted((r.payment_id, r.watch_day) for r in L.client_window_join(pay(spark, rows), watch).collect())
    assert pool == [(1, 5), (2, 5), (2, 6), (3, 6)]


def test_exact_fraction_sizes_and_repeatable(spark):
    pools = {0: 0, 1: 2, 2: 3, 3: 8, 4: 300}
    rows = [(day, day * 1000 + i) for day, n in pools.items() for i in range(n)]
    pool = spark.createDataFrame(rows, "watch_day int, payment_id long")
    picks = L.exact_fraction_sample(pool).collect()
    sizes = {d: sum(1 for r in picks if r.watch_day == d) for d in pools}
    assert sizes == {0: 0, 1: 0, 2: 1, 3: 2, 4: 100}
    again = L.exact_fraction_sample(pool.repartition(5)).collect()
    assert {tuple(r) for r in picks} == {tuple(r) for r in again}


def test_label_rules_order(spark):
    t_watch = spark.createDataFrame([(0, 7)], "watch_day int, terminal_id long")
    c_watch = spark.createDataFrame([(0, 2)], "watch_day int, client_id long")
    # payment 1: 400 at watched terminal -> scenario 2, credited to rule 1
    # client 2 has three pooled payments on watch day 0 -> exactly one pick
    rows = [(1, 1, 7, 400.0, 100, 0), (2, 1, 8, 301.0, 100, 0), (3, 1, 8, 10.0, 100, 0),
            (4, 2, 8, 100.0, 100, 0), (5, 2, 8, 100.0, 200, 0), (6, 2, 8, 100.0, 300, 0)]
    labelled = L.label_transactions(pay(spark, rows), t_watch, c_watch)
    out = {r.payment_id: r for r in labelled.collect()}
    assert (out[1].fraud_scenario, out[1].trx_amount) == (2, 400.0)
    assert out[2].fraud_scenario == 1 and out[3].fraud_scenario == 0
    picked = [p for p in (4, 5, 6) if out[p].n_picks > 0]
    assert len(picked) == 1 and out[picked[0]].trx_amount == 500.0 and out[picked[0]].fraud_scenario == 3
    counts = L.fraud_counts_by_rule(labelled).first()
    assert (counts.n_rule1, counts.n_rule2, counts.n_rule3) == (2, 0, 1)


def test_compounding_picks(spark):
    rows = spark.createDataFrame([(1, 10.0, 2), (2, 10.0, 0)], "payment_id long, trx_amount double, n_picks int")
    out = {r.payment_id: (r.trx_amount, r.fraud_scenario) for r in L.label_compromised_client(rows).collect()}
    assert out == {1: (250.0, 3), 2: (10.0, 0)}


def test_high_amount_threshold(spark):
    rows = [(1, 1, 1, 300.0, 1, 0), (2, 1, 1, 300.01, 1, 0), (3, 1, 1, None, 1, 0)]
    out = {r.payment_id: r.is_fraud for r in L.label_high_amount(pay(spark, rows)).collect()}
    assert out == {1: 0, 2: 1, 3: 0}


def test_daily_watchlist_sizes_and_repeatable(spark):
    payments = pay(spark, [(1, 1, 1, 1.0, 1, 0), (2, 1, 1, 1.0, 1, 9)])
    terms = spark.createDataFrame([(t,) for t in range(100, 140)], "terminal_id long")
    holders = spark.createDataFrame([(c,) for c in range(2)], "client_id long")
    picks = L.daily_watchlist(payments, terms, holders).collect()
    for day in range(10):
        t = [r.entity_id for r in picks if r.entity == "terminal" and r.watch_day == day]
        c = [r.entity_id for r in picks if r.entity == "client" and r.watch_day == day]
        assert len(t) == 2 and len(set(t)) == 2
        assert sorted(c) == [0, 1]
    again = L.daily_watchlist(payments, terms.repartition(4), holders).collect()
    assert {tuple(r) for r in picks} == {tuple(r) for r in again}
    assert len({r.entity_id for r in picks if r.entity == "terminal"}) > 5


def test_client_profile(spark):
    rows = [(1, 1, 1, 10.0, 1, 0), (2, 1, 1, 20.0, 1, 1), (3, 1, 1, None, 1, 1), (4, 2, 1, 5.0, 1, 3)]
    out = {r.client_id: r for r in P.client_profile(pay(spark, rows)).collect()}
    assert out[1].average_amount == 15.0 and out[1].avg_transactions_per_day == 0.75
    assert out[2].amount_std_dev is None


def test_daily_watchlist_looks_random(spark):
    payments = spark.createDataFrame([(399,)], "trx_days int")
    terminals = spark.range(40).withColumnRenamed("id", "terminal_id")
    holders = spark.range(40).withColumnRenamed("id", "client_id")
    days = {}
    for row in L.daily_watchlist(payments, terminals, holders).where("entity = 'terminal'").collect():
        days.setdefault(row.watch_day, set()).add(row.entity_id)
    # 400 draws among 780 pairs hit about 313 different ones
    assert 280 < len({frozenset(pair) for pair in days.values()}) < 345
    uses = [sum(i in pair for pair in days.values()) for i in range(40)]
    assert min(uses) >= 5 and max(uses) <= 40


def test_dashboard_filter_applies_to_every_panel(spark):
    # the newest version of payment 1 fails the filter, so its older one must not count
    log = spark.createDataFrame(
        [(1, 1, 5, 9, 10.0, 1, 1.0), (1, 2, 5, 9, 99.0, 1, 1.0), (2, 3, 5, 9, 20.0, 0, 0.0)],
        "trx_id long, doc_seq long, client_id long, terminal_id long, trx_amount double, on_night int, prediction double",
    )
    panels = fraud_dashboard(current_documents(log), F.col("trx_amount") < 50)
    assert {r.panel: r.value for r in panels.collect()} == {"1": 0.0, "2": 20.0, "3": 20.0, "4": 0.0}
