"""Jobs applying the fraud rules to raw payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import labels as L
from cardwatch.operators import payments as P
from cardwatch.plans.tables import table
from cardwatch.schemas import PAYMENT_COLUMNS


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_payments(table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS))


def run_label_high_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1 on every payment."""
    return L.label_high_amount(_payments(spark, tables_dir)).select("payment_id", "trx_amount", "is_fraud", "fraud_scenario")


def run_terminal_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments at a terminal inside one of its 28-day compromise windows."""
    kept = L.terminal_window_join(_payments(spark, tables_dir), table(spark, tables_dir, "terminal_watch"))
    return kept.select(*PAYMENT_COLUMNS)


def run_client_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule-3 pool: payments paired with each covering card listing."""
    pool = L.client_window_join(_payments(spark, tables_dir), table(spark, tables_dir, "client_watch"))
    return pool.select("payment_id", "watch_day", "client_id", "trx_days", "trx_amount")


def run_exact_fraction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly a third (rounded down) of each listing day's pool."""
    pool = L.client_window_join(_payments(spark, tables_dir), table(spark, tables_dir, "client_watch"))
    return L.exact_fraction_sample(pool.select("watch_day", "payment_id"))


def run_label_compromised_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 2 over rule 1 on every payment."""
    out = L.label_compromised_terminal(_payments(spark, tables_dir), table(spark, tables_dir, "terminal_watch"))
    return out.select("payment_id", "is_fraud", "fraud_scenario")


def run_label_compromised_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3 on every payment: picked amounts times five per pick."""
    counted = L.with_pick_counts(_payments(spark, tables_dir), table(spark, tables_dir, "client_watch"))
    return L.label_compromised_client(counted).select("payment_id", "n_picks", "trx_amount", "is_fraud", "fraud_scenario")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_transactions(
        _payments(spark, tables_dir), table(spark, tables_dir, "terminal_watch"), table(spark, tables_dir, "client_watch")
    )


def run_label_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three rules; the last rule that hits names the scenario."""
    return _labelled(spark, tables_dir).select("payment_id", "n_picks", "trx_amount", "is_fraud", "fraud_scenario")


def run_fraud_counts_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frauds newly added by each rule, first rule credited."""
    return L.fraud_counts_by_rule(_labelled(spark, tables_dir))


def run_daily_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two terminals and three card holders drawn for every day of the data."""
    return L.daily_watchlist(
        table(spark, tables_dir, "payments"), table(spark, tables_dir, "terminals"), table(spark, tables_dir, "cardholders")
    )




# Expected-result SQL (DuckDB) for the rules whose result does not depend on the picks.
TERMINAL_WINDOW_PAYMENTS_SQL = """
SELECT DISTINCT p.payment_id, p.client_id, p.terminal_id, p.trx_amount, p.trx_seconds, p.trx_days
FROM payments p
WHERE EXISTS (SELECT 1 FROM terminal_watch w
              WHERE w.terminal_id = p.terminal_id AND w.watch_day <= p.trx_days AND p.trx_days < w.watch_day + 28)
"""

CLIENT_WINDOW_POOL_SQL = """
SELECT p.payment_id, w.watch_day, p.client_id, p.trx_days, p.trx_amount
FROM (SELECT DISTINCT * FROM payments) p
JOIN (SELECT DISTINCT watch_day, client_id FROM client_watch) w
  ON p.client_id = w.client_id AND w.watch_day <= p.trx_days AND p.trx_days < w.watch_day + 14
"""

HIGH_AMOUNT_LABELS_SQL = """
SELECT DISTINCT payment_id, trx_amount,
       CAST(COALESCE(trx_amount > 300, false) AS INTEGER) AS is_fraud,
       CAST(COALESCE(trx_amount > 300, false) AS INTEGER) AS fraud_scenario
FROM payments
"""

TERMINAL_RULE_LABELS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
s AS (
  SELECT payment_id,
         CASE WHEN EXISTS (SELECT 1 FROM terminal_watch w WHERE w.terminal_id = p.terminal_id
                             AND w.watch_day <= p.trx_days AND p.trx_days < w.watch_day + 28) THEN 2
              WHEN p.trx_amount > 300 THEN 1 ELSE 0 END AS fraud_scenario
  FROM p)
SELECT payment_id, CAST(fraud_scenario > 0 AS INTEGER) AS is_fraud, fraud_scenario FROM s
"""
