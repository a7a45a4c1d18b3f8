"""Jobs pairing card holders with terminals on the plane."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import payments as P
from cardwatch.operators import spatial as S
from cardwatch.plans.tables import table
from cardwatch.schemas import PAYMENT_COLUMNS


def run_radius_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder-terminal pairs strictly closer than 5 units."""
    return S.radius_join(table(spark, tables_dir, "cardholders"), table(spark, tables_dir, "terminals"))


def run_near_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holder's ascending list of terminals within 5 units."""
    return S.near_terminals(table(spark, tables_dir, "cardholders"), table(spark, tables_dir, "terminals"))


def run_reachable_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments made at a terminal within 5 units of the payer's home."""
    p = P.distinct_payments(table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS))
    return S.reachable_transactions(p, table(spark, tables_dir, "cardholders"), table(spark, tables_dir, "terminals"))


# Expected-result SQL (DuckDB): the filtered cross product the grid join avoids.
RADIUS_PAIRS_SQL = """
SELECT client_id, terminal_id, distance FROM (
  SELECT c.client_id, t.terminal_id,
         sqrt((c.x_client_coordinate - t.x_terminal_coordinate) * (c.x_client_coordinate - t.x_terminal_coordinate)
            + (c.y_client_coordinate - t.y_terminal_coordinate) * (c.y_client_coordinate - t.y_terminal_coordinate)) AS distance
  FROM cardholders c CROSS JOIN terminals t
) WHERE distance < 5
"""

NEAR_TERMINAL_LISTS_SQL = f"""
WITH pairs AS ({RADIUS_PAIRS_SQL}),
lists AS (SELECT client_id, list(terminal_id ORDER BY terminal_id) AS near FROM pairs GROUP BY client_id)
SELECT c.client_id, COALESCE(l.near, CAST([] AS BIGINT[])) AS near_terminals,
       CAST(len(COALESCE(l.near, CAST([] AS BIGINT[]))) AS INTEGER) AS n_near
FROM cardholders c LEFT JOIN lists l ON c.client_id = l.client_id
"""

REACHABLE_PAYMENTS_SQL = f"""
WITH pairs AS ({RADIUS_PAIRS_SQL})
SELECT DISTINCT p.payment_id, p.client_id, p.terminal_id, p.trx_amount, p.trx_seconds, p.trx_days
FROM payments p JOIN pairs r ON p.client_id = r.client_id AND p.terminal_id = r.terminal_id
"""
