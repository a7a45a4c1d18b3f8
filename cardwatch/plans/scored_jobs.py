"""Dashboard jobs over the scored-payments change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import scored as R
from cardwatch.plans.tables import table
from cardwatch.session import fresh_folder
from cardwatch.sources.keyed import KeyedTable


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.current_documents(table(spark, tables_dir, "scored_docs"), "trx_id", "doc_seq")


def run_avg_prediction_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 1: flagged share of each holder's current documents."""
    return R.avg_prediction_by_client(_current(spark, tables_dir))


def run_max_amount_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 2: largest current amount per holder."""
    return R.max_amount_by_client(_current(spark, tables_dir))


def run_avg_amount_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 3: mean current amount per terminal."""
    return R.avg_amount_by_terminal(_current(spark, tables_dir))


def run_night_count_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel 4: night payments per holder."""
    return R.night_count_by_client(_current(spark, tables_dir))


def run_fraud_dashboard(spark: SparkSession, tables_dir: str, predicate: Column | None = None) -> DataFrame:
    """All four panels over the current documents that meet ``predicate`` (default: all)."""
    return R.fraud_dashboard(_current(spark, tables_dir), predicate)


def run_filtered_fraud_dashboard(spark: SparkSession, tables_dir: str, predicate: str = "trx_amount > 120") -> DataFrame:
    """All four panels over the current documents that meet one shared ``predicate``."""
    return run_fraud_dashboard(spark, tables_dir, F.expr(predicate))


def run_dashboard_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved (empty) shared filter applied to current documents, panel fields fetched."""
    return R.dashboard_filter(_current(spark, tables_dir))


def run_panel_row_limit(spark: SparkSession, tables_dir: str, n: int = R.PANEL_ROW_CAPS["1"]) -> DataFrame:
    """The row cap of panel one applied to the current documents."""
    return R.panel_row_limit(R.dashboard_filter(_current(spark, tables_dir)), n)


def run_console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the first 20 writes of the change log."""
    return R.console_preview(table(spark, tables_dir, "scored_docs"), 20, "doc_seq")


def run_keyed_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replay the change log into a keyed table and read its current rows.

    Every batch is written to its own partition, then one batch is written
    again to show that a retry changes nothing.
    """
    log = table(spark, tables_dir, "scored_docs")
    keyed = KeyedTable(spark, target or fresh_folder(spark, "keyed-upsert"), "trx_id", "doc_seq")
    keyed.write_batches(log)
    first = log.agg({"batch_id": "min"}).first()[0]
    if first is not None:
        keyed.write_batch(log.where(log.batch_id == first), first)
    current = keyed.current(keep_batch=True)
    return current.withColumn("batch_id", current.batch_id.cast("long")).select(
        "trx_id", "batch_id", "trx_datetime", "client_id", "terminal_id", "trx_amount", "trx_seconds",
        "on_night", "ingest_ts", "prediction",
    )


# Expected-result SQL (DuckDB): current documents are each key's write with the highest sequence.
CURRENT_DOCUMENTS_SQL = """
SELECT * FROM scored_docs QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY doc_seq DESC) = 1
"""

FLAGGED_SHARE_BY_CLIENT_SQL = f"""
SELECT client_id, avg(prediction) AS avg_prediction FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY client_id
"""

MAX_AMOUNT_BY_CLIENT_SQL = f"""
SELECT client_id, max(trx_amount) AS max_amount FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY client_id
"""

AVG_AMOUNT_BY_TERMINAL_SQL = f"""
SELECT terminal_id, avg(trx_amount) AS avg_amount FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY terminal_id
"""

NIGHT_COUNT_BY_CLIENT_SQL = f"""
SELECT client_id, count(*) FILTER (WHERE on_night = 1) AS night_count FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY client_id
"""

PANELS_SQL = """
SELECT '1' AS panel, client_id AS group_id, avg(prediction) AS value FROM cur GROUP BY client_id
UNION ALL SELECT '2', client_id, max(trx_amount) FROM cur GROUP BY client_id
UNION ALL SELECT '3', terminal_id, avg(trx_amount) FROM cur GROUP BY terminal_id
UNION ALL SELECT '4', client_id, CAST(count(*) FILTER (WHERE on_night = 1) AS DOUBLE) FROM cur GROUP BY client_id
"""

DASHBOARD_PANELS_SQL = f"WITH cur AS ({CURRENT_DOCUMENTS_SQL}) {PANELS_SQL}"

FILTERED_PANELS_SQL = f"WITH cur AS (SELECT * FROM ({CURRENT_DOCUMENTS_SQL}) WHERE trx_amount > 120) {PANELS_SQL}"

PANEL_FIELDS_SQL = f"""
SELECT trx_id, client_id, terminal_id, trx_amount, on_night, prediction FROM ({CURRENT_DOCUMENTS_SQL})
"""

PANEL_ONE_ROWS_SQL = f"""
SELECT trx_id, client_id, terminal_id, trx_amount, on_night, prediction FROM ({CURRENT_DOCUMENTS_SQL})
ORDER BY trx_id LIMIT 500
"""

FIRST_WRITES_SQL = "SELECT * FROM scored_docs ORDER BY doc_seq LIMIT 20"

KEYED_CURRENT_ROWS_SQL = f"""
SELECT trx_id, batch_id, trx_datetime, client_id, terminal_id, trx_amount, trx_seconds, on_night, ingest_ts, prediction
FROM ({CURRENT_DOCUMENTS_SQL})
"""
