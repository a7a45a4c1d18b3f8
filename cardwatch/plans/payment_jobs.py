"""Jobs over raw payments: cleaning, time features, ordering and profiles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.amounts import round_amount
from cardwatch.functions.time import day_second_offsets, night_flag, offset_to_datetime
from cardwatch.operators import payments as P
from cardwatch.operators.spatial import payment_distance
from cardwatch.plans.tables import table
from cardwatch.schemas import PAYMENT_COLUMNS


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.distinct_payments(table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS))


def run_valid_time_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose second of day lies strictly inside the day, one per payment id."""
    raw = table(spark, tables_dir, "payments").select(*PAYMENT_COLUMNS)
    # copies are identical, so filtering before removing them shuffles fewer rows
    return P.distinct_payments(P.valid_time_filter(raw))


def run_repair_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative amounts replaced by a repeatable draw below twice the payer's average."""
    repaired = P.repair_negative_amount(_payments(spark, tables_dir), table(spark, tables_dir, "cardholders"))
    return repaired.select("payment_id", "trx_amount_in", "trx_amount", "repaired")


def run_night_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night flag of each payment's event time (origin plus offset)."""
    p = _payments(spark, tables_dir)
    return p.select("payment_id", "trx_seconds", night_flag(offset_to_datetime("trx_seconds")).alias("on_night"))


def run_offset_to_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event timestamps from seconds since the dataset origin."""
    p = _payments(spark, tables_dir)
    return p.select("payment_id", "trx_seconds", offset_to_datetime("trx_seconds").alias("trx_datetime"))


def run_round_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw amounts rounded to two decimals, halves to even."""
    p = _payments(spark, tables_dir)
    return p.select("payment_id", round_amount("trx_amount").alias("trx_amount"))


def run_euclidean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between each payer's home and the terminal used."""
    p = _payments(spark, tables_dir)
    d = payment_distance(p, table(spark, tables_dir, "cardholders"), table(spark, tables_dir, "terminals"))
    return d.select("payment_id", "distance")


def run_chronological_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of each payment in event-time order."""
    p = _payments(spark, tables_dir).select("payment_id", "trx_seconds")
    return P.chronological_sort(p).select("payment_id", "trx_seconds", "sort_pos")


def run_assign_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free chronological transaction ids of the payments with a valid time."""
    valid = run_valid_time_filter(spark, tables_dir)
    return P.assign_transaction_ids(valid).select("payment_id", "trx_id")


def run_max_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last day number in the payments."""
    return P.max_day(table(spark, tables_dir, "payments"))


def run_client_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured spending profile of each card holder."""
    return P.client_profile(_payments(spark, tables_dir))


def run_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of amount, time offset and day of the payments."""
    return P.batch_summary(_payments(spark, tables_dir), ["trx_amount", "trx_seconds", "trx_days"])


# origin of the shared events table's offsets
EVENTS_ORIGIN = datetime(2024, 1, 1, tzinfo=timezone.utc)


def run_day_second_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds and whole days of each event since 2024-01-01 00:00:00 UTC."""
    origin = EVENTS_ORIGIN
    events = table(spark, tables_dir, "events")
    seconds, days = day_second_offsets("ts", origin)
    return events.select("event_id", seconds.alias("trx_seconds"), days.alias("trx_days"))




# Expected-result SQL (DuckDB, tables registered as views) stating what the jobs return.
VALID_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, client_id, terminal_id, trx_amount, trx_seconds, trx_days
FROM payments
WHERE trx_seconds - 86400 * trx_days > 0 AND trx_seconds - 86400 * trx_days < 86400
"""

NIGHT_FLAG_SQL = """
SELECT DISTINCT payment_id, trx_seconds,
       CAST(((trx_seconds % 86400) + 86400) % 86400 < 25200 AS INTEGER) AS on_night
FROM payments
"""

OFFSET_TO_DATETIME_SQL = """
SELECT DISTINCT payment_id, trx_seconds,
       make_timestamp(CAST(epoch_us(TIMESTAMP '2024-07-02 00:00:00') + CAST(trx_seconds AS BIGINT) * 1000000 AS BIGINT)) AS trx_datetime
FROM payments
"""

ROUNDED_AMOUNT_SQL = """
SELECT DISTINCT payment_id, round_even(trx_amount, 2) AS trx_amount FROM payments
"""

PAYMENT_DISTANCE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, client_id, terminal_id FROM payments)
SELECT p.payment_id,
       sqrt((c.x_client_coordinate - t.x_terminal_coordinate) * (c.x_client_coordinate - t.x_terminal_coordinate)
          + (c.y_client_coordinate - t.y_terminal_coordinate) * (c.y_client_coordinate - t.y_terminal_coordinate)) AS distance
FROM p LEFT JOIN cardholders c ON p.client_id = c.client_id LEFT JOIN terminals t ON p.terminal_id = t.terminal_id
"""

CHRONOLOGICAL_POSITION_SQL = """
WITH p AS (SELECT DISTINCT payment_id, trx_seconds FROM payments)
SELECT payment_id, trx_seconds, row_number() OVER (ORDER BY trx_seconds, payment_id) - 1 AS sort_pos FROM p
"""

TRANSACTION_IDS_SQL = f"""
WITH v AS ({VALID_PAYMENTS_SQL})
SELECT payment_id,
       row_number() OVER (ORDER BY trx_seconds, client_id NULLS FIRST, terminal_id NULLS FIRST,
                                   trx_amount NULLS FIRST, payment_id) - 1 AS trx_id
FROM v
"""

MAX_DAY_SQL = "SELECT CAST(max(trx_days) AS INTEGER) AS max_day FROM payments"

CLIENT_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments)
SELECT client_id, avg(trx_amount) AS average_amount, stddev_samp(trx_amount) AS amount_std_dev,
       count(*) / ((SELECT max(trx_days) FROM p) + 1.0) AS avg_transactions_per_day
FROM p GROUP BY client_id
"""

EVENT_OFFSETS_SQL = """
SELECT event_id,
       date_diff('second', TIMESTAMP '2024-01-01 00:00:00', ts) AS trx_seconds,
       CAST(floor(date_diff('second', TIMESTAMP '2024-01-01 00:00:00', ts) / 86400) AS INTEGER) AS trx_days
FROM events
"""
