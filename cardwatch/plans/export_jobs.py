"""Jobs publishing labelled transactions: renames, CSV and JSON exports, the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import datetime_to_epoch_ms
from cardwatch.operators.columns import drop_internal_columns, mask_columns, unmask_columns
from cardwatch.plans.tables import table
from cardwatch.schemas import WIRE_FIELDS, WIRE_SCHEMA
from cardwatch.session import fresh_folder
from cardwatch.sources.files import append_csv_archive, export_json_records, read_csv_archive, read_json_records
from cardwatch.sources.topic import Topic, publish_json, read_published

PUBLISHED = ["trx_id", "trx_datetime", "client_id", "terminal_id", "trx_amount", "trx_seconds", "is_fraud", "on_night"]


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "training_history").select(*PUBLISHED)


def run_datetime_to_epoch_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event timestamps as epoch milliseconds."""
    th = table(spark, tables_dir, "training_history")
    return th.select("trx_id", datetime_to_epoch_ms("trx_datetime").alias("trx_datetime_ms"))


def run_mask_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published columns under the masked names V0..V7."""
    return mask_columns(_published(spark, tables_dir))


def run_unmask_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked columns renamed back to the business names."""
    return unmask_columns(mask_columns(_published(spark, tables_dir)))


def run_drop_internal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled history without the simulator-only day number and scenario."""
    return drop_internal_columns(table(spark, tables_dir, "training_history"))


def run_csv_sink(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Append the labelled rows to a headerless CSV archive and read it back."""
    archive = archive or fresh_folder(spark, "csv-archive")
    append_csv_archive(_published(spark, tables_dir), archive)
    return read_csv_archive(spark, archive)


def run_json_records_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export masked JSON records and read them back."""
    folder = folder or fresh_folder(spark, "json-export")
    export_json_records(_published(spark, tables_dir), folder)
    return read_json_records(spark, folder)


def run_kafka_json_sink(spark: SparkSession, tables_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish each labelled row as one unkeyed JSON message and decode what was published."""
    topic = topic or Topic(folder=fresh_folder(spark, "topic"))
    publish_json(_published(spark, tables_dir), topic)
    published = read_published(spark, topic)
    decoded = published.select("key", F.from_json("value", WIRE_SCHEMA).alias("m"))
    return decoded.select(F.col("key").alias("msg_key"), *[F.col(f"m.{n}").alias(n) for n in WIRE_FIELDS])


# Expected-result SQL (DuckDB): what each export reads back.
EPOCH_MILLIS_SQL = "SELECT trx_id, epoch_ms(trx_datetime) AS trx_datetime_ms FROM training_history"

MASKED_COLUMNS_SQL = """
SELECT trx_id AS V0, trx_datetime AS V1, client_id AS V2, terminal_id AS V3, trx_amount AS V4,
       trx_seconds AS V5, is_fraud AS V6, on_night AS V7
FROM training_history
"""

UNMASKED_COLUMNS_SQL = """
SELECT trx_id AS TRX_ID, trx_datetime AS TRX_DATETIME, client_id AS CLIENT_ID, terminal_id AS TERMINAL_ID,
       trx_amount AS TRX_AMOUNT, trx_seconds AS TRX_SECONDS, is_fraud AS IS_FRAUD, on_night AS ON_NIGHT
FROM training_history
"""

WIRE_ROWS_SQL = """
SELECT trx_id AS TRX_ID, epoch_ms(trx_datetime) AS TRX_DATETIME, client_id AS CLIENT_ID, terminal_id AS TERMINAL_ID,
       trx_amount AS TRX_AMOUNT, trx_seconds AS TRX_SECONDS, is_fraud AS IS_FRAUD, on_night AS ON_NIGHT
FROM training_history
"""

MASKED_WIRE_ROWS_SQL = """
SELECT trx_id AS V0, epoch_ms(trx_datetime) AS V1, client_id AS V2, terminal_id AS V3, trx_amount AS V4,
       trx_seconds AS V5, is_fraud AS V6, on_night AS V7
FROM training_history
"""

PUBLISHED_MESSAGES_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS msg_key, * FROM ({WIRE_ROWS_SQL})
"""

INTERNAL_COLUMNS_DROPPED_SQL = """
SELECT trx_id, trx_datetime, client_id, terminal_id, trx_amount, trx_seconds, is_fraud, on_weekend, on_night
FROM training_history
"""
