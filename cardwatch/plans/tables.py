"""Loading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import ensure_utc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; pins the session zone to UTC."""
    ensure_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
