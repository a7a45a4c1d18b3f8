"""Scoring the topic night by night, with a preview and statistics of each night's delivery.

A night is the UTC date on which the topic took a message in. The stream may hand over several
nights at once or one night in parts. Each micro-batch therefore stores only how often each
value occurred in each night; statistics come from the summed counts, so they are exact
whatever the parts were. A repeated micro-batch replaces its own counts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.distribution import summary_statistics
from cardwatch.session import path_exists
from cardwatch.sources.keyed import KeyedTable
from cardwatch.streaming.scoring import score_to_index

SUMMARISED = ["TRX_AMOUNT", "TRX_SECONDS", "probability", "prediction"]
STATISTICS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
PREVIEW_ROWS = 20

_NIGHT = "batch_date"
_COUNTS = f"{_NIGHT} date, name string, value double, n long"


def preview_nights(rows: DataFrame, order: list[str], n: int = PREVIEW_ROWS) -> None:
    """Print the first ``n`` rows of each night in ``rows``."""
    first = Window.partitionBy(_NIGHT).orderBy(*order)
    top = rows.withColumn("__place", F.row_number().over(first)).where(F.col("__place") <= n).orderBy(_NIGHT, "__place").drop("__place")
    nights = rows.select(_NIGHT).distinct().count()
    top.show(max(1, n * nights), truncate=40)


def value_counts(scored: DataFrame) -> DataFrame:
    """How often each value of the summarised columns occurs in each night."""
    values = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in SUMMARISED))
    return scored.select(_NIGHT, F.inline(values)).groupBy(_NIGHT, "name", "value").agg(F.count("*").alias("n"))


def score_nights(
    messages: DataFrame, model: PipelineModel, index: KeyedTable, work: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Score every message not processed yet, then return the statistics of all nights so far.

    Each micro-batch is decoded and printed in part, scored and printed again, and written
    to ``index``, where the newest message of a transaction wins. Messages that can't be
    scored go to ``work``/quarantine with their raw value. The checkpoint in ``work`` lets a
    restarted run go on where the last one stopped.
    """

    def observe(decoded: DataFrame, scored: DataFrame, part: str) -> None:
        night = F.to_date("broker_ts")
        scored = scored.withColumn(_NIGHT, night)
        if preview_rows:
            preview_nights(decoded.withColumn(_NIGHT, night), index.order, preview_rows)
            preview_nights(scored, index.order, preview_rows)
        value_counts(scored).write.mode("overwrite").parquet(f"{work}/counts/{part}")

    score_to_index(messages, model, index, f"{work}/quarantine", f"{work}/checkpoint", observe=observe, carry=["broker_ts"])
    return night_statistics(messages.sparkSession, f"{work}/counts")


def night_statistics(spark: SparkSession, counts: str) -> DataFrame:
    """One row per night and statistic, from the stored counts of all micro-batches."""
    if not path_exists(spark, counts):
        return spark.createDataFrame([], ", ".join([f"{_NIGHT} date, statistic string", *(f"{c} double" for c in SUMMARISED)]))
    stored = spark.read.schema(_COUNTS).parquet(counts)
    merged = stored.groupBy(_NIGHT, "name", "value").agg(F.sum("n").alias("n"))
    found = summary_statistics(merged, [_NIGHT, "name"])
    per_night = found.groupBy(_NIGHT).agg(
        *(F.max(F.when(F.col("name") == c, F.struct(*(F.col(s).cast("double").alias(s) for s in STATISTICS)))).alias(c) for c in SUMMARISED)
    )
    rows = F.array(*(F.struct(F.lit(s).alias("statistic"), *(F.col(c)[s].alias(c) for c in SUMMARISED)) for s in STATISTICS))
    return per_night.select(_NIGHT, F.inline(rows))
