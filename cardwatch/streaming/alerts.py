"""Alerts on payments with terminals and cards that were reported compromised.

Payments and reports arrive as one stream in any order. Every micro-batch stores its rows
and then matches them with all rows stored so far, so whichever side comes last finds the
other. Stored payments are partitioned by four weeks of event time; reports therefore
read only the weeks that they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.labels import CLIENT_WINDOW_DAYS, TERMINAL_WINDOW_DAYS
from cardwatch.session import path_exists
from cardwatch.sources.keyed import stream_writer
from cardwatch.sources.messages import decode_message
from cardwatch.streaming.runner import run

PERIOD_DAYS = 28

ALERT_KEY = ["TRX_ID", "entity", "entity_id"]
_ALERTS = "TRX_ID long, entity string, entity_id long, alerted_at timestamp"
_SIGHTINGS = "TRX_ID long, entity string, entity_id long, day int, known_at timestamp, period int"
_REPORTS = "entity string, entity_id long, watch_day int, days int, known_at timestamp"


def sightings(messages: DataFrame) -> DataFrame:
    """Each payment once with its terminal and once with its card, with its event day."""
    decoded = decode_message(messages, keep=["broker_ts"]).where("TRX_ID is not null and TRX_SECONDS is not null")
    met = [F.struct(F.lit(kind).alias("entity"), F.col(column).alias("entity_id")) for kind, column in (("terminal", "TERMINAL_ID"), ("client", "CLIENT_ID"))]
    found = decoded.select(
        "TRX_ID", F.inline(F.array(*met)), F.floor(F.col("TRX_SECONDS") / 86400).cast("int").alias("day"), F.col("broker_ts").alias("known_at")
    )
    return found.where("entity_id is not null")


def reports(watch: DataFrame, entity: str, column: str, days: int) -> DataFrame:
    """Watchlist entries of one kind, each covering ``days`` days from its ``watch_day``."""
    return watch.select(
        F.lit(entity).alias("entity"), F.col(column).alias("entity_id"), "watch_day", F.lit(days).alias("days"), F.col("listed_at").alias("known_at")
    ).where("entity_id is not null and watch_day is not null")


def match(payments: DataFrame, listed: DataFrame) -> DataFrame:
    """Payments on a day that a report of their terminal or card covers, with the time both were known.

    Reports are spread over the days they cover, so the join is on id and day, and a busy
    terminal doesn't land in one task.
    """
    covered = listed.withColumn("day", F.explode(F.expr("sequence(watch_day, watch_day + days - 1)")))
    covered = covered.groupBy("entity", "entity_id", "day").agg(F.min("known_at").alias("reported_at"))
    found = payments.join(covered, ["entity", "entity_id", "day"]).select(*ALERT_KEY, F.greatest("known_at", "reported_at").alias("alerted_at"))
    return first_alerts(found)


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest alert of each payment and report target."""
    return alerts.groupBy(*ALERT_KEY).agg(F.min("alerted_at").alias("alerted_at"))


def raise_alerts(messages: DataFrame, terminal_watch: DataFrame, client_watch: DataFrame, work: str) -> DataFrame:
    """Match every payment and report not processed yet, then return all alerts so far.

    All three inputs are streams. Their rows, the alerts and the checkpoint are stored in
    ``work``; a repeated micro-batch replaces its own rows. A payment has one alert for each
    reported terminal or card, at the time when the later of the two became known.
    """
    spark = messages.sparkSession
    listed = reports(terminal_watch, "terminal", "terminal_id", TERMINAL_WINDOW_DAYS).unionByName(
        reports(client_watch, "client", "client_id", CLIENT_WINDOW_DAYS)
    )
    arriving = sightings(messages).unionByName(listed, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            part = f"writer={stream_writer(batch)}/batch_id={batch_id}"
            new_reports = batch.where("watch_day is not null").select("entity", "entity_id", "watch_day", "days", "known_at").distinct()
            new_payments = batch.where("watch_day is null").select(*ALERT_KEY, "day", "known_at")
            new_reports.write.mode("overwrite").parquet(f"{work}/reports/{part}")
            periods = new_payments.withColumn("period", F.floor(F.col("day") / PERIOD_DAYS).cast("int"))
            periods.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{work}/payments/{part}")

            found = match(new_payments, spark.read.schema(_REPORTS).parquet(f"{work}/reports"))
            first, last = new_reports.agg(F.min("watch_day"), F.max(F.col("watch_day") + F.col("days") - 1)).first()
            if first is not None:
                stored = spark.read.schema(_SIGHTINGS).parquet(f"{work}/payments")
                stored = stored.where(F.col("period").between(first // PERIOD_DAYS, last // PERIOD_DAYS))
                found = first_alerts(found.unionByName(match(stored, new_reports)))
            found.write.mode("overwrite").parquet(f"{work}/alerts/{part}")
        finally:
            batch.unpersist()

    run(arriving.writeStream.foreachBatch(write), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/alerts"):
        return spark.createDataFrame([], _ALERTS)
    return first_alerts(spark.read.schema(_ALERTS).parquet(f"{work}/alerts"))
