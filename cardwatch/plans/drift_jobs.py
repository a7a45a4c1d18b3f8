"""Jobs that compare what was known with what came later: restated totals and drifting amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import SECONDS_PER_DAY, TEXT_RANGE_MS
from cardwatch.operators.distribution import largest_gap
from cardwatch.operators.scored import current_documents
from cardwatch.plans.message_jobs import DECODED_MESSAGES_SQL
from cardwatch.plans.tables import table
from cardwatch.sources.messages import decode_message
from cardwatch.sources.parallel import spread

_DAY_MS = 1000 * SECONDS_PER_DAY


def daily_totals_restated(messages: DataFrame) -> DataFrame:
    """Payments and their total per event date, as known at that date's end and as known now.

    ``messages`` are topic records with ``msg_offset, broker_ts, value``. Messages with the same
    transaction and event date are versions of one payment, of which the highest offset is the
    newest; one that reached the topic before the date ended is on time. Each payment is
    first reduced to its newest version and its newest one on time, so versions sent again
    change nothing.
    """
    decoded = decode_message(messages, keep=["msg_offset", "broker_ts"])
    usable = decoded.where("TRX_ID is not null and TRX_AMOUNT is not null").where(F.col("TRX_DATETIME").between(*TEXT_RANGE_MS))
    day = F.floor(F.col("TRX_DATETIME") / _DAY_MS).cast("int")
    on_time = F.unix_micros("broker_ts") < (F.col("day").cast("long") + 1) * (1000 * _DAY_MS)
    amount = F.struct("msg_offset", "TRX_AMOUNT")
    payments = usable.withColumn("day", day).groupBy("day", "TRX_ID").agg(
        F.max(amount)["TRX_AMOUNT"].alias("final"), F.max(F.when(on_time, amount))["TRX_AMOUNT"].alias("first")
    )
    return payments.groupBy(F.date_from_unix_date("day").alias("event_date")).agg(
        F.count("first").alias("first_payments"),
        F.coalesce(F.sum("first"), F.lit(0.0)).alias("first_amount"),
        F.count("final").alias("final_payments"),
        F.sum("final").alias("final_amount"),
        F.count_if(F.col("first").isNull()).alias("late_payments"),
        F.count_if(F.col("first") != F.col("final")).alias("changed_payments"),
    )


def run_daily_total_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and repeated deliveries changed each day's payment count and total."""
    return daily_totals_restated(spread(table(spark, tables_dir, "payment_messages")))


def run_amount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day how far the scored payments' amounts lie from those the model was trained on."""
    current = current_documents(table(spark, tables_dir, "scored_docs"), "trx_id", "doc_seq")
    days = current.select(F.floor(F.col("trx_seconds") / SECONDS_PER_DAY).cast("int").alias("trx_day"), "trx_amount")
    drift = largest_gap(days, "trx_day", "trx_amount", table(spark, tables_dir, "training_history"))
    return drift.select("trx_day", F.col("n").alias("documents"), F.col("gap").alias("drift"))


# Expected-result SQL (DuckDB).

RESTATED_TOTALS_SQL = f"""
WITH m AS (
  SELECT d.TRX_ID, d.TRX_AMOUNT, d.msg_offset, CAST(make_timestamp(d.TRX_DATETIME * 1000) AS DATE) AS event_date,
         p.broker_ts AT TIME ZONE 'UTC' AS sent
  FROM ({DECODED_MESSAGES_SQL}) d JOIN payment_messages p ON d.msg_offset = p.msg_offset
  WHERE d.TRX_ID IS NOT NULL AND d.TRX_AMOUNT IS NOT NULL AND d.TRX_DATETIME BETWEEN {TEXT_RANGE_MS[0]} AND {TEXT_RANGE_MS[1]}),
v AS (
  SELECT event_date, TRX_ID, arg_max(TRX_AMOUNT, msg_offset) AS final,
         arg_max(TRX_AMOUNT, msg_offset) FILTER (WHERE sent < event_date + INTERVAL 1 DAY) AS first FROM m GROUP BY ALL)
SELECT event_date, count(first) AS first_payments, coalesce(sum(first), 0) AS first_amount, count(*) AS final_payments,
       sum(final) AS final_amount, count(*) FILTER (WHERE first IS NULL) AS late_payments,
       count(*) FILTER (WHERE first <> final) AS changed_payments FROM v GROUP BY event_date
"""

AMOUNT_DRIFT_SQL = """
WITH cur AS (
  SELECT CAST(floor(trx_seconds / 86400) AS INT) AS trx_day, trx_amount FROM (
    SELECT * FROM scored_docs QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY doc_seq DESC) = 1)
  WHERE trx_amount IS NOT NULL),
pool AS (SELECT trx_amount AS x, count(*) AS n FROM training_history WHERE trx_amount IS NOT NULL GROUP BY x),
days AS (SELECT trx_day, count(*) AS documents FROM cur GROUP BY trx_day),
own AS (SELECT trx_day, trx_amount AS x, count(*) AS n FROM cur GROUP BY ALL),
points AS (SELECT d.trx_day, d.documents, x FROM days d, (SELECT x FROM pool UNION SELECT trx_amount FROM cur))
SELECT trx_day, any_value(documents) AS documents, max(abs(own_upto / documents - pool_upto / (SELECT sum(n) FROM pool))) AS drift
FROM (
  SELECT p.trx_day, p.documents, sum(coalesce(own.n, 0)) OVER w AS own_upto, sum(coalesce(pool.n, 0)) OVER w AS pool_upto
  FROM points p LEFT JOIN own ON own.trx_day = p.trx_day AND own.x = p.x LEFT JOIN pool ON pool.x = p.x
  WINDOW w AS (PARTITION BY p.trx_day ORDER BY p.x))
GROUP BY trx_day
"""
