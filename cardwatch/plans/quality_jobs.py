"""Jobs that watch the pipeline itself: model quality, fraud trend and feed health."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import model as M
from cardwatch.plans.ingest import DELIVERY_RECORDS_SQL
from cardwatch.plans.message_jobs import QUARANTINED_MESSAGES_SQL
from cardwatch.plans.model_jobs import TRAINING_INPUT
from cardwatch.plans.tables import table
from cardwatch.sources.landed import landed_records
from cardwatch.sources.messages import quarantine_bad_messages
from cardwatch.sources.parallel import spread

HOLDOUT_SHARE = 0.2  # the last fifth of the days is held out


def holdout_split(training: DataFrame, share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame, object]:
    """Split by day: days before the cut train, the rest test.  Returns the cut as a Column."""
    last_day = training.select(F.max("trx_days")).scalar()
    cut = F.floor((last_day + F.lit(1)) * F.lit(1.0 - share)).cast("int")
    return training.where(F.col("trx_days") < cut), training.where(F.col("trx_days") >= cut), cut


def run_holdout_evaluation(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """Fit on the earlier days of the labelled history and measure the later days.

    One row: the first held-out day, row counts, area under the ROC curve (from
    the fraud probability) and accuracy, precision and recall of the 0.5
    threshold.  Training and test rows with a null feature or label are left out.
    """
    history = table(spark, tables_dir, "training_history").select(*TRAINING_INPUT, "trx_days")
    train, test, cut = holdout_split(history)
    model, fitted, _ = M.fit_logistic(train, features)
    names = M.model_features(model) + ["is_fraud"]
    usable, _ = M.split_complete(test, names)
    scored = M.score(model, usable).withColumn("is_fraud", F.col("is_fraud").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="is_fraud", metricName="areaUnderROC", numBins=0).evaluate(scored)
    hit = (F.col("prediction") == 1.0) & (F.col("is_fraud") == 1.0)
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("is_fraud")).alias("n_right"),
        F.count_if(hit).alias("tp"),
        F.count_if(F.col("prediction") == 1.0).alias("n_flagged"),
        F.count_if(F.col("is_fraud") == 1.0).alias("n_fraud"),
    )
    return counts.select(
        cut.alias("first_test_day"),
        F.lit(fitted.count()).cast("long").alias("n_train"),
        F.col("n_test").cast("long"),
        F.lit(float(auc)).alias("auc"),
        # undefined ratios (nothing flagged, no fraud held out) are null
        F.try_divide(F.col("n_right"), F.col("n_test")).alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("n_flagged")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("n_fraud")).alias("recall"),
    )


def run_daily_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the labelled history: payments, frauds, fraud share and frauds per scenario."""
    history = table(spark, tables_dir, "training_history")
    fraud = F.col("is_fraud") == 1.0
    return history.groupBy("trx_days").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(fraud).alias("n_fraud"),
        F.try_divide(F.count_if(fraud), F.count(F.col("is_fraud"))).alias("fraud_share"),
        F.count_if(F.col("fraud_scenario") == 1).alias("n_scenario_1"),
        F.count_if(F.col("fraud_scenario") == 2).alias("n_scenario_2"),
        F.count_if(F.col("fraud_scenario") == 3).alias("n_scenario_3"),
    )


def run_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined topic messages per UTC broker date and reason, with the share of that date's messages."""
    messages = spread(table(spark, tables_dir, "payment_messages"))
    _good, bad = quarantine_bad_messages(messages, keep=["msg_offset", "broker_ts"])
    per_day = messages.groupBy(F.to_date("broker_ts").alias("broker_date")).agg(F.count(F.lit(1)).alias("n_messages"))
    counts = bad.groupBy(F.to_date("broker_ts").alias("broker_date"), "reason").agg(F.count(F.lit(1)).alias("n_quarantined"))
    return counts.join(per_day, "broker_date").select(
        "broker_date", "reason", "n_quarantined", F.try_divide(F.col("n_quarantined"), F.col("n_messages")).alias("share")
    )


def run_quarantine_summary_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and quarantined records per landed file, with the quarantined share."""
    records = landed_records(spread(table(spark, tables_dir, "landed_lines")))
    bad = F.col("TRX_ID").isNull() | F.col("TRX_AMOUNT").isNull()
    return records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(bad).alias("n_quarantined"),
        F.try_divide(F.count_if(bad), F.count(F.lit(1))).alias("share"),
    )


# Expected-result SQL (DuckDB).

QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({QUARANTINED_MESSAGES_SQL}),
m AS (SELECT msg_offset, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS broker_date FROM payment_messages),
per AS (SELECT broker_date, count(*) AS n FROM m GROUP BY broker_date)
SELECT m.broker_date, q.reason, count(*) AS n_quarantined, count(*) / any_value(per.n) AS share
FROM q JOIN m ON q.msg_offset = m.msg_offset JOIN per ON per.broker_date = m.broker_date
GROUP BY m.broker_date, q.reason
"""
DAILY_FRAUD_RATE_SQL = """
SELECT trx_days, count(*) AS n_payments, count(*) FILTER (WHERE is_fraud = 1.0) AS n_fraud,
       count(*) FILTER (WHERE is_fraud = 1.0) / count(is_fraud) AS fraud_share,
       count(*) FILTER (WHERE fraud_scenario = 1) AS n_scenario_1,
       count(*) FILTER (WHERE fraud_scenario = 2) AS n_scenario_2,
       count(*) FILTER (WHERE fraud_scenario = 3) AS n_scenario_3
FROM training_history GROUP BY trx_days
"""

LANDED_QUARANTINE_SUMMARY_SQL = f"""
SELECT source, count(*) AS n_records,
       count(*) FILTER (WHERE TRX_ID IS NULL OR TRX_AMOUNT IS NULL) AS n_quarantined,
       count(*) FILTER (WHERE TRX_ID IS NULL OR TRX_AMOUNT IS NULL) / count(*) AS share
FROM ({DELIVERY_RECORDS_SQL}) GROUP BY source
"""
