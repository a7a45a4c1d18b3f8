"""Jobs for investigators: linked frauds, reviews of reported compromises and the daily work list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators.groups import connected_groups
from cardwatch.operators.labels import CLIENT_WINDOW_DAYS, TERMINAL_WINDOW_DAYS
from cardwatch.operators.scored import current_documents
from cardwatch.plans.behaviour_jobs import score_later_payments
from cardwatch.plans.tables import table
from cardwatch.session import fresh_folder

CARDS_PER_DAY = 10


def _name_runs(frauds: DataFrame, place: str, days: int, name: str) -> DataFrame:
    """Add ``name``: the smallest trx_id in the run of frauds at the same ``place``.

    A run goes on while the next fraud comes less than ``days`` later. Runs are cut on the
    distinct days of a place, so a busy terminal costs its number of days, not of frauds.
    """
    daily = frauds.where(F.col(place).isNotNull() & F.col("trx_days").isNotNull()).groupBy(place, "trx_days").agg(F.min("trx_id").alias("first_id"))
    by_day = Window.partitionBy(place).orderBy("trx_days")
    starts = F.coalesce((F.col("trx_days") - F.lag("trx_days").over(by_day) >= days).cast("int"), F.lit(0))
    runs = daily.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_day))
    named = runs.withColumn(name, F.min("first_id").over(Window.partitionBy(place, "run"))).select(place, "trx_days", name)
    return frauds.join(named, [place, "trx_days"], "left").withColumn(name, F.coalesce(name, "trx_id"))


def fraud_cases(history: DataFrame) -> DataFrame:
    """The frauds of ``history``, each with its ``case_id``: the smallest trx_id it is linked to.

    Frauds are linked if they share a card within 14 days or a terminal within 28 days. Linked
    runs at one card or terminal bear the name of their first payment, and a fraud connects the
    run of its card with that of its terminal. A fraud without a card, terminal or day has no
    link of that kind.
    """
    frauds = history.where("is_fraud = 1").select("trx_id", "client_id", "terminal_id", "trx_days", "trx_amount")
    frauds = _name_runs(frauds, "client_id", CLIENT_WINDOW_DAYS, "card_run")
    frauds = _name_runs(frauds, "terminal_id", TERMINAL_WINDOW_DAYS, "terminal_run")
    groups = connected_groups(frauds, "card_run", "terminal_run").toDF("card_run", "case_id")
    return frauds.join(groups, "card_run", "left").drop("card_run", "terminal_run")


def run_linked_fraud_cases(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Cases of frauds linked by cards and terminals; ``work``/members keeps the case of every fraud."""
    members = f"{work or fresh_folder(spark, 'fraud-cases')}/members"
    fraud_cases(table(spark, tables_dir, "training_history")).write.mode("overwrite").parquet(members)
    return spark.read.parquet(members).groupBy("case_id").agg(
        F.count("*").alias("frauds"),
        F.count_distinct("client_id").alias("cards"),
        F.count_distinct("terminal_id").alias("terminals"),
        F.min("trx_days").alias("first_day"),
        F.max("trx_days").alias("last_day"),
        F.coalesce(F.sum("trx_amount"), F.lit(0.0)).alias("amount"),
    )


def review_reports(documents: DataFrame, reports: DataFrame, entity: str, id_column: str, days: int) -> DataFrame:
    """What the model flagged of the payments that each report of a compromise covers.

    ``documents`` are current ones, ``reports`` has ``watch_day`` and ``id_column``. Payments are
    summed per place and day first, so overlapping reports share these sums.
    """
    flagged = F.coalesce(F.col("prediction") == 1, F.lit(False))
    daily = documents.groupBy(F.col(id_column).alias("entity_id"), F.floor(F.col("trx_seconds") / 86400).cast("int").alias("day")).agg(
        F.count("*").alias("documents"),
        F.count_if(flagged).alias("flagged"),
        F.sum(F.when(~flagged, F.col("trx_amount"))).alias("missed_amount"),
    )
    covered = reports.select(F.col(id_column).alias("entity_id"), "watch_day").distinct().withColumn(
        "day", F.explode_outer(F.expr(f"sequence(watch_day, watch_day + {days - 1})"))
    )
    total = lambda name, none: F.coalesce(F.sum(name), F.lit(none)).alias(name)
    first_flagged = F.min(F.when(F.col("flagged") > 0, F.col("day"))) - F.col("watch_day")
    return covered.join(daily, ["entity_id", "day"], "left").groupBy("entity_id", "watch_day").agg(
        total("documents", 0), total("flagged", 0), total("missed_amount", 0.0), first_flagged.alias("days_to_flag")
    ).select(F.lit(entity).alias("entity"), "entity_id", "watch_day", "documents", "flagged", "missed_amount", "days_to_flag")


def run_compromise_case_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported terminal or card: payments covered, those flagged, how soon, and the amount missed."""
    documents = current_documents(table(spark, tables_dir, "scored_docs"))
    terminals = review_reports(documents, table(spark, tables_dir, "terminal_watch"), "terminal", "terminal_id", TERMINAL_WINDOW_DAYS)
    cards = review_reports(documents, table(spark, tables_dir, "client_watch"), "client", "client_id", CLIENT_WINDOW_DAYS)
    return terminals.union(cards)


def work_list(risks: DataFrame, k: int = CARDS_PER_DAY) -> DataFrame:
    """The ``k`` riskiest cards of each day that were not caught on an earlier list.

    ``risks`` has one row per ``trx_days`` and ``client_id`` with ``risk`` and ``confirmed``. Earlier lists
    can have caught at most ``k`` cards a day, so the first ``k * n`` cards of the n-th day are
    enough to fill its list. Only these are worked through in order, on the driver: at most
    ``k * n * (n + 1) / 2`` rows for n days, whatever the number of cards.
    """
    spark = risks.sparkSession
    days = [row[0] for row in risks.select("trx_days").distinct().orderBy("trx_days").collect()]
    place = F.row_number().over(Window.partitionBy("trx_days").orderBy(F.desc("risk"), "client_id"))
    first = risks.withColumn("place", place).where(F.col("place") <= k * len(days))
    numbers = spark.createDataFrame([(day, n) for n, day in enumerate(days, 1)], "trx_days int, n int")
    first = first.join(F.broadcast(numbers), "trx_days").where(F.col("place") <= k * F.col("n"))
    caught, listed, today = set(), [], {}
    for row in first.orderBy("trx_days", "place").select("trx_days", "client_id", "risk", "confirmed").collect():
        if row.client_id in caught or today.get(row.trx_days, 0) == k:
            continue
        today[row.trx_days] = today.get(row.trx_days, 0) + 1
        listed.append(tuple(row))
        if row.confirmed:
            caught.add(row.client_id)
    return spark.createDataFrame(listed, "trx_days int, client_id long, risk double, confirmed boolean")


def run_investigation_queue(spark: SparkSession, tables_dir: str, k: int = CARDS_PER_DAY, work: str | None = None) -> DataFrame:
    """For each later day the ``k`` riskiest cards a team can check, without cards already caught."""
    scored = score_later_payments(spark, table(spark, tables_dir, "training_history"), work or fresh_folder(spark, "queue"))
    risks = scored.where(F.col("client_id").isNotNull()).groupBy("trx_days", "client_id").agg(
        F.max("probability").alias("risk"), F.max(F.col("is_fraud") == 1).alias("confirmed")
    )
    return work_list(risks, k)


# Expected-result SQL (DuckDB).

LINKED_FRAUD_CASES_SQL = """
WITH RECURSIVE frauds AS (SELECT * FROM training_history WHERE is_fraud = 1),
links AS (
  SELECT a.trx_id AS a, b.trx_id AS b FROM frauds a JOIN frauds b ON a.client_id = b.client_id AND abs(a.trx_days - b.trx_days) < 14
  UNION SELECT a.trx_id, b.trx_id FROM frauds a JOIN frauds b ON a.terminal_id = b.terminal_id AND abs(a.trx_days - b.trx_days) < 28),
reached AS (
  SELECT trx_id AS a, trx_id AS b FROM frauds UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
cases AS (SELECT a AS trx_id, min(b) AS case_id FROM reached GROUP BY a)
SELECT case_id, count(*) AS frauds, count(DISTINCT client_id) AS cards, count(DISTINCT terminal_id) AS terminals,
       min(trx_days) AS first_day, max(trx_days) AS last_day, coalesce(sum(trx_amount), 0) AS amount
FROM frauds JOIN cases USING (trx_id) GROUP BY case_id
"""

COMPROMISE_CASE_REVIEW_SQL = """
WITH docs AS (
  SELECT *, CAST(floor(trx_seconds / 86400) AS INT) AS day FROM scored_docs
  QUALIFY row_number() OVER (PARTITION BY trx_id ORDER BY doc_seq DESC) = 1),
covered AS (
  SELECT 'terminal' AS entity, r.terminal_id AS entity_id, r.watch_day, d.trx_id, d.day, d.trx_amount, d.prediction
  FROM (SELECT DISTINCT watch_day, terminal_id FROM terminal_watch) r
  LEFT JOIN docs d ON d.terminal_id = r.terminal_id AND d.day >= r.watch_day AND d.day < r.watch_day + 28
  UNION ALL
  SELECT 'client', r.client_id, r.watch_day, d.trx_id, d.day, d.trx_amount, d.prediction
  FROM (SELECT DISTINCT watch_day, client_id FROM client_watch) r
  LEFT JOIN docs d ON d.client_id = r.client_id AND d.day >= r.watch_day AND d.day < r.watch_day + 14)
SELECT entity, entity_id, watch_day, count(trx_id) AS documents, count(*) FILTER (WHERE prediction = 1) AS flagged,
       coalesce(sum(trx_amount) FILTER (WHERE prediction IS DISTINCT FROM 1), 0) AS missed_amount,
       min(day) FILTER (WHERE prediction = 1) - watch_day AS days_to_flag
FROM covered GROUP BY entity, entity_id, watch_day
"""
