"""Building the labelled training dataset from raw payments.

Steps, as one Spark plan up to a single written table:

1. drop repeated payments and times outside their day;
2. repair negative amounts from the payer's profile, round to cents;
3. keep payments made at a terminal within reach of the payer's home;
4. apply the three fraud rules (the last rule that hits names the scenario);
5. number the rows chronologically, add event time and night flag.

The labelled table is written once; the training-layout CSV, the masked JSON
export and the per-rule counts are all read from it, so the labelling runs
only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import DATASET_ORIGIN
from cardwatch.operators import labels as L
from cardwatch.operators import payments as P
from cardwatch.functions.geometry import euclidean_distance
from cardwatch.operators.spatial import DEFAULT_RADIUS, with_positions
from cardwatch.plans.tables import table
from cardwatch.schemas import PAYMENT_COLUMNS
from cardwatch.session import fresh_folder
from cardwatch.sources.files import export_json_records, write_training_csv

LABELLED_COLUMNS = [
    "payment_id", "trx_id", "trx_datetime", "client_id", "terminal_id", "trx_amount", "trx_seconds", "trx_days",
    "is_fraud", "fraud_scenario", "on_night",
]


def cleaned_payments(
    payments: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Distinct payments with a valid time, repaired and rounded amounts, made within reach."""
    valid = P.distinct_payments(P.valid_time_filter(payments.select(*PAYMENT_COLUMNS)))
    # one lookup of the payer (profile and home) and the terminal serves both repair and reach
    homes = cardholders.select("client_id", "average_amount", "x_client_coordinate", "y_client_coordinate")
    located = with_positions(valid, homes, terminals, "inner")
    repaired = P.round_amounts(P.repair_with_average(located, "average_amount"))
    dist = euclidean_distance("x_client_coordinate", "y_client_coordinate", "x_terminal_coordinate", "y_terminal_coordinate")
    return repaired.where(dist < F.lit(float(radius))).select(*PAYMENT_COLUMNS)


def label_cleaned(cleaned: DataFrame, terminal_watch: DataFrame, client_watch: DataFrame) -> DataFrame:
    """Apply the three rules to cleaned payments; rows carry the rule flags ``r1..r3``."""
    flagged = L.rule_flags(cleaned, terminal_watch, client_watch)
    timed = P.with_event_time(L.apply_labels(flagged), DATASET_ORIGIN)
    return timed.withColumns({"is_fraud": F.col("is_fraud").cast("double")})


def labelled_transactions(
    payments: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    terminal_watch: DataFrame,
    client_watch: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Clean, filter and label payments in one plan; rows carry the rule flags ``r1..r3``."""
    return label_cleaned(cleaned_payments(payments, cardholders, terminals, radius), terminal_watch, client_watch)


def build_labelled_dataset(
    payments: DataFrame,
    cardholders: DataFrame,
    terminals: DataFrame,
    terminal_watch: DataFrame,
    client_watch: DataFrame,
    out_dir: str,
) -> dict[str, str]:
    """Label, number and export; returns the paths written below ``out_dir``.

    ``cleaned`` (the surviving payments before labelling), ``labelled``
    (Parquet, with ``payment_id``), ``training_csv`` (training layout with
    header), ``export_json`` (masked names, epoch milliseconds, no day number
    or scenario) and ``rule_counts`` (frauds newly added by each rule).

    The cleaned payments are written first: the rule-3 sampling and the
    chronological numbering each sort their own narrow projection of them, and
    reading a stored table keeps those passes from repeating the clean-up
    shuffle and joins (and cuts the lineage an executor loss would replay).
    """
    spark = payments.sparkSession
    paths = {k: f"{out_dir}/{k}" for k in ("cleaned", "labelled", "training_csv", "export_json", "rule_counts")}
    cleaned_payments(payments, cardholders, terminals).write.mode("overwrite").parquet(paths["cleaned"])
    flagged = label_cleaned(spark.read.parquet(paths["cleaned"]), terminal_watch, client_watch)
    numbered = P.assign_chronological_ids(flagged)
    numbered.select(*LABELLED_COLUMNS, "r1", "r2", "r3").write.mode("overwrite").parquet(paths["labelled"])

    stored = spark.read.parquet(paths["labelled"])
    write_training_csv(stored, paths["training_csv"])
    export_json_records(stored.drop("trx_days", "fraud_scenario"), paths["export_json"])
    counts = L.fraud_counts_by_rule(stored)
    counts.write.mode("overwrite").parquet(paths["rule_counts"])
    return paths


def run_build_labelled_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled training rows, read back from the written table."""
    out_dir = out_dir or fresh_folder(spark, "labelled")
    paths = build_labelled_dataset(
        table(spark, tables_dir, "payments"),
        table(spark, tables_dir, "cardholders"),
        table(spark, tables_dir, "terminals"),
        table(spark, tables_dir, "terminal_watch"),
        table(spark, tables_dir, "client_watch"),
        out_dir,
    )
    return spark.read.parquet(paths["labelled"]).select(*LABELLED_COLUMNS)
