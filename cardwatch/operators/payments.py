"""Cleaning, time features, ordering and profiles of raw payments.

Raw payments arrive with exact repeats (same ``payment_id``), times that spill
into a neighbouring day, negative and null amounts.  The operators here take a
payments DataFrame with the columns ``payment_id, client_id, terminal_id,
trx_amount, trx_seconds, trx_days``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.amounts import round_amount, unit_hash
from cardwatch.functions.time import DATASET_ORIGIN, SECONDS_PER_DAY, night_flag, offset_to_datetime
from cardwatch.operators.numbering import sequential_ids, sequential_ids_by_key


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``; repeated rows are exact copies, so any one is kept."""
    return payments.dropDuplicates(["payment_id"])


def second_of_day(seconds="trx_seconds", days="trx_days"):
    return F.col(seconds) - F.lit(SECONDS_PER_DAY) * F.col(days)


def valid_time_filter(payments: DataFrame) -> DataFrame:
    """Keep payments whose second of day lies strictly between 0 and 86400.

    Exact midnight (0 and 86400) is dropped, as are times that spill before or
    after the day the payment was drawn for.
    """
    s = second_of_day()
    return payments.where((s > 0) & (s < SECONDS_PER_DAY))


def repair_negative_amount(payments: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Replace each negative amount with a repeatable draw in ``[0, 2 * average_amount)``.

    The draw is a hash of ``payment_id``, so every copy of a payment and every
    re-run gets the same value.  A negative amount whose payer has no profile
    becomes null.  Adds ``trx_amount_in`` (the input) and ``repaired``.
    """
    profiles = cardholders.select("client_id", F.col("average_amount").alias("__avg"))
    joined = payments.join(profiles, "client_id", "left")
    return repair_with_average(joined, "__avg").drop("__avg")


def repair_with_average(payments: DataFrame, average: str) -> DataFrame:
    """The repair of :func:`repair_negative_amount` on rows already carrying the payer's average."""
    negative = F.coalesce(F.col("trx_amount") < 0, F.lit(False))
    repaired_value = unit_hash(F.col("payment_id"), F.lit("repair")) * F.lit(2.0) * F.col(average)
    return payments.withColumns(
        {
            "trx_amount_in": F.col("trx_amount"),
            "repaired": negative,
            "trx_amount": F.when(negative, repaired_value).otherwise(F.col("trx_amount")),
        }
    )


def round_amounts(payments: DataFrame, column: str = "trx_amount") -> DataFrame:
    """Round the amount column to two decimals (halves to even)."""
    return payments.withColumn(column, round_amount(column))


def with_event_time(payments: DataFrame, origin: datetime = DATASET_ORIGIN) -> DataFrame:
    """Add ``trx_datetime = origin + trx_seconds`` and the ``on_night`` flag."""
    ts = offset_to_datetime("trx_seconds", origin)
    return payments.withColumns({"trx_datetime": ts, "on_night": night_flag(ts)})


def chronological_sort(payments: DataFrame) -> DataFrame:
    """Add ``sort_pos``: 0-based position in ascending ``trx_seconds`` order.

    Ties are broken by ``payment_id`` so the positions are repeatable.
    """
    return sequential_ids(payments, [F.col("trx_seconds").asc(), F.col("payment_id").asc()], "sort_pos")


# Chronological order used for transaction ids: event time, then payer,
# terminal and amount (nulls first), then the source key as the last tie-break.
def chronological_order() -> list:
    return [
        F.col("trx_seconds").asc(),
        F.col("client_id").asc_nulls_first(),
        F.col("terminal_id").asc_nulls_first(),
        F.col("trx_amount").asc_nulls_first(),
        F.col("payment_id").asc(),
    ]


def assign_transaction_ids(payments: DataFrame, order: list | None = None) -> DataFrame:
    """Add ``trx_id``: gap-free, 0-based ids in chronological order."""
    return sequential_ids(payments, order or chronological_order(), "trx_id")


def assign_chronological_ids(payments: DataFrame) -> DataFrame:
    """Add ``trx_id`` in ``(trx_seconds, payment_id)`` order, sorting only those two columns."""
    return sequential_ids_by_key(payments, "payment_id", ["trx_seconds"], "trx_id")


def max_day(payments: DataFrame) -> DataFrame:
    """One row: the largest ``trx_days``, which bounds the daily watchlist draws."""
    return payments.agg(F.max("trx_days").cast("int").alias("max_day"))


def client_profile(payments: DataFrame) -> DataFrame:
    """Measured spending profile per card holder.

    ``average_amount`` and ``amount_std_dev`` (sample) over non-null amounts;
    ``avg_transactions_per_day`` counts every payment, null amounts included,
    over ``max_day + 1`` days of the whole table.
    """
    last_day = payments.select(F.max("trx_days")).scalar()
    return payments.groupBy("client_id").agg(
        F.avg("trx_amount").alias("average_amount"),
        F.stddev_samp("trx_amount").alias("amount_std_dev"),
        (F.count(F.lit(1)) / (last_day + F.lit(1))).cast("double").alias("avg_transactions_per_day"),
    )


SUMMARY_STATISTICS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]


def batch_summary(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column.

    One aggregation pass with partial aggregation; quartiles come from
    ``percentile_approx`` with relative rank error ``1 / accuracy``.  Returns one
    row per statistic and one double column per measured column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, stat in enumerate(SUMMARY_STATISTICS):
        vals = []
        for c in columns:
            if stat in ("25%", "50%", "75%"):
                v = F.col(f"{c}__q")[["25%", "50%", "75%"].index(stat)]
            else:
                v = F.col(f"{c}__{stat}")
            vals.append(v.alias(c))
        rows.append(F.struct(F.lit(i).alias("__i"), F.lit(stat).alias("statistic"), *vals))
    return wide.select(F.inline(F.array(*rows))).drop("__i")
