"""Reports over the keyed index of scored payments.

The index is a change log: a transaction may be written several times and only
its newest write (highest sequence number) is current.  Every report first
reduces the log to current documents - one shuffle by key, with the per-key
top-1 also applied before the shuffle - and applies filters only afterwards,
so an outdated version can never pass a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANEL_FIELDS = ["client_id", "terminal_id", "trx_amount", "on_night", "prediction"]
PANEL_ROW_CAPS = {"1": 500, "2": 100, "3": 100, "4": 100}


def current_documents(log: DataFrame, key: str = "trx_id", order: str | list[str] = "doc_seq") -> DataFrame:
    """The newest write of every key: all columns of its row with the highest ``order``.

    Planned as one shuffle by key with a per-key top-1 applied before the
    shuffle as well, and columns the caller never reads are pruned at the scan.
    """
    order = [order] if isinstance(order, str) else order
    newest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return log.withColumn("__rank", F.row_number().over(newest_first)).where(F.col("__rank") == 1).drop("__rank")


def dashboard_filter(current: DataFrame, predicate: Column | None = None, fields: list[str] | None = None) -> DataFrame:
    """Apply the dashboard's shared filter (empty by default) and fetch the panel fields."""
    fields = fields or PANEL_FIELDS
    rows = current if predicate is None else current.where(predicate)
    return rows.select("trx_id", *fields)


def panel_row_limit(current: DataFrame, n: int) -> DataFrame:
    """At most ``n`` current documents, the same ones on every run (lowest ids).

    Off by default in the dashboard; a bounded top-n, planned as a per-partition
    top-n followed by a merge of ``n`` rows per partition.
    """
    return current.orderBy("trx_id").limit(n)


def avg_prediction_by_client(current: DataFrame) -> DataFrame:
    """Panel 1: the share of each card holder's documents the model flags."""
    return current.groupBy("client_id").agg(F.avg("prediction").alias("avg_prediction"))


def max_amount_by_client(current: DataFrame) -> DataFrame:
    """Panel 2: the largest amount per card holder."""
    return current.groupBy("client_id").agg(F.max("trx_amount").alias("max_amount"))


def avg_amount_by_terminal(current: DataFrame) -> DataFrame:
    """Panel 3: the mean amount per terminal (documents without a terminal form one group)."""
    return current.groupBy("terminal_id").agg(F.avg("trx_amount").alias("avg_amount"))


def night_count_by_client(current: DataFrame) -> DataFrame:
    """Panel 4: the number of night payments per card holder (0 when none)."""
    return current.groupBy("client_id").agg(F.count_if(F.col("on_night") == 1).cast("long").alias("night_count"))


def fraud_dashboard(current: DataFrame, predicate: Column | None = None) -> DataFrame:
    """All four panels in one aggregation: ``(panel, group_id, value)``.

    ``predicate`` is the filter the panels share; it sees current documents only.

    Grouping sets by card holder and by terminal share a single scan and a
    single shuffle of the current documents.
    """
    rows = current if predicate is None else current.where(predicate)
    agg = rows.groupingSets([["client_id"], ["terminal_id"]], "client_id", "terminal_id").agg(
        F.avg("prediction").alias("p1"),
        F.max("trx_amount").alias("p2"),
        F.avg("trx_amount").alias("p3"),
        F.count_if(F.col("on_night") == 1).cast("double").alias("p4"),
        F.grouping_id().alias("__gid"),
    )
    by_client = F.col("__gid") == 1  # terminal_id aggregated away

    def row(panel: str, group: str, value: str) -> Column:
        return F.struct(F.lit(panel).alias("panel"), F.col(group).cast("long").alias("group_id"), F.col(value).cast("double").alias("value"))

    panels = F.when(
        by_client, F.array(row("1", "client_id", "p1"), row("2", "client_id", "p2"), row("4", "client_id", "p4"))
    ).otherwise(F.array(row("3", "terminal_id", "p3")))
    return agg.select(F.inline(panels))


def console_preview(df: DataFrame, n: int = 20, order: str | None = None) -> DataFrame:
    """Print the first ``n`` rows to standard output and return them unchanged.

    Only the ``n`` rows travel to the driver for printing; nothing is written.
    """
    rows = df.orderBy(order).limit(n) if order else df.limit(n)
    rows.show(n, truncate=False)
    return rows
