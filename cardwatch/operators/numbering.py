"""Gap-free numbering and running counts that never funnel data into one task.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) moves every
row to a single task.  Here a global sort range-partitions the rows, each
partition is numbered locally, and a tiny table of per-partition counts turns
local numbers into global ones.  The sorted rows are checkpointed to the
cluster's checkpoint folder first, so the count and the numbering see the very
same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root

_PID = "__part"
_POS = "__pos"


def sequential_ids(df: DataFrame, order_cols: list, id_col: str) -> DataFrame:
    """Add ``id_col``: the 0-based rank of each row in ``order_cols`` order.

    Ids run from 0 to n - 1 with no gap or repeat.  ``order_cols`` should be a
    total order (end with a unique key) for the ids to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: a running total over this tiny table is cheap, and its
    # size is bounded by the partition count, so it is safe to broadcast
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), _PID)
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return numbered.withColumn(id_col, (F.col("__offset") + local).cast("long")).drop(_PID, _POS, "__offset")


def sequential_ids_by_key(df: DataFrame, key: str, order: list[str], id_col: str) -> DataFrame:
    """Like :func:`sequential_ids` for wide rows with a unique ``key``.

    Only ``key`` and the ``order`` columns are sorted and checkpointed; the ids
    are joined back on ``key``.  When ``df`` is already partitioned by ``key``
    only the narrow id table moves.  Order is ascending by ``order`` then
    ``key``.
    """
    narrow = df.select(key, *[c for c in order if c != key])
    ids = sequential_ids(narrow, [F.col(c).asc() for c in order if c != key] + [F.col(key).asc()], id_col)
    return df.join(ids.select(key, id_col), key)


def rank_within_groups(
    df: DataFrame, group_cols: list[str], order_cols: list, rank_col: str, size_col: str | None = None
) -> DataFrame:
    """Add ``rank_col``: the 0-based rank of each row inside its group.

    Works like ``row_number() - 1`` over ``partitionBy(group_cols)``, but a hot
    group is spread over many tasks by the global range sort instead of being
    sorted by one task.  With ``size_col`` the group's row count is added too.
    """
    numbered = sequential_ids(df, [*group_cols, *order_cols], "__gid")
    starts = numbered.groupBy(*group_cols).agg(F.min("__gid").alias("__gstart"), F.count(F.lit(1)).alias("__gsize"))
    starts = starts.select(*[F.col(g).alias(f"__r_{g}") for g in group_cols], "__gstart", "__gsize")
    cond = None
    for g in group_cols:
        c = numbered[g].eqNullSafe(starts[f"__r_{g}"])
        cond = c if cond is None else cond & c
    # one row per group; adaptive execution broadcasts it when its measured size is small
    joined = numbered.join(starts, cond)
    out = joined.withColumn(rank_col, F.col("__gid") - F.col("__gstart"))
    if size_col:
        out = out.withColumn(size_col, F.col("__gsize"))
    return out.drop("__gid", "__gstart", "__gsize", *[f"__r_{g}" for g in group_cols])


def running_sum_within(
    df: DataFrame,
    part_col: str,
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 1 << 16,
    first_value_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the running sum of ``value_col`` per ``part_col`` in ``order_col`` order.

    The running sum includes the current row.  ``order_col`` must be an integer
    position (such as a line number).  Rows are cut into blocks of
    ``block_size`` positions; each block sums locally, a small table of block
    totals supplies what earlier blocks contributed, so one huge partition
    (a single very long file) is spread over many tasks.  With
    ``first_value_col`` the value at the partition's first position is added
    too, from the same small table.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    with_block = df.withColumn("__blk", block)
    totals = with_block.groupBy(part_col, "__blk").agg(
        F.sum(value_col).alias("__blk_total"), F.min_by(F.col(value_col), F.col(order_col)).alias("__blk_first")
    )
    blocks = Window.partitionBy(part_col).orderBy("__blk")
    before = totals.select(
        part_col,
        "__blk",
        F.coalesce(F.sum("__blk_total").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.first("__blk_first").over(blocks.rowsBetween(Window.unboundedPreceding, 0)).alias("__first"),
    )
    joined = with_block.join(before, [part_col, "__blk"])
    local = F.sum(value_col).over(
        Window.partitionBy(part_col, "__blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    out = joined.withColumn(out_col, F.col("__before") + local)
    if first_value_col:
        out = out.withColumnRenamed("__first", first_value_col)
    return out.drop("__blk", "__before", "__first")
