"""Running totals, quartiles, gaps and ranking measures from counts of distinct values.

Rows are first reduced to counts of distinct values. A running total over them is taken in
pieces of the value range, so neither a large group nor the whole table is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 64


def running_totals(counts: DataFrame, value: str, sums: list[str], within: list[str] | None = None, pieces: int = PIECES) -> DataFrame:
    """Add ``<name>_upto`` for each of ``sums``: its total over all rows up to the row's ``value``.

    ``counts`` has each non-null ``value`` at most once in a group of equal ``within`` columns.
    """
    within = within or []
    shares = [i / pieces for i in range(1, pieces)]
    bounds = counts.select(F.percentile_approx(value, shares)).first()[0] or []
    # the piece of a value is the number of bounds below it
    piece = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda x: x < F.col(value))) if bounds else F.lit(0)
    placed = counts.withColumn("__piece", piece)
    totals = placed.groupBy(*within, "__piece").agg(*(F.sum(name).alias(name) for name in sums))
    # at most one row for each piece of a group
    earlier = Window.partitionBy(*within).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*within, "__piece", *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"__{name}") for name in sums))
    own = Window.partitionBy(*within, "__piece").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumns({f"{name}_upto": F.sum(name).over(own) for name in sums})
    joined = local.join(before, [*within, "__piece"])
    upto = [(F.col(f"__{name}") + F.col(f"{name}_upto")).alias(f"{name}_upto") for name in sums]
    return joined.select(*counts.columns, *upto)


def largest_gap(rows: DataFrame, group: str, value: str, reference: DataFrame) -> DataFrame:
    """Per ``group`` the largest difference between its distribution of ``value`` and the reference's.

    ``reference`` has the column ``value``, too; nulls are left out on both sides. Returns
    ``group, n, gap``, the gap being the Kolmogorov-Smirnov statistic (null without
    reference values).

    Between two neighbouring values of a group its own share is constant, so the largest
    gap lies at one of them or just before it. Groups and reference meet on equal
    values only.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    known = reference.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("known"))
    asked = counts.select(value).distinct().withColumn("known", F.lit(0).cast("long"))
    shared = known.unionByName(asked).groupBy(value).agg(F.sum("known").alias("known"))
    shared = running_totals(shared, value, ["known"]).select(value, "known", "known_upto")
    known_size = known.agg(F.sum("known")).scalar()
    own = running_totals(counts, value, ["n"], [group])
    sizes = counts.groupBy(group).agg(F.sum("n").alias("size"))
    met = own.join(shared, value).join(sizes, group).withColumn("known_size", known_size)
    at = F.abs(F.col("n_upto") / F.col("size") - F.col("known_upto") / F.col("known_size"))
    before = F.abs((F.col("n_upto") - F.col("n")) / F.col("size") - (F.col("known_upto") - F.col("known")) / F.col("known_size"))
    return met.groupBy(group).agg(F.max("size").alias("n"), F.max(F.greatest(at, before)).alias("gap"))


def ranking_area(rows: DataFrame, score: str, group: str, negative: str) -> DataFrame:
    """Per ``group`` the probability that one of its rows scores higher than a ``negative`` one.

    ``negative`` names a boolean column; its rows belong to no group. Equal scores count half.
    Returns ``group, n, area``; the area is null without negative rows.
    """
    counts = rows.groupBy(score).agg(F.count_if(negative).alias("negatives"))
    ranked = running_totals(counts, score, ["negatives"])
    below = (F.col("negatives_upto") - F.col("negatives") / 2).alias("below")
    positive = rows.where(~F.col(negative)).groupBy(group, score).agg(F.count("*").alias("n"))
    total = rows.agg(F.count_if(negative)).scalar()
    won = positive.join(ranked.select(score, below), score).groupBy(group).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("below")).alias("won")
    )
    return won.select(group, "n", F.try_divide(F.col("won"), F.col("n") * total).alias("area"))


def summary_statistics(counts: DataFrame, within: list[str], value: str = "value", n: str = "n") -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each group, from counts of its values.

    A null ``value`` stands for missing ones; a group of only these has a count of 0 and
    nulls. A quartile is the smallest value that at least that share of values don't exceed.
    """
    known = running_totals(counts.where(F.col(value).isNotNull()), value, [n], within)
    sizes = counts.groupBy(*within).agg(
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col(n))), F.lit(0)).alias("count"),
        (F.sum(F.col(value) * F.col(n)) / F.sum(F.when(F.col(value).isNotNull(), F.col(n)))).alias("mean"),
    )
    met = sizes.join(known, within, "left")
    spread = F.sum(F.col(n) * (F.col(value) - F.col("mean")) ** 2)
    quartiles = {
        f"{percent}%": F.min(F.when(100 * F.col(f"{n}_upto") >= percent * F.col("count"), F.col(value))) for percent in (25, 50, 75)
    }
    return met.groupBy(*within, "count", "mean").agg(
        F.when(F.col("count") > 1, F.sqrt(spread / (F.col("count") - 1))).alias("stddev"),
        F.min(value).alias("min"),
        *(column.alias(name) for name, column in quartiles.items()),
        F.max(value).alias("max"),
    )
