"""Groups of ids that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import fresh_folder


def connected_groups(links: DataFrame, one: str, other: str) -> DataFrame:
    """Give every id in the columns ``one`` and ``other`` the smallest id it is connected to.

    Returns ``member, smallest``. In each round every group joins the smallest group it is
    linked to, and links between joined groups disappear, so few rounds are needed even
    for long chains. Each round is written to the checkpoint folder; a link is a row of its
    own throughout, so a group of any size is shared by many tasks.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "groups")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    pairs = links.select(F.col(one).alias("a"), F.col(other).alias("b")).dropna()
    members = store(pairs.select("a").union(pairs.select("b")).distinct().select(F.col("a").alias("member"), F.col("a").alias("smallest")), "members-0")
    open_links = store(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    number = 0
    while not open_links.isEmpty():
        number += 1
        # the larger end of a link always moves, so each round ends every link or shortens its way
        moves = store(open_links.groupBy(F.col("b").alias("old")).agg(F.min("a").alias("new")), f"moves-{number}-0")
        moves = _followed(moves, lambda rows, step, number=number: store(rows, f"moves-{number}-{step}"))
        members = store(_renamed(members, "smallest", moves), f"members-{number}")
        left = _renamed(_renamed(open_links, "a", moves), "b", moves).where("a <> b")
        open_links = store(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"links-{number}")
    return members.select("member", "smallest")


def _renamed(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the groups in ``column`` replaced by those they moved to."""
    return rows.join(moves.withColumnRenamed("old", column), column, "left").withColumn(column, F.coalesce("new", column)).drop("new")


def _followed(moves: DataFrame, store) -> DataFrame:
    """Moves to groups that don't move themselves; each step doubles the distance covered."""
    step = 0
    while True:
        step += 1
        onward = moves.select(F.col("old").alias("new"), F.col("new").alias("next"))
        joined = store(moves.join(onward, "new", "left").select("old", F.coalesce("next", "new").alias("new"), F.col("next").isNotNull().alias("moved")), step)
        moves = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return moves
