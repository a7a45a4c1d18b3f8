"""Distance joins between card holders and terminals on the flat plane.

A bare distance predicate plans as a nested loop over every holder and every
terminal.  Instead, both sides are keyed by a grid cell of side ``radius``;
each terminal is copied into the 3 x 3 block of cells around its own, so a
plain equi-join on the cell finds every candidate and the exact distance test
removes the rest.  Whether a side is broadcast is left to Spark, which knows
the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.geometry import euclidean_distance

DEFAULT_RADIUS = 5.0
_HOLDER_COLUMNS = ("x_client_coordinate", "y_client_coordinate", "average_amount")


def _cell(coord: str, radius: float):
    return F.floor(F.col(coord) / F.lit(float(radius))).cast("long")


def radius_join(cardholders: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Pairs ``(client_id, terminal_id, distance)`` strictly closer than ``radius``.

    Rows with a null coordinate on either side pair with nothing.  Equal to the
    filtered cross product, without building it.
    """
    holders = cardholders.where(
        F.col("x_client_coordinate").isNotNull() & F.col("y_client_coordinate").isNotNull()
    ).select(
        "client_id",
        "x_client_coordinate",
        "y_client_coordinate",
        _cell("x_client_coordinate", radius).alias("cx"),
        _cell("y_client_coordinate", radius).alias("cy"),
    )
    shifts = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    points = terminals.where(
        F.col("x_terminal_coordinate").isNotNull() & F.col("y_terminal_coordinate").isNotNull()
    ).select("terminal_id", "x_terminal_coordinate", "y_terminal_coordinate")
    spread = (
        points.withColumn("__dx", F.explode(shifts))
        .withColumn("__dy", F.explode(shifts))
        .select(
            "terminal_id",
            "x_terminal_coordinate",
            "y_terminal_coordinate",
            (_cell("x_terminal_coordinate", radius) + F.col("__dx")).alias("cx"),
            (_cell("y_terminal_coordinate", radius) + F.col("__dy")).alias("cy"),
        )
    )
    pairs = holders.join(spread, ["cx", "cy"])
    dist = euclidean_distance("x_client_coordinate", "y_client_coordinate", "x_terminal_coordinate", "y_terminal_coordinate")
    return pairs.select("client_id", "terminal_id", dist.alias("distance")).where(F.col("distance") < F.lit(float(radius)))


def near_terminals(cardholders: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every holder with the ascending list of terminal ids within ``radius``.

    Holders with no terminal in range (or null coordinates) get an empty list.
    The list length is bounded by the fixed-size terminal table.
    """
    pairs = radius_join(cardholders, terminals, radius)
    lists = pairs.groupBy("client_id").agg(F.sort_array(F.collect_list("terminal_id")).alias("near_terminals"))
    out = cardholders.select("client_id").join(lists, "client_id", "left")
    arr = F.coalesce(F.col("near_terminals"), F.array().cast("array<bigint>"))
    return out.select("client_id", arr.alias("near_terminals"), F.size(arr).cast("int").alias("n_near"))


def with_positions(payments: DataFrame, cardholders: DataFrame, terminals: DataFrame, how: str = "left") -> DataFrame:
    """Attach payer home and terminal coordinates to each payment.

    ``cardholders`` may carry more profile columns; they come along with the home.
    """
    homes = cardholders.select("client_id", *[c for c in cardholders.columns if c != "client_id" and c in _HOLDER_COLUMNS])
    spots = terminals.select("terminal_id", "x_terminal_coordinate", "y_terminal_coordinate")
    return payments.join(spots, "terminal_id", how).join(homes, "client_id", how)


def payment_distance(payments: DataFrame, cardholders: DataFrame, terminals: DataFrame) -> DataFrame:
    """Add ``distance`` between the payer's home and the terminal used (null if unknown)."""
    cols = payments.columns
    located = with_positions(payments, cardholders, terminals, "left")
    dist = euclidean_distance("x_client_coordinate", "y_client_coordinate", "x_terminal_coordinate", "y_terminal_coordinate")
    return located.select(*cols, dist.alias("distance"))


def reachable_transactions(
    payments: DataFrame, cardholders: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Keep payments made at a terminal strictly within ``radius`` of the payer's home.

    Equivalent to a semi join with the radius pairs, but evaluated per payment:
    the payer and terminal positions are looked up and the distance tested, so
    the pair table is never materialised.  Null terminals, unknown holders or
    terminals and null coordinates drop the payment.
    """
    cols = payments.columns
    located = with_positions(payments, cardholders, terminals, "inner")
    dist = euclidean_distance("x_client_coordinate", "y_client_coordinate", "x_terminal_coordinate", "y_terminal_coordinate")
    return located.where(dist < F.lit(float(radius))).select(*cols)
