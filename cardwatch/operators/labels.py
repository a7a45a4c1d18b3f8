"""The three fraud rules, the watchlists they use and the per-rule counts.

Rule 1 flags amounts above a threshold.  Rule 2 flags every payment at a
terminal during the 28 days after it is listed as compromised.  Rule 3 takes,
for each day a set of cards is listed, a third of the payments those cards make
in the next 14 days and multiplies their amounts by five.  Applied in order,
the last rule that hits names the scenario.

Watch windows are expanded into ``(id, day)`` keys, so every rule is one
equi-join evaluated for all watch days at once instead of one table scan per
day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.amounts import unit_hash
from cardwatch.operators.numbering import rank_within_groups, sequential_ids

HIGH_AMOUNT_THRESHOLD = 300.0
TERMINAL_WINDOW_DAYS = 28
CLIENT_WINDOW_DAYS = 14
PICK_DIVISOR = 3
COMPROMISED_FACTOR = 5.0
TERMINALS_PER_DAY = 2
CLIENTS_PER_DAY = 3


def label_high_amount(payments: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    """Rule 1: ``is_fraud = fraud_scenario = 1`` when the amount is strictly above ``threshold``."""
    hit = F.coalesce(F.col("trx_amount") > F.lit(float(threshold)), F.lit(False)).cast("int")
    return payments.withColumn("is_fraud", hit).withColumn("fraud_scenario", hit)


def _window_days(watch: DataFrame, id_col: str, days: int) -> DataFrame:
    """Expand each distinct ``(watch_day, id)`` into the days its window covers."""
    distinct = watch.select("watch_day", id_col).where(F.col(id_col).isNotNull()).distinct()
    covered = F.sequence(F.col("watch_day"), F.col("watch_day") + F.lit(days - 1))
    return distinct.select("watch_day", id_col, F.explode(covered).alias("trx_days"))


def terminal_window_join(payments: DataFrame, terminal_watch: DataFrame, days: int = TERMINAL_WINDOW_DAYS) -> DataFrame:
    """Payments made at a terminal within ``days`` days from a day it was listed.

    ``watch_day <= trx_days < watch_day + days``; a payment covered by several
    or repeated listings appears once.
    """
    covered = _window_days(terminal_watch, "terminal_id", days).select("terminal_id", "trx_days").distinct()
    return payments.join(covered, ["terminal_id", "trx_days"], "left_semi")


def with_terminal_flag(payments: DataFrame, terminal_watch: DataFrame, days: int = TERMINAL_WINDOW_DAYS) -> DataFrame:
    """Add boolean ``r2``: the payment falls in a compromised-terminal window."""
    covered = (
        _window_days(terminal_watch, "terminal_id", days)
        .select("terminal_id", "trx_days")
        .distinct()
        .withColumn("r2", F.lit(True))
    )
    out = payments.join(covered, ["terminal_id", "trx_days"], "left")
    return out.withColumn("r2", F.coalesce(F.col("r2"), F.lit(False)))


def client_window_join(payments: DataFrame, client_watch: DataFrame, days: int = CLIENT_WINDOW_DAYS) -> DataFrame:
    """The rule-3 pool: one row per payment and distinct listing day covering it.

    ``watch_day <= trx_days < watch_day + days`` for the payer's card.
    """
    covered = _window_days(client_watch, "client_id", days)
    return payments.join(covered, ["client_id", "trx_days"], "inner")


def exact_fraction_sample(pool: DataFrame, divisor: int = PICK_DIVISOR, group: str = "watch_day", key: str = "payment_id") -> DataFrame:
    """Pick exactly ``floor(n / divisor)`` rows of each group of ``n`` pool rows.

    Rows are taken in the order of a hash of ``(group, key)``, so the picks are
    the same on every run whatever the partitioning.  A large group is ranked
    by a distributed sort, not inside one task.
    """
    order = [unit_hash(F.lit("pick"), F.col(group), F.col(key)).asc(), F.col(key).asc()]
    ranked = rank_within_groups(pool, [group], order, "__rank", size_col="__n")
    return ranked.where(F.col("__rank") < F.floor(F.col("__n") / F.lit(divisor))).drop("__rank", "__n")


def with_pick_counts(
    payments: DataFrame,
    client_watch: DataFrame,
    days: int = CLIENT_WINDOW_DAYS,
    divisor: int = PICK_DIVISOR,
) -> DataFrame:
    """Add ``n_picks``: on how many listing days rule 3 picked the payment."""
    pool = client_window_join(payments.select("payment_id", "client_id", "trx_days"), client_watch, days)
    picks = exact_fraction_sample(pool.select("watch_day", "payment_id"), divisor)
    counts = picks.groupBy("payment_id").agg(F.count(F.lit(1)).cast("int").alias("n_picks"))
    # the pick table grows with the data: adaptive execution chooses the join from its measured size
    out = payments.join(counts, "payment_id", "left")
    return out.withColumn("n_picks", F.coalesce(F.col("n_picks"), F.lit(0)))


def label_compromised_client(payments: DataFrame, factor: float = COMPROMISED_FACTOR) -> DataFrame:
    """Rule 3 on rows carrying ``n_picks``: amount times ``factor ** n_picks``, scenario 3."""
    hit = (F.col("n_picks") > 0).cast("int")
    return payments.withColumns(
        {
            "trx_amount": F.col("trx_amount") * F.pow(F.lit(float(factor)), F.col("n_picks")),
            "is_fraud": hit,
            "fraud_scenario": hit * F.lit(3),
        }
    )


def label_compromised_terminal(
    payments: DataFrame, terminal_watch: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD, days: int = TERMINAL_WINDOW_DAYS
) -> DataFrame:
    """Rule 2 over rule 1: scenario 2 inside a terminal window, else 1 above the threshold."""
    flagged = with_terminal_flag(payments, terminal_watch, days)
    r1 = F.coalesce(F.col("trx_amount") > F.lit(float(threshold)), F.lit(False))
    scenario = F.when(F.col("r2"), 2).when(r1, 1).otherwise(0)
    return flagged.withColumn("fraud_scenario", scenario).withColumn(
        "is_fraud", (F.col("fraud_scenario") > 0).cast("int")
    ).drop("r2")


def rule_flags(
    payments: DataFrame,
    terminal_watch: DataFrame,
    client_watch: DataFrame,
    threshold: float = HIGH_AMOUNT_THRESHOLD,
    terminal_days: int = TERMINAL_WINDOW_DAYS,
    client_days: int = CLIENT_WINDOW_DAYS,
    divisor: int = PICK_DIVISOR,
) -> DataFrame:
    """Add the three rule hits ``r1, r2, r3`` and ``n_picks``, amounts untouched."""
    flagged = with_terminal_flag(payments, terminal_watch, terminal_days)
    flagged = with_pick_counts(flagged, client_watch, client_days, divisor)
    return flagged.withColumns(
        {
            "r1": F.coalesce(F.col("trx_amount") > F.lit(float(threshold)), F.lit(False)),
            "r3": F.col("n_picks") > 0,
        }
    )


def apply_labels(flagged: DataFrame, factor: float = COMPROMISED_FACTOR) -> DataFrame:
    """Labels from rule flags: the last rule that hits names the scenario.

    Rule 1 sees the amount before rule 3 inflates it.
    """
    scenario = F.when(F.col("r3"), 3).when(F.col("r2"), 2).when(F.col("r1"), 1).otherwise(0)
    return flagged.withColumns(
        {
            "fraud_scenario": scenario,
            "is_fraud": (F.col("r1") | F.col("r2") | F.col("r3")).cast("int"),
            "trx_amount": F.col("trx_amount") * F.pow(F.lit(float(factor)), F.col("n_picks")),
        }
    )


def label_transactions(
    payments: DataFrame,
    terminal_watch: DataFrame,
    client_watch: DataFrame,
    threshold: float = HIGH_AMOUNT_THRESHOLD,
    terminal_days: int = TERMINAL_WINDOW_DAYS,
    client_days: int = CLIENT_WINDOW_DAYS,
    divisor: int = PICK_DIVISOR,
    factor: float = COMPROMISED_FACTOR,
) -> DataFrame:
    """Apply rules 1, 2 and 3 in one plan; keeps the flags for per-rule counts."""
    flagged = rule_flags(payments, terminal_watch, client_watch, threshold, terminal_days, client_days, divisor)
    return apply_labels(flagged, factor)


def fraud_counts_by_rule(flagged: DataFrame) -> DataFrame:
    """Frauds newly added by each rule, crediting the first rule that hits."""
    r1, r2, r3 = F.col("r1"), F.col("r2"), F.col("r3")
    return flagged.agg(
        F.count_if(r1).cast("long").alias("n_rule1"),
        F.count_if(r2 & ~r1).cast("long").alias("n_rule2"),
        F.count_if(r3 & ~r2 & ~r1).cast("long").alias("n_rule3"),
    )


def daily_watchlist(
    payments: DataFrame,
    terminals: DataFrame,
    cardholders: DataFrame,
    terminals_per_day: int = TERMINALS_PER_DAY,
    clients_per_day: int = CLIENTS_PER_DAY,
) -> DataFrame:
    """Draw, for each day 0..max_day, a fixed number of distinct terminals and card holders.

    Returns ``(entity, watch_day, entity_id)``.  Each entity table is ranked once
    in the order of a hash of its ids; each day then draws ``n`` distinct ranks
    hashed from the day, every set of ranks being as likely as any other.  The draw
    depends only on the day and the ids, never on partitioning, and the work is
    one sort of each entity table plus a tiny ``days x n`` lookup - no cross
    product of days and entities.
    """
    last_day = payments.select(F.max("trx_days")).scalar()
    draws = [
        _draw("terminal", terminals.select(F.col("terminal_id").alias("entity_id")), last_day, terminals_per_day),
        _draw("client", cardholders.select(F.col("client_id").alias("entity_id")), last_day, clients_per_day),
    ]
    return draws[0].unionByName(draws[1])


def _draw(tag: str, ids: DataFrame, last_day, per_day: int) -> DataFrame:
    entities = ids.where(F.col("entity_id").isNotNull()).distinct()
    ranked = sequential_ids(
        entities, [unit_hash(F.lit(tag), F.col("entity_id")).asc(), F.col("entity_id").asc()], "__rank"
    )
    n_entities = entities.select(F.count(F.lit(1))).scalar()
    spark = ids.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(0), last_day)).alias("watch_day"))
    # one step per pick: a random rank up to the step's own, or that rank if taken already
    steps = F.sequence(F.greatest(F.col("__n") - F.lit(per_day), F.lit(0)).cast("long"), F.col("__n") - F.lit(1))

    def pick(chosen: Column, step: Column) -> Column:
        drawn = F.floor(unit_hash(F.lit(tag), F.col("watch_day"), step) * (step + F.lit(1))).cast("long")
        return F.array_append(chosen, F.when(F.array_contains(chosen, drawn), step).otherwise(drawn))

    slots = days.select("watch_day", n_entities.alias("__n")).where("__n > 0").select(
        "watch_day", F.explode(F.aggregate(steps, F.array().cast("array<bigint>"), pick)).alias("__rank")
    )
    picked = ranked.join(slots, "__rank")
    return picked.select(
        F.lit(tag).alias("entity"), F.col("watch_day").cast("int").alias("watch_day"), F.col("entity_id").cast("long")
    )
