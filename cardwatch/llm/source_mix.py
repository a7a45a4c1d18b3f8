"""Mix sources to target weights by entropy balancing, with whole documents repeated or left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import WORD_PATTERN

NEWTON_ROUNDS = 64
SIZE_CLASSES = 64
SPREAD = 256
OFFSETS = 32
LARGE_SHARE = 0.005
LARGE_OFFSET = 0.5


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_key`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the sum
    of all sizes by them. No target exceeds ``most_copies`` times its source; what is
    above goes to the others by weight. The windows run over sources, not documents.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    weighted = weighted.withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    # sources that reach their limit first stand first; each sees what is left when it is not yet full
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.sum("most").over(filling) - F.col("most")
    after = F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight")
    level = (F.sum("source_size").over(everything) - before) / after
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", shared * F.col("weight")))
    return levelled.withColumn("target", target).select("source_key", "source_size", "target")


def balancing_tilt(classes, target, most_copies: int):
    """Multiplier with which rates ``exp(multiplier * mean)`` take ``target`` words of a source.

    ``classes`` holds the ``mean`` size and all ``words`` of each size class of the source.
    Newton steps solve the dual; a step that leaves the range known to hold the solution
    becomes a bisection, as the limit on copies makes the sum bend. A target that no
    rates reach gives an infinite multiplier.
    """
    most = F.lit(float(most_copies))
    words = F.aggregate(classes, F.lit(0.0), lambda total, own: total + own["words"])

    def improve(state, _):
        def add(sums, own):
            rate = F.exp(state["tilt"] * own["mean"])
            slope = F.when(rate < most, own["words"] * own["mean"] * rate).otherwise(0.0)
            taken = sums["taken"] + own["words"] * F.least(most, rate)
            return F.named_struct(F.lit("taken"), taken, F.lit("slope"), sums["slope"] + slope)

        def newton(sums):
            short = sums["taken"] < target
            low = F.when(short, state["tilt"]).otherwise(state["low"])
            high = F.when(short, state["high"]).otherwise(state["tilt"])
            tilt = state["tilt"] + F.try_divide(target - sums["taken"], sums["slope"])
            tilt = F.when(tilt.between(low, high), tilt).otherwise((low + high) / 2)
            return F.named_struct(F.lit("low"), low, F.lit("high"), high, F.lit("tilt"), tilt)

        nothing = F.named_struct(F.lit("taken"), F.lit(0.0), F.lit("slope"), F.lit(0.0))
        return F.aggregate(classes, nothing, add, newton)

    # a document with words has at least one, which bounds the multiplier on both sides
    lowest = F.least(F.lit(0.0), F.log(target / words))
    start = F.named_struct(F.lit("low"), lowest, F.lit("high"), F.log(most), F.lit("tilt"), F.lit(0.0))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_ROUNDS)), start, improve, lambda state: state["tilt"])
    return F.when(target <= 0, F.lit(float("-inf"))).when(target >= words * most, F.lit(float("inf"))).otherwise(tilt)


def tilted_rate(own, tilt, most_copies: int):
    """Copies to expect of each document of a size class; one where documents have no words."""
    return F.when(own["mean"] > 0, F.least(F.lit(float(most_copies)), F.exp(tilt * own["mean"]))).otherwise(1.0)


def document_rates(classes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Add to each size class of a source its documents' ``rate``, and the copies ``before`` it.

    Of all rates that take the target, these are closest to one copy of each document in
    entropy: ``exp(multiplier * size)``, at most ``most_copies``. The documents are summed by
    source and size class once, so the steps run on at most some 1,500 sums for each source.

    Rounding a document with more than ``LARGE_SHARE`` of the target to whole copies moves
    the sum. These are rounded first, and the rest is balanced to what they leave.
    """
    sums = F.struct("size_class", (F.col("words") / F.col("rows")).alias("mean"), F.col("words").cast("double").alias("words"), "rows")
    listed = classes.groupBy("source_key").agg(F.sort_array(F.collect_list(sums)).alias("classes")).join(targets, "source_key")
    large = lambda own: own["mean"] > F.col("target") * LARGE_SHARE
    first_rate = lambda own: tilted_rate(own, F.col("first_tilt"), most_copies)

    def take(state, own):
        upto = state["upto"] + own["rows"] * first_rate(own)
        words = own["mean"] * (F.floor(upto + LARGE_OFFSET) - F.floor(state["upto"] + LARGE_OFFSET))
        return F.named_struct(F.lit("upto"), upto, F.lit("words"), state["words"] + words)

    listed = listed.withColumn("first_tilt", balancing_tilt(F.col("classes"), F.col("target"), most_copies))
    nothing = F.named_struct(F.lit("upto"), F.lit(0.0), F.lit("words"), F.lit(0.0))
    taken = F.aggregate(F.reverse(F.filter("classes", large)), nothing, take, lambda state: state["words"])
    listed = listed.withColumn("rest", F.filter("classes", lambda own: ~large(own))).withColumn("left", F.col("target") - taken)
    listed = listed.withColumn("tilt", balancing_tilt(F.col("rest"), F.col("left"), most_copies))
    rates = listed.select("source_key", "source_size", "target", "first_tilt", "tilt", F.explode("classes").alias("own"))
    own = F.col("own")
    rates = rates.withColumn("large", large(own))
    rates = rates.withColumn("rate", F.when(F.col("large"), first_rate(own)).otherwise(tilted_rate(own, F.col("tilt"), most_copies)))
    rates = rates.select("source_key", "source_size", "target", "large", "rate", "own.size_class", "own.rows")
    larger = Window.partitionBy("source_key", "large").orderBy(F.desc("size_class")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("rows") * F.col("rate")).over(larger), F.lit(0.0))
    return rates.select("source_key", "size_class", "source_size", "target", "large", "rate", before.alias("before"))


def mix_sources(
    spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_copies: int = 3
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``; size is the number of words, 0
    for null. Returns ``doc_id, size, source_size, target, taken, copies`` with
    ``taken = size * copies``; see ``source_targets`` for the targets and ``document_rates``
    for the rates. A source with more words than its target thus keeps most of its short
    documents and few long ones; one with fewer repeats its long ones. An empty table
    gives an empty result, a null source is a source.

    Rates become copies by systematic rounding along the documents of a source in the
    order of size. The offset of the rounding is the one that brings the source closest to
    its target. Reruns agree.
    """
    scratch = Scratch(spark, "source-mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = scratch.keep(
        documents.select("doc_id", F.col("source").cast("string").alias("source"), named.alias("source_key"), size.alias("size"))
        .withColumn("size_class", F.floor(F.log1p("size") * SIZE_CLASSES))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    )
    # a size class is ranked in parts: places before a part come from counts, places in it from its rows
    group = ["source_key", "size_class", "part"]
    parts = scratch.keep(sized.groupBy("source", *group).agg(F.count("*").alias("rows"), F.sum("size").alias("words")))
    classes = parts.groupBy("source_key", "size_class").agg(F.sum("rows").alias("rows"), F.sum("words").alias("words"))
    sources = parts.groupBy("source", "source_key").agg(F.sum("words").alias("source_size"))
    rates = scratch.keep(document_rates(classes, source_targets(sources, weights, most_copies), most_copies))

    earlier = Window.partitionBy("source_key", "size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("skipped"))
    inside = Window.partitionBy(*group).orderBy("size", "doc_id")
    ranked = (
        sized.withColumn("place", F.row_number().over(inside))
        .join(parts.join(rates, ["source_key", "size_class"]), group)
        .withColumn("place", F.col("skipped") + F.col("place"))
        .select("source_key", "doc_id", "size", "source_size", "target", "large", "rate", "before", "place")
    )
    ranked = scratch.keep(ranked)

    def copies(offset):
        offset = F.when(F.col("large"), LARGE_OFFSET).otherwise(offset)
        reached = lambda place: F.floor(F.col("before") + F.col("rate") * place + offset)
        return F.least(F.lit(most_copies).cast("long"), reached(F.col("place")) - reached(F.col("place") - 1))

    tried = [F.sum(F.col("size") * copies(F.lit(i / OFFSETS))).alias(f"taken{i}") for i in range(OFFSETS)]
    misses = [
        F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), F.lit(i / OFFSETS).alias("offset"))
        for i in range(OFFSETS)
    ]
    offsets = ranked.groupBy("source_key").agg(F.first("target").alias("target"), *tried)
    offsets = offsets.select("source_key", F.array_min(F.array(*misses))["offset"].alias("offset"))
    return (
        ranked.join(offsets, "source_key")
        .withColumn("copies", copies(F.col("offset")))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
    )


def run_mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix of all documents takes each, with source weights of 5, 2 and 1."""
    return mix_sources(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
