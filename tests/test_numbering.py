"""Distributed numbering equals a brute-force single-task numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators.numbering import rank_within_groups, running_sum_within, sequential_ids


def test_sequential_ids_gap_free_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t int").repartition(11)
    got = sequential_ids(df, ["t", "k"], "id").select("k", "id").collect()
    expected = {k: i for i, (k, _t) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.k: r.id for r in got} == expected


def test_rank_within_groups_matches_row_number(spark):
    rnd = random.Random(5)
    # one hot group holds most rows
    rows = [(i, 0 if rnd.random() < 0.6 else rnd.randint(1, 20), rnd.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, g int, v double").repartition(9)
    got = rank_within_groups(df, ["g"], ["v", "k"], "r", size_col="n").collect()
    w = Window.partitionBy("g").orderBy("v", "k")
    ref = df.select("k", (F.row_number().over(w) - 1).alias("r"), F.count("*").over(Window.partitionBy("g")).alias("n")).collect()
    assert {(r.k, r.r, r.n) for r in got} == {(r.k, r.r, r.n) for r in ref}


def test_running_sum_with_small_blocks(spark):
    rnd = random.Random(7)
    rows = [(f"s{rnd.randint(0, 3)}", i, rnd.randint(0, 2)) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "src string, pos long, v long")
    got = running_sum_within(df, "src", "pos", "v", "acc", block_size=7).select("src", "pos", "acc").collect()
    w = Window.partitionBy("src").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("src", "pos", F.sum("v").over(w).alias("acc")).collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in ref}
