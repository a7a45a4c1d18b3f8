"""Boundary cases of the column functions, on rows built here."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardwatch.functions import (
    day_second_offsets,
    epoch_ms_to_datetime,
    iso_timestamp_format,
    night_flag,
    offset_to_datetime,
    round_amount,
    unit_hash,
)


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_night_flag_boundaries(spark):
    df = spark.createDataFrame(
        [(utc(2024, 7, 2, 0, 0, 0),), (utc(2024, 7, 2, 6, 59, 59),), (utc(2024, 7, 2, 7, 0, 0),), (utc(2024, 7, 2, 23, 59, 59),), (None,)],
        "ts timestamp",
    )
    assert [r[0] for r in df.select(night_flag("ts")).collect()] == [1, 1, 0, 0, None]


def test_epoch_ms_text_cuts_milliseconds(spark):
    df = spark.createDataFrame([(1719878400999,), (None,), (-1,)], "ms bigint")
    got = [r[0] for r in df.select(epoch_ms_to_datetime("ms")).collect()]
    assert got == ["2024-07-02 00:00:00", None, "1969-12-31 23:59:59"]


def test_offset_to_datetime(spark):
    df = spark.createDataFrame([(86401,), (-1,)], "s int")
    got = [r[0] for r in df.select(offset_to_datetime("s").alias("t")).select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-07-03 00:00:01", "2024-07-01 23:59:59"]


def test_day_second_offsets_cut_fractions(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 2, 0, 0, 1, 999999),), (datetime(2024, 1, 1, 0, 0, 0),), (None,)], "ts timestamp_ntz"
    )
    s, d = day_second_offsets("ts", utc(2024, 1, 1))
    assert [tuple(r) for r in df.select(s, d).collect()] == [(86401, 1), (0, 0), (None, None)]


def test_iso_format_cuts_micros(spark):
    df = spark.createDataFrame([(utc(2024, 7, 2, 23, 59, 0, 589999),)], "ts timestamp")
    assert df.select(iso_timestamp_format("ts")).first()[0] == "2024-07-02T23:59:00.589Z"


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-1.005,), (None,), (12.3456,)], "x double")
    got = [r[0] for r in df.select(round_amount("x")).collect()]
    assert got[0] == 0.12 and got[3] is None and got[4] == 12.35


def test_unit_hash_is_repeatable_and_in_range(spark):
    df = spark.range(0, 2000).repartition(7)
    a = {r[0]: r[1] for r in df.select("id", unit_hash("id")).collect()}
    b = {r[0]: r[1] for r in df.repartition(3).select("id", unit_hash("id")).collect()}
    assert a == b
    assert all(0.0 <= v < 1.0 for v in a.values())
