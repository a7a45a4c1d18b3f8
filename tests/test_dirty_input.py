"""Input that is broken in ways the tables don't show; all values are made up for the tests."""

import pytest

from cardwatch.functions.amounts import round_amount
from cardwatch.functions.time import epoch_ms_to_datetime
from cardwatch.plans.ingest import ingest_landed_deliveries
from cardwatch.plans.model_jobs import run_assemble_features
from cardwatch.sources.files import read_csv_archive, read_text_lines, write_text_lines
from cardwatch.sources.messages import decode_message


def test_amounts_round_by_their_exact_value(spark):
    values = [1.015, 2.675, 0.125, 0.375, -2.675, 1.005, 7.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(round_amount("v").alias("r")).collect()
    assert [r.r for r in rows] == [None if v is None else round(v, 2) for v in values]


def test_times_out_of_range_are_null(spark):
    frame = spark.createDataFrame([(9223372036854775807,), (0,)], "ms long")
    assert [r[0] for r in frame.select(epoch_ms_to_datetime("ms")).collect()] == [None, "1970-01-01 00:00:00"]


@pytest.mark.parametrize(
    ("body", "amount"),
    [
        ('{"TRX_ID":1,"TRX_AMOUNT":2.5}', 2.5),
        ('{"TRX_ID":1,"TRX_AMOUNT":2.5} junk', None),
        ('{"TRX_ID":1,"TRX_AMOUNT":2.5}{"TRX_ID":2}', None),
        ('{"TRX_ID":1,"TRX_AMOUNT":2.5},{"TRX_ID":2}', None),
        ("{'TRX_ID':1,'TRX_AMOUNT':2.5}", None),
        ('{"TRX_ID":1,"TRX_AMOUNT":"NaN"}', None),
    ],
)
def test_only_whole_objects_decode(spark, body, amount):
    frame = spark.createDataFrame([(1, body)], "msg_offset long, value string")
    assert decode_message(frame).first().TRX_AMOUNT == amount


WHOLE = '{"TRX_ID":1,"TRX_AMOUNT":2.5}'
BROKEN = [WHOLE + " junk", WHOLE + WHOLE, WHOLE + "," + WHOLE, "{'TRX_ID':1,'TRX_AMOUNT':2.5}", WHOLE + "],[" + WHOLE, "{", "[]", '"{"', None]


def test_an_archived_delivery_replaces_its_first_attempt(spark, workdir):
    rows = [("c.csv", 1, "3,0,1,1,4.5,0,0.0,0"), ("c.csv", 2, "4,0,1,1,4.5,0,0.0,0")]
    lines = spark.createDataFrame(rows, "source string, line_no long, line string")
    for delivery, part in (("night 1/2", lines.limit(1)), ("night 1/2", lines.where("line_no = 1")), ("night 2", lines)):
        paths = ingest_landed_deliveries(part, workdir, delivery=delivery)
    assert sorted(r.TRX_ID for r in read_csv_archive(spark, paths["archive"]).collect()) == [3, 3, 4]


def test_values_with_line_ends_stay_whole(spark, workdir):
    values = ["a\nb", "a\\nb", "\\\n\\\\r\r\n", "", "\\", "plain", None]
    write_text_lines(spark.createDataFrame([(v,) for v in values], "value string"), f"{workdir}/lines")
    assert sorted(r.value for r in read_text_lines(spark, f"{workdir}/lines").collect()) == sorted(values[:-1])


def test_ingest_time_must_be_text(spark):
    bodies = ['{"TRX_ID":1,"@timestamp":1704067200}', '{"TRX_ID":1,"@timestamp":"2024-01-01T00:00:00.000Z"}', '{"TRX_ID":1,"@timestamp":"2024-99"}']
    frame = spark.createDataFrame(list(enumerate(bodies)), "msg_offset long, value string")
    times = {r.msg_offset: r.at for r in decode_message(frame).selectExpr("msg_offset", "unix_seconds(at_timestamp) at").collect()}
    assert times == {0: None, 1: 1704067200, 2: None}
