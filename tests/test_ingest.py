"""Parsing landed lines and topic messages, on lines made up for the test."""

from pyspark.sql import functions as F
from cardwatch.sources.messages import decode_message, quarantine_bad_messages

LINES = "source string, line_no long, line string"
BOM = "﻿"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_decode_message_strict(spark):
    # message bodies made up for the test, including junk and a byte-order mark
    values = [
        '{"TRX_ID":7,"TRX_DATETIME":1719903599000,"TRX_AMOUNT":310,"IS_FRAUD":1.0,"ON_NIGHT":1,"@timestamp":"2024-07-02T23:59:00.000Z","@version":"1"}',
        '{"TRX_ID":"7","TRX_AMOUNT":"92.47","TRX_SECONDS":1.5}',
        "junk", "", BOM + '{"TRX_ID":8}', '[{"TRX_ID":9}]', '{"V0":10,"V4":1.0}', None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")
    out = {r.msg_offset: r for r in decode_message(df).collect()}
    assert (out[0].TRX_ID, out[0].TRX_AMOUNT, out[0].ON_NIGHT) == (7, 310.0, 1)
    assert out[0].at_timestamp is not None
    assert (out[1].TRX_ID, out[1].TRX_AMOUNT, out[1].TRX_SECONDS) == (None, None, None)
    for k in range(2, 8):
        assert out[k].TRX_ID is None
    good, bad = quarantine_bad_messages(df.where(F.col("value").isNotNull()))
    reasons = {r.msg_offset: r.reason for r in bad.collect()}
    assert [r.msg_offset for r in good.collect()] == [0]
    assert reasons == {1: "missing_key", 2: "undecodable", 3: "undecodable", 4: "undecodable", 5: "undecodable", 6: "missing_key"}
