"""Streams equal batch results, survive restarts and keep the newest row per key."""

import os

from pyspark.sql import functions as F
from cardwatch.sources.topic import Topic, publish, publish_json, read_published, subscribe
from cardwatch.streaming import files as SF


def land(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def write_messages(spark, folder, rows):
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    df.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), F.lit("transactions").alias("topic"),
        F.lit(0).alias("partition"), F.col("msg_offset").alias("offset"), F.current_timestamp().alias("timestamp"),
    ).coalesce(1).write.mode("append").parquet(folder)


def message(trx_id, amount, night=0):
    return ('{"TRX_ID":%d,"TRX_DATETIME":1719878400999,"CLIENT_ID":1,"TERMINAL_ID":2,"TRX_AMOUNT":%s,'
            '"TRX_SECONDS":5,"IS_FRAUD":0.0,"ON_NIGHT":%d,"@timestamp":"2024-07-02T23:59:00.000Z"}' % (trx_id, amount, night))


def test_csv_stream_restart_reads_new_files_once(spark, workdir):
    landing = f"{workdir}/landing"
    land(landing, "day=1/a.csv", ["1,1000,1,2,5.5,7,0,1", "", "1.9,x,1,2,6,7,0"])
    first = SF.csv_file_stream(spark, landing, f"{workdir}/sink", f"{workdir}/ck")
    assert sorted((r.TRX_ID, r.TRX_DATETIME or -1) for r in first.collect()) == [(1, -1), (1, 1000)]
    land(landing, "day=2/b.csv", ["1,1000,1,2,5.5,7,0,1"])
    again = SF.csv_file_stream(spark, landing, f"{workdir}/sink", f"{workdir}/ck")
    again = SF.csv_file_stream(spark, landing, f"{workdir}/sink", f"{workdir}/ck")
    assert again.count() == 3
    log = SF.completed_files(spark, landing, f"{workdir}/log", f"{workdir}/ck2")
    assert sorted((r.source, r.n_lines) for r in log.collect()) == [("day=1/a.csv", 3), ("day=2/b.csv", 1)]
    assert os.path.exists(os.path.join(landing, "day=1/a.csv"))


def test_text_lines_round_trip(spark, workdir):
    landing = f"{workdir}/landing"
    land(landing, "x.txt", ["a", "", "b\r", "a"])
    got = SF.text_lines_source(spark, landing, f"{workdir}/sink", f"{workdir}/ck")
    assert sorted(r.value for r in got.collect()) == ["", "a", "a", "b"]


def test_csv_landing_to_topic(spark, workdir):
    landing = f"{workdir}/landing"
    land(landing, "a.csv", ["1,1000,1,2,5.5,7,0,1", "2,1000,1,2,,7,0,1", "", "1,1000,1,2,5.5,7,0,1"])
    topic = Topic(folder=f"{workdir}/topic")
    out = SF.csv_landing_to_topic(spark, landing, topic, f"{workdir}/out", f"{workdir}/ck")
    assert sorted(r.line_no for r in out.collect()) == [1, 4]
    SF.csv_landing_to_topic(spark, landing, topic, f"{workdir}/out", f"{workdir}/ck")
    assert read_published(spark, topic).count() == 2
    assert spark.read.parquet(f"{workdir}/out/quarantine").count() == 1


def test_text_sink_exactly_once(spark, workdir):
    topic = Topic(folder=f"{workdir}/topic")
    write_messages(spark, topic.folder, [(0, "x"), (1, "y")])
    SF.text_lines_sink(subscribe(spark, topic), f"{workdir}/out", f"{workdir}/ck")
    SF.text_lines_sink(subscribe(spark, topic), f"{workdir}/out", f"{workdir}/ck")
    assert sorted(r.value for r in spark.read.text(f"{workdir}/out").collect()) == ["x", "y"]


def test_publish_json_omits_nulls(spark, workdir):
    topic = Topic(folder=f"{workdir}/topic")
    df = spark.createDataFrame([(1, None, 2.5)], "trx_id long, client_id long, trx_amount double")
    publish_json(df, topic)
    row = read_published(spark, topic).first()
    assert row.key is None and '"CLIENT_ID"' not in row.value and '"TRX_AMOUNT":2.5' in row.value


def test_streaming_ingest_fans_out_once(spark, workdir):
    from cardwatch.sources.files import read_csv_archive
    from cardwatch.sources.topic import read_published
    from cardwatch.streaming.ingest import ingest_stream

    # delivery files made up for the test
    landing = f"{workdir}/landing"
    land(landing, "a/d.json", ['[{"V0":1,"V4":2.0},{"V0":2,"V4":3.0}]', "[broken"])
    land(landing, "b/r.txt", ["header", '{"TRX_ID":3,', ' "TRX_AMOUNT":4.5}'])
    topic = Topic(folder=f"{workdir}/topic")
    out = f"{workdir}/out"
    typed = ingest_stream(spark, landing, out, topic, f"{workdir}/ck")
    assert sorted((r.source, r.record_no, r.TRX_ID) for r in typed.collect()) == [("a/d.json", 1, 1), ("a/d.json", 2, 2), ("b/r.txt", 2, 3)]
    land(landing, "c/x.csv", ["4,1,2,3,5.5,7,0,1", ""])
    ingest_stream(spark, landing, out, topic, f"{workdir}/ck")
    typed = ingest_stream(spark, landing, out, topic, f"{workdir}/ck")
    assert sorted(r.TRX_ID for r in typed.collect()) == [1, 2, 3, 4]
    assert sorted(r.TRX_ID for r in read_csv_archive(spark, f"{out}/archive").collect()) == [1, 2, 3, 4]
    assert read_published(spark, topic).count() == 4
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_outputs_must_stay_out_of_the_landing_folder(spark, workdir):
    import pytest

    landing = f"{workdir}/landing"
    land(landing, "a.csv", ["1,1000,1,2,5.5,7,0,1"])
    with pytest.raises(ValueError):
        SF.csv_file_stream(spark, landing, f"{landing}/archive", f"{workdir}/ck")
    with pytest.raises(ValueError):
        SF.csv_landing_to_topic(spark, landing, Topic(folder=f"{workdir}/topic"), f"{landing}/out", f"{workdir}/ck2")


def test_published_batch_replaces_its_first_attempt(spark, workdir):
    topic = Topic(folder=f"{workdir}/topic")
    messages = spark.createDataFrame([("a",), ("b",)], "value string").selectExpr("cast(null as binary) key", "cast(value as binary) value")
    for name in ("stream-1", "stream-1", "stream-2"):
        publish(messages, topic, name)
    assert sorted(r.value for r in read_published(spark, topic).collect()) == ["a", "a", "b", "b"]
