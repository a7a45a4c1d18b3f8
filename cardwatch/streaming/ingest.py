"""Streaming ingest of landed delivery files with a fan-out to several sinks.

Each micro-batch holds whole files (the file source never splits a file
between batches), so records are numbered within their file exactly as the
batch ingest numbers them.  The batch is persisted once and then written to
every sink; each write replaces the partition of its batch id, so a retried
batch leaves no duplicate in the tables (the topic sink is at-least-once, as
Kafka producers are).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.columns import with_ingest_time
from cardwatch.schemas import WIRE_FIELDS
from cardwatch.session import path_exists
from cardwatch.sources.files import wire_projection
from cardwatch.sources.keyed import stream_writer
from cardwatch.sources.landed import landed_records, split_typable
from cardwatch.sources.topic import Topic, to_messages, publish
from cardwatch.streaming.files import ensure_apart, numbered_lines, placed_line_stream
from cardwatch.streaming.runner import run

TYPED_COLUMNS = ["source", "record_no", *WIRE_FIELDS, "ingest_ts"]


def ingest_stream(
    spark: SparkSession,
    root: str,
    out_dir: str,
    topic: Topic,
    checkpoint: str,
    clock: Column | None = None,
    preview_rows: int = 20,
    until_caught_up: bool = True,
):
    """Type every landed file below ``root`` as it arrives and fan the rows out.

    Writes ``typed`` and ``quarantine`` (Parquet) and ``archive`` (headerless CSV
    of the eight wire fields) below ``out_dir``, one partition per batch,
    publishes each typed row to ``topic`` and shows the first rows of each
    batch on standard output.
    """
    ensure_apart(root, out_dir, checkpoint, *([topic.folder] if topic.folder else []))
    lines = placed_line_stream(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        records = with_ingest_time(landed_records(numbered_lines(batch)), clock).persist()
        try:
            typed, bad = split_typable(records)
            typed = typed.select(*TYPED_COLUMNS)
            typed.write.mode("overwrite").parquet(f"{out_dir}/typed/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            wire_projection(typed).write.mode("overwrite").option("header", False).csv(f"{out_dir}/archive/batch_id={batch_id}")
            publish(to_messages(typed), topic, f"{stream_writer(batch)}-{batch_id}")
            typed.show(preview_rows, truncate=False)
        finally:
            records.unpersist()

    run(lines.writeStream.foreachBatch(write), checkpoint, until_caught_up)
    return read_typed(spark, out_dir)


def read_typed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows written so far (empty when nothing has landed yet)."""
    path = f"{out_dir}/typed"
    if not path_exists(spark, path):
        schema = "source string, record_no bigint, " + ", ".join(
            f"{n} {t}" for n, t in zip(WIRE_FIELDS, ["bigint", "bigint", "bigint", "bigint", "double", "int", "double", "int"])
        ) + ", ingest_ts timestamp"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id").select(*TYPED_COLUMNS).withColumn("record_no", F.col("record_no").cast("long"))
