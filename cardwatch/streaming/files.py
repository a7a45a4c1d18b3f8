"""Streams over landed files: CSV lines, text lines and the completed-file log.

The file source records every file it has read in the checkpoint, so each file
is read once across restarts, and a file is never split between micro-batches
- which is what lets the completed-file log count a file's lines in the batch
that read it.  Landed files are left in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.schemas import WIRE_FIELDS
from cardwatch.session import local_path, path_exists
from cardwatch.sources.files import one_line
from cardwatch.sources.keyed import stream_writer
from cardwatch.sources.landed import non_blank_csv_lines
from cardwatch.sources.records import clean_line, csv_text_fields, typed_from_text_fields
from cardwatch.sources.topic import Topic, publish
from cardwatch.streaming.runner import run


def _relative_source(root: str):
    """The file path below ``root``, taken from the file-source metadata."""
    anchor = re.escape(local_path(root).rstrip("/")) + "/(.*)$"
    # the path comes as a URI, in which a plus sign stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, anchor, 1)


def ensure_apart(landing: str, *outputs: str) -> None:
    """Refuse output folders inside the landing folder: their files would be ingested again."""
    root = local_path(landing).rstrip("/") + "/"
    for out in outputs:
        path = local_path(out).rstrip("/") + "/"
        if path.startswith(root) or root.startswith(path):
            raise ValueError(f"output folder {out!r} overlaps the landing folder {landing!r}")


def line_stream(spark: SparkSession, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream of ``(source, value)``: every line of every file below ``root``.

    Line separators (``\\n``, ``\\r\\n``) are removed; empty lines are kept.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.text(root)
    return raw.select(_relative_source(root).alias("source"), "value")


def placed_line_stream(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Stream of lines with the part of the file they come from, for :func:`numbered_lines`."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(root).select(
        _relative_source(root).alias("source"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_size").alias("size"),
        "value",
    )


def numbered_lines(batch: DataFrame) -> DataFrame:
    """Turn a micro-batch of :func:`placed_line_stream` into ``(source, line_no, line)``, numbered from 1.

    Spark splits large files. Lines are numbered within each part, and the lines of
    earlier parts are added from a small table with one row per part. ``\\r\\n`` ends a line
    like ``\\n``. The line reader drops a byte-order mark at the start of a file; it is put
    back where the file is longer than its lines.
    """
    placed = batch.withColumn("__row", F.monotonically_increasing_id())
    parts = placed.groupBy("source", "part").agg(
        F.min("__row").alias("__first"),
        F.count("*").alias("__lines"),
        F.sum(F.octet_length("value") + 1).alias("__bytes"),
        F.first("size").alias("__size"),
    )
    of_file = Window.partitionBy("source")
    before = F.sum("__lines").over(of_file.orderBy("part")) - F.col("__lines")
    # the last line may lack its end, which makes up for one byte of the mark
    marked = F.col("__size") - F.sum("__bytes").over(of_file) >= 2
    parts = parts.select("source", "part", (before - F.col("__first") + 1).alias("__shift"), marked.alias("__marked"))
    line_no = F.col("__row") + F.col("__shift")
    line = F.regexp_replace("value", r"\r\z", "")
    line = F.when(F.col("__marked") & (line_no == 1), F.concat(F.lit("\ufeff"), line)).otherwise(line)
    return placed.join(parts, ["source", "part"]).select("source", line_no.alias("line_no"), line.alias("line"))


def csv_file_stream(
    spark: SparkSession, root: str, sink: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Type every non-blank line of the ``*.csv`` files below ``root`` into a Parquet sink.

    Returns the sink read back.  Runs until caught up; running again on the
    same checkpoint reads only new files.
    """
    ensure_apart(root, sink, checkpoint)
    lines = line_stream(spark, root, "*.csv", max_files).withColumnRenamed("value", "line")
    typed = non_blank_csv_lines(lines)
    run(typed.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(typed.schema).parquet(sink)


def completed_files(spark: SparkSession, root: str, log: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Log each landed file once it has been read to its end, with its line count.

    Returns the log ``(source, n_lines)``.  Files are neither moved nor deleted.
    """
    lines = line_stream(spark, root, glob)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"))
        counts.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    run(lines.writeStream.foreachBatch(write), checkpoint)
    return _read_log(spark, log, ["source", "n_lines"])


def _read_log(spark: SparkSession, path: str, cols: list[str], schema: str = "source string, n_lines bigint") -> DataFrame:
    """Read a batch-partitioned log; an empty frame with ``schema`` when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.parquet(path).select(*cols)


def text_lines_source(spark: SparkSession, root: str, sink: str, checkpoint: str) -> DataFrame:
    """Turn every line of the text files below ``root`` into a message ``value``, unchanged."""
    ensure_apart(root, sink, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).select(F.col("line").alias("value"))
        lines.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run(placed_line_stream(spark, root).writeStream.foreachBatch(write), checkpoint)
    return _read_log(spark, sink, ["value"], "value string")


def text_lines_sink(messages: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write each non-null message value as one line of text below ``out_dir``.

    :func:`cardwatch.sources.files.read_text_lines` gives the values back, also those with line ends.
    The file sink's commit log makes the output exactly-once across restarts.
    """
    values = messages.select(one_line(F.col("value").cast("string")).alias("value")).where(F.col("value").isNotNull())
    run(values.writeStream.format("text").option("path", out_dir).outputMode("append"), checkpoint)


def typed_csv_lines(lines: DataFrame) -> DataFrame:
    """Type numbered CSV lines; blank lines are dropped."""
    cleaned = lines.withColumn("__clean", clean_line("line"))
    return cleaned.where(F.col("__clean") != "").select(
        "source", "line_no", *typed_from_text_fields(csv_text_fields(F.col("__clean")))
    )


def csv_landing_to_topic(
    spark: SparkSession,
    root: str,
    topic: Topic,
    out_dir: str,
    checkpoint: str,
    preview_rows: int = 20,
    until_caught_up: bool = True,
):
    """Publish every typed line of landed CSV files as one JSON message.

    Per micro-batch (the batch is read once and persisted):

    * lines with a null ``TRX_ID`` or ``TRX_AMOUNT`` go to ``out_dir/quarantine``;
    * the rest are published to ``topic`` as unkeyed JSON objects of the eight
      fields (nulls omitted) and recorded with ``(source, line_no, value)`` in
      ``out_dir/published``;
    * every fully read file is logged with its line count in ``out_dir/completed``;
    * the first rows are shown on standard output.

    Each output is written to the partition of its batch id, so a retried
    batch replaces its own output; the checkpoint keeps restarts from
    publishing a line twice (on Kafka, a batch that failed after publishing is
    published again).
    """
    ensure_apart(root, out_dir, checkpoint, *([topic.folder] if topic.folder else []))
    lines = placed_line_stream(spark, root, "*.csv")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = numbered_lines(batch).persist()
        try:
            batch.groupBy("source").agg(F.count(F.lit(1)).alias("n_lines")).write.mode("overwrite").parquet(
                f"{out_dir}/completed/batch_id={batch_id}"
            )
            typed = typed_csv_lines(batch)
            ok = F.col("TRX_ID").isNotNull() & F.col("TRX_AMOUNT").isNotNull()
            batch.join(typed.where(~ok).select("source", "line_no"), ["source", "line_no"]).write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            messages = typed.where(ok).select(
                "source", "line_no", F.to_json(F.struct(*WIRE_FIELDS)).alias("value")
            ).persist()
            messages.write.mode("overwrite").parquet(f"{out_dir}/published/batch_id={batch_id}")
            records = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
            publish(records, topic, f"{stream_writer(batch)}-{batch_id}")
            messages.show(preview_rows, truncate=False)
            messages.unpersist()
        finally:
            batch.unpersist()

    run(lines.writeStream.foreachBatch(write), checkpoint, until_caught_up)
    return _read_log(spark, f"{out_dir}/published", ["source", "line_no", "value"], "source string, line_no bigint, value string")
