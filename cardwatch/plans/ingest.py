"""Ingesting landed deliveries and fanning typed events out to several sinks."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.columns import with_ingest_time
from cardwatch.plans.landed_jobs import REASSEMBLED_RECORDS_SQL, TYPED_FIELD_SQL, lenient_sql
from cardwatch.plans.tables import table
from cardwatch.schemas import WIRE_FIELDS
from cardwatch.session import fresh_folder
from cardwatch.sources.files import append_csv_archive, read_csv_archive
from cardwatch.sources.landed import landed_records, split_typable
from cardwatch.sources.parallel import spread
from cardwatch.sources.topic import Topic, publish_json, read_published

TYPED_COLUMNS = ["source", "record_no", *WIRE_FIELDS, "ingest_ts"]


def ingest_landed_deliveries(
    lines: DataFrame, out_dir: str, clock: Column | None = None, delivery: str = "landed"
) -> dict[str, str]:
    """Type every landed record, archive the typed rows and quarantine the rest.

    Writes ``typed`` (Parquet), ``quarantine`` (source, record_no, raw text)
    and ``archive`` (headerless CSV of the eight wire fields, apart from any
    landing folder) below ``out_dir``; returns the paths.  Records are parsed
    once: the typed table is written first and the archive is made from it.
    The tables hold the last ``delivery``, the archive all of them; ingesting one
    again replaces its lines there.
    """
    # parse once: both the typed rows and the quarantine read the persisted records
    records = with_ingest_time(landed_records(lines), clock).persist()
    typed, bad = split_typable(records)
    paths = {k: f"{out_dir}/{k}" for k in ("typed", "quarantine", "archive")}
    try:
        typed.select(*TYPED_COLUMNS).write.mode("overwrite").parquet(paths["typed"])
        bad.write.mode("overwrite").parquet(paths["quarantine"])
    finally:
        records.unpersist()
    spark = lines.sparkSession
    append_csv_archive(spark.read.parquet(paths["typed"]), paths["archive"], delivery)
    return paths


def run_ingest_landed_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every landed delivery, read back from the written table."""
    out_dir = out_dir or fresh_folder(spark, "ingest")
    paths = ingest_landed_deliveries(spread(table(spark, tables_dir, "landed_lines")), out_dir)
    return spark.read.parquet(paths["typed"])


def multi_sink_fanout(typed: DataFrame, archive: str, topic: Topic) -> DataFrame:
    """Send every typed event to the CSV archive, the topic and standard output.

    The input is materialised once (persisted) and each sink reads that copy.
    Returns ``(sink, TRX_ID, n)``: copies of each id found in each sink.
    """

    def print_rows(batches):
        # runs on the executors: each task prints its rows and reports what it printed
        import pandas as pd

        for batch in batches:
            for line in batch["__line"]:
                sys.stdout.write(line + "\n")
            sys.stdout.flush()
            yield pd.DataFrame({"TRX_ID": batch["TRX_ID"], "n": 1})

    typed = typed.persist()
    try:
        append_csv_archive(typed, archive)
        publish_json(typed, topic)
        printed = typed.select(
            "TRX_ID", F.to_json(F.struct(*WIRE_FIELDS)).alias("__line")
        ).mapInPandas(print_rows, "TRX_ID bigint, n long")
        printed_counts = printed.groupBy("TRX_ID").agg(F.sum("n").alias("n"))
        printed_path = f"{archive}-printed"
        printed_counts.write.mode("overwrite").parquet(printed_path)
    finally:
        typed.unpersist()
    spark = typed.sparkSession
    csv_counts = read_csv_archive(spark, archive).groupBy("TRX_ID").count().withColumnRenamed("count", "n")
    topic_rows = read_published(spark, topic).select(F.get_json_object("value", "$.TRX_ID").cast("bigint").alias("TRX_ID"))
    topic_counts = topic_rows.groupBy("TRX_ID").count().withColumnRenamed("count", "n")
    out = (
        csv_counts.select(F.lit("csv").alias("sink"), "TRX_ID", "n")
        .unionByName(topic_counts.select(F.lit("topic").alias("sink"), "TRX_ID", "n"))
        .unionByName(spark.read.parquet(printed_path).select(F.lit("stdout").alias("sink"), "TRX_ID", "n"))
    )
    return out.select("sink", "TRX_ID", F.col("n").cast("long").alias("n"))


def run_multi_sink_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest landed deliveries, then fan the typed rows out to archive, topic and stdout."""
    out_dir = out_dir or fresh_folder(spark, "fanout")
    paths = ingest_landed_deliveries(spread(table(spark, tables_dir, "landed_lines")), f"{out_dir}/ingest")
    typed = spark.read.parquet(paths["typed"])
    return multi_sink_fanout(typed, f"{out_dir}/archive", Topic(folder=f"{out_dir}/topic"))


# Expected-result SQL (DuckDB) for the typed rows, all columns but the ingest time.
def _typed_delivery_records_sql() -> str:
    wire = [name for name, _, _ in TYPED_FIELD_SQL]
    clean = "regexp_replace(regexp_replace({x}, '^' || chr(65279), ''), '\\s+$', '')"
    json_field = "COALESCE(json_extract_string({o}, '$.\"{k}\"'), json_extract_string({o}, '$.\"V{i}\"'))"
    csv_field = "nullif(string_split(" + clean + ", ',')[{j}], '')"

    def typed_json(obj: str) -> str:
        return ", ".join(lenient_sql(json_field.format(o=obj, k=k, i=i), k) + f" AS {k}" for i, k in enumerate(wire))

    def typed_either(obj: str, text: str) -> str:
        return ", ".join(
            f"CASE WHEN {obj} IS NOT NULL THEN {lenient_sql(json_field.format(o=obj, k=k, i=i), k)} "
            f"ELSE {lenient_sql(csv_field.format(x=text, j=i + 1), k)} END AS {k}"
            for i, k in enumerate(wire)
        )

    text_records = REASSEMBLED_RECORDS_SQL.replace("FROM landed_lines", "FROM landed_lines WHERE ends_with(source, '.txt')")
    return f"""
WITH jl AS (
  SELECT source, line_no,
         CASE WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'ARRAY' THEN line END AS arr
  FROM landed_lines WHERE ends_with(source, '.json')
), jn AS (
  SELECT *, CASE WHEN arr IS NULL THEN 1 ELSE CAST(json_array_length(arr) AS BIGINT) END AS n FROM jl
), ju AS (
  SELECT *, sum(n) OVER (PARTITION BY source ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS upto FROM jn
), je AS (
  SELECT source, upto - n + i + 1 AS record_no, json_extract(arr, '$[' || i || ']') AS el
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM ju WHERE arr IS NOT NULL)
), tr AS ({text_records}),
tt AS (
  SELECT source, record_no, message,
         CASE WHEN json_type(CASE WHEN json_valid(message) THEN message END) = 'OBJECT' THEN message END AS obj
  FROM tr
), cl AS (
  SELECT source, line_no, {clean.format(x="line")} AS t FROM landed_lines WHERE ends_with(source, '.csv')
), cn AS (
  SELECT *, sum(CASE WHEN t <> '' THEN 1 ELSE 0 END) OVER (PARTITION BY source ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS record_no
  FROM cl
), typed AS (
  SELECT source, CAST(record_no AS BIGINT) AS record_no, {typed_json("el")} FROM je
  UNION ALL
  SELECT source, CAST(upto AS BIGINT), {", ".join(f"NULL AS {k}" for k in wire)} FROM ju WHERE arr IS NULL
  UNION ALL
  SELECT source, record_no, {typed_either("obj", "message")} FROM tt
  UNION ALL
  SELECT source, CAST(record_no AS BIGINT), {typed_either("NULL", "t")} FROM cn WHERE t <> ''
)
SELECT * FROM typed
"""


DELIVERY_RECORDS_SQL = _typed_delivery_records_sql()
TYPED_DELIVERY_RECORDS_SQL = f"SELECT * FROM ({DELIVERY_RECORDS_SQL}) WHERE TRX_ID IS NOT NULL AND TRX_AMOUNT IS NOT NULL"
