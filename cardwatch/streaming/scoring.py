"""Scoring the payments stream and keeping the newest scored row per transaction.

Scoring is stateless: each micro-batch is decoded, split into scorable rows and
a quarantine, scored by the model fitted before the stream started and written
to the keyed index.  The model is never refitted during the stream, so the
streamed result equals scoring the same rows as one batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.time import epoch_ms_to_datetime
from cardwatch.operators.model import model_features, score
from cardwatch.operators.payments import batch_summary
from cardwatch.sources.keyed import KeyedTable, stream_writer
from cardwatch.sources.messages import decode_message, with_quarantine_reason
from cardwatch.streaming.runner import run

SCORED_OUTPUT = [
    "TRX_ID",
    "TRX_DATETIME",
    "CLIENT_ID",
    "TERMINAL_ID",
    "TRX_AMOUNT",
    "TRX_SECONDS",
    "ON_NIGHT",
    "ingest_ts",
    "prediction",
]
SUMMARISED = ["TRX_AMOUNT", "TRX_SECONDS", "ON_NIGHT", "prediction"]

# Layout of an index that holds nothing yet.
EMPTY_INDEX = (
    "TRX_ID long, TRX_DATETIME string, CLIENT_ID long, TERMINAL_ID long, TRX_AMOUNT double, "
    "TRX_SECONDS int, ON_NIGHT int, ingest_ts timestamp, prediction double"
)


def _feature_names(model: PipelineModel) -> list[str]:
    return [f.upper() for f in model_features(model)]


def scorable(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Decoded rows with a key and every model feature present."""
    ok = F.col("TRX_ID").isNotNull()
    for f in _feature_names(model):
        ok = ok & F.col(f).isNotNull()
    return decoded.where(ok)


def score_decoded(decoded: DataFrame, model: PipelineModel, keep: list[str] | None = None) -> DataFrame:
    """Score decoded messages into the index layout (plus the ``keep`` columns)."""
    keep = keep or []
    scored = score(model, scorable(decoded, model))
    return scored.select(
        *keep,
        "TRX_ID",
        epoch_ms_to_datetime("TRX_DATETIME").alias("TRX_DATETIME"),
        "CLIENT_ID",
        "TERMINAL_ID",
        "TRX_AMOUNT",
        "TRX_SECONDS",
        "ON_NIGHT",
        F.col("at_timestamp").alias("ingest_ts"),
        "prediction",
    )


def stream_score(messages: DataFrame, model: PipelineModel, sink: str, checkpoint: str) -> DataFrame:
    """Score every decodable message of a stream into a Parquet sink; returns the sink."""
    decoded = decode_message(messages, keep=["msg_offset"])
    scored = score_decoded(decoded, model, keep=["msg_offset"])
    run(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return messages.sparkSession.read.schema(scored.schema).parquet(sink)


def microbatch_upsert(decoded: DataFrame, table: KeyedTable, checkpoint: str, until_caught_up: bool = True):
    """Hand each non-empty micro-batch to the keyed write; empty batches write nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.write_batch(batch, batch_id, stream_writer(batch))

    rows = decoded.where(F.col(table.key).isNotNull())
    return run(rows.writeStream.foreachBatch(write), checkpoint, until_caught_up)


def score_to_index(
    messages: DataFrame,
    model: PipelineModel,
    index: KeyedTable,
    quarantine: str,
    checkpoint: str,
    until_caught_up: bool = True,
    preview_rows: int = 0,
    summaries: str | None = None,
    observe: Callable[[DataFrame, DataFrame, str], None] | None = None,
    carry: list[str] | None = None,
):
    """Decode, quarantine, score and upsert each micro-batch of topic messages.

    The index is keyed by ``TRX_ID`` and ordered by columns of ``messages``, so the
    row of a transaction's latest message wins whatever order batches arrive in:
    ``msg_offset`` for one partition, ``MESSAGE_ORDER`` for a topic with several.
    Undecodable or incomplete messages go to ``quarantine`` with their raw value.

    The first ``preview_rows`` scored rows of each batch are printed, and with
    ``summaries`` the statistics of each batch are stored below that folder. ``observe``
    gets each batch's decoded rows, its scored rows with their probability, and the name
    of a folder that a repeated batch has again; both hold the ``carry`` columns of the messages.
    """
    carry = carry or []
    features = _feature_names(model)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            part = f"writer={stream_writer(batch)}/batch_id={batch_id}"
            decoded = decode_message(batch, keep=[*index.order, *carry, "value"])
            flagged = with_quarantine_reason(decoded, features).persist()
            bad = flagged.where(F.col("reason").isNotNull()).select(*index.order, "value", "reason")
            bad.write.mode("overwrite").parquet(f"{quarantine}/{part}")
            good = flagged.where(F.col("reason").isNull()).drop("reason", "value")
            scored = score_decoded(good, model, keep=index.order)
            index.write_batch(scored, batch_id, stream_writer(batch))
            if observe:
                observe(good, score_decoded(good, model, keep=[*index.order, *carry, "probability"]), part)
            if preview_rows:
                scored.select(*SCORED_OUTPUT).show(preview_rows, truncate=False)
            if summaries:
                batch_summary(scored, SUMMARISED).write.mode("overwrite").parquet(f"{summaries}/{part}")
            flagged.unpersist()
        finally:
            batch.unpersist()

    return run(messages.writeStream.foreachBatch(write), checkpoint, until_caught_up)


def read_index(spark: SparkSession, index: KeyedTable) -> DataFrame:
    """The current scored row per transaction, in the index layout; no rows before the first write."""
    if not index.exists():
        return spark.createDataFrame([], EMPTY_INDEX)
    return index.current().select(*SCORED_OUTPUT)


# Layout of landed message files: one JSON object per line.
LANDED_MESSAGE_SCHEMA = "msg_offset bigint, broker_ts timestamp, value string"


def landed_message_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of message records from JSON-Lines delivery files below ``landing``."""
    return spark.readStream.option("recursiveFileLookup", True).schema(LANDED_MESSAGE_SCHEMA).json(landing)


def daily_incremental_run(
    spark: SparkSession, landing: str, model: PipelineModel, index: KeyedTable, quarantine: str, checkpoint: str
) -> DataFrame:
    """Process every delivery file not processed yet, then stop.

    The checkpoint remembers processed files, so a second run adds nothing and
    a run with no new file changes nothing; re-sent transactions replace their
    earlier rows in the keyed index (newest message offset wins).
    """
    score_to_index(landed_message_stream(spark, landing), model, index, quarantine, checkpoint, until_caught_up=True)
    return read_index(spark, index)
