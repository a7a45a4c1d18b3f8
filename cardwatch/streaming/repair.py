"""Repairing the keyed index after the scoring job has missed a part of the topic."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import epoch_ms_to_datetime
from cardwatch.operators.model import model_features
from cardwatch.operators.scored import current_documents
from cardwatch.sources.keyed import KeyedTable
from cardwatch.sources.messages import decode_message, with_quarantine_reason
from cardwatch.streaming.scoring import read_index, score_decoded, scorable

COMPARED = ["TRX_DATETIME", "CLIENT_ID", "TERMINAL_ID", "TRX_AMOUNT", "TRX_SECONDS", "ON_NIGHT", "ingest_ts"]


def repair_index(messages: DataFrame, model: PipelineModel, index: KeyedTable, work: str) -> DataFrame:
    """Score the transactions that ``index`` lacks or holds outdated, and write only these to it.

    ``messages`` is the topic as retained, with the order columns of ``index``. The newest message
    of each transaction that can be scored says what the index should hold. Returns the
    repaired transactions with ``state`` ('missing' or 'stale'), their amount and the one
    the index had. These are stored below ``work``, a new folder for each repair,
    before the index changes; a second repair finds nothing.
    """
    decoded = decode_message(messages, keep=[*index.order, "value"])
    good = with_quarantine_reason(decoded, [name.upper() for name in model_features(model)]).where("reason is null")
    newest = current_documents(scorable(good.drop("reason", "value"), model), "TRX_ID", index.order)
    held = read_index(messages.sparkSession, index).select("TRX_ID", F.struct(*COMPARED).alias("held"))
    shown = {"TRX_DATETIME": epoch_ms_to_datetime("TRX_DATETIME"), "ingest_ts": F.col("at_timestamp")}
    wanted = F.struct(*[shown.get(name, F.col(name)).alias(name) for name in COMPARED])
    state = F.when(F.col("held").isNull(), "missing").when(~wanted.eqNullSafe(F.col("held")), "stale")
    gaps = newest.join(held, "TRX_ID", "left").withColumn("state", state).where(F.col("state").isNotNull())
    gaps.withColumn("indexed_amount", F.col("held.TRX_AMOUNT")).drop("held").write.parquet(f"{work}/repaired")
    gaps = messages.sparkSession.read.parquet(f"{work}/repaired")
    if not gaps.isEmpty():
        index.write_batch(score_decoded(gaps, model, keep=index.order), 0, f"repair-{work.rstrip('/').rsplit('/', 1)[-1]}")
    return gaps.select("TRX_ID", "state", "TRX_AMOUNT", "indexed_amount")
