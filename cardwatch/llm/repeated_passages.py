"""Remove passages that an earlier document has already.

A window of so many words repeats if another document has the same words in a row.
Windows are far too many to compare them all, so each text first names anchors: short
word runs chosen by their content alone, at least one in every window. Only windows of
texts that share an anchor are compared, by hash, in one sorted stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardwatch.llm.links import shared_keys
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import Words, cut_words, text_blocks, window_hashes, window_starts


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of runs of half a window such that every window holds one.

    Of the runs in a window, the one with the smallest hash is an anchor, so equal
    windows have equal anchors.
    """
    run = max(1, window // 2)
    inside = window - run + 1
    starts = window_starts(words, window)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = window_hashes(words.hashes, run) | np.uint64(1)
    smallest = np.zeros(len(hashes) + inside - 1, np.uint64)
    smallest[starts + inside - 1] = _sliding(hashes, inside, np.minimum)[starts]
    # a run is an anchor if the largest of the minima around it is its own hash
    reached = _sliding(smallest, inside, np.maximum)
    chosen = np.flatnonzero(reached == hashes)
    return chosen, hashes[chosen]


def remove_repeats(
    spark: SparkSession, documents: DataFrame, window: int = 50, keep_untouched: bool = False
) -> DataFrame:
    """Cut out words covered by a ``window`` of words that also starts in a smaller ``doc_id``.

    Words are runs without ASCII white space, compared unchanged. ``documents`` needs
    ``doc_id`` and ``text``; all columns stay, ``text`` becomes the kept words joined by
    one space, and ``n_words`` and ``n_removed`` are added. With ``keep_untouched`` a text
    that loses nothing stays as it is, white space and all. A null text has no words and
    becomes empty; documents shorter than the window are kept whole. Windows are judged
    on the input, so what one document loses doesn't save another. Documents that share
    a doc_id don't cut each other.

    Windows are compared by 64-bit hashes, whole texts by their MD5.
    """
    scratch = Scratch(spark, "repeats")
    content = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), content.alias("content"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                words = cut_words(data, offsets, lower=False)
                place, keys = anchors(words, window)
                bounds = np.searchsorted(place, words.first).astype(np.int32)
                own = batch.slice(low, high - low)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("content"), found], names=["doc_id", "content", "anchors"]
                )

    anchored = scratch.keep(texts.mapInArrow(find_anchors, "doc_id long, content binary, anchors array<long>"))
    anchored = anchored.where(F.size("anchors") > 0)
    # of equal texts only the first can be the earliest holder of a window
    first = anchored.groupBy("content").agg(F.min("doc_id").alias("first"))
    owners = anchored.join(first, "content").where(F.col("doc_id") == F.col("first")).dropDuplicates(["doc_id", "content"])
    shared = shared_keys(owners.select(F.explode("anchors").alias("key"), F.col("doc_id").alias("node")))
    shared = scratch.keep(shared.groupBy(F.col("node").alias("doc_id")).agg(F.collect_set("key").alias("shared")))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                words = cut_words(data, offsets, lower=False)
                own = batch.slice(low, high - low)
                place, keys = anchors(words, window)
                text = np.searchsorted(words.first, place, side="right") - 1
                wanted = np.zeros(len(place), bool)
                bounds = np.searchsorted(text, np.arange(high - low + 1))
                for i, known in enumerate(own.column("shared")):
                    wanted[bounds[i] : bounds[i + 1]] = np.isin(
                        keys[bounds[i] : bounds[i + 1]].view(np.int64), known.values.to_numpy()
                    )
                # windows that hold a shared anchor
                near = np.zeros(len(words.hashes) + 1, np.int64)
                reach = window - max(1, window // 2)
                np.add.at(near, np.maximum(place[wanted] - reach, 0), 1)
                np.add.at(near, place[wanted] + 1, -1)
                starts = window_starts(words, window)
                starts = starts[np.cumsum(near)[starts] > 0]
                text = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window_hashes(words.hashes, window)[starts].view(np.int64)),
                        own.column("doc_id").take(pa.array(text)),
                        pa.array((starts - words.first[text]).astype(np.int32)),
                    ],
                    names=["key", "doc_id", "start"],
                )

    candidates = texts.join(first, "content").where(F.col("doc_id") == F.col("first")).join(shared, "doc_id")
    windows = candidates.select("doc_id", "text", "shared").mapInArrow(hash_windows, "key long, doc_id long, start int")
    repeated = windows.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_later, "doc_id long, start int")
    repeats = scratch.keep(repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    fields = [*documents.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]
    fields = [StructField("text", StringType()) if f.name == "text" else f for f in fields]
    names = [f.name for f in fields]
    assert len(set(names)) == len(names), "n_words and n_removed are added here"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, starts, copy in zip(*(batch.column(n) for n in ("text", "_starts", "_copy")), strict=True):
                words = (text.as_py() or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                if copy.as_py() and len(words) >= window:
                    covered[0] = 1
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + window, -1)
                gone = np.cumsum(covered[:-1]) > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept = [word for word, cut in zip(words, gone.tolist(), strict=True) if not cut] if removed[-1] else words
                whole = keep_untouched and not removed[-1]
                texts.append(text.as_py() if whole else b" ".join(kept).decode())
            new = {"text": pa.array(texts, pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)

    starts = first.join(repeats.withColumnRenamed("doc_id", "first"), "first", "left").select(
        F.col("content").alias("_content"), F.col("first").alias("_first"), F.col("starts").alias("_starts")
    )
    told = documents.withColumn("_content", content).join(starts, "_content", "left")
    told = told.withColumn("_copy", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)))
    return told.drop("_content", "_first").mapInArrow(cut, StructType(fields))


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by hash and document, those that a smaller document has too."""
    last_key = first_doc = None
    for batch in batches:
        keys, docs = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        if not len(keys):
            continue
        begins = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
        owner = np.append(docs[begins], first_doc if first_doc is not None else 0)[np.cumsum(begins) - 1]
        later = docs > owner
        last_key, first_doc = keys[-1], owner[-1]
        yield batch.select(["doc_id", "start"]).filter(pa.array(later))


def run_unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 words that earlier ones have."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(spark, documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
