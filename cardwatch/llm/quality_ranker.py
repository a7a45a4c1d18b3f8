"""Text quality learnt from preferences: a Bradley-Terry ranking over pairs of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cardwatch.llm.ranks import around_rank
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import cut_words, text_blocks

#: Most Newton steps of the fit, and the steps of the score by which labelled documents are summed.
ROUNDS, STEPS, STEP_WIDTH = 25, 256, 0.25
#: Score at the quantile below which labelled documents count as bad.
THRESHOLD = 0.3

_CLASSES = [range(65, 91), range(97, 123), range(48, 58), b"!?", b"|", b"#$%&*+<=>@^_`{}~\\[]", b".,;:'\"()-/", b"\n", range(128, 256)]
_CLASS = np.zeros((len(_CLASSES), 256), dtype=bool)
for _row, _codes in zip(_CLASS, _CLASSES, strict=True):
    _row[list(_codes)] = True
FEATURES = len(_CLASSES) + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of kinds of characters and of repeated words."""
    found = [np.zeros((0, FEATURES))]
    for _, _, data, offsets in text_blocks(texts):
        words = cut_words(data, offsets)
        size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
        shares = []
        for row in _CLASS:
            total = np.concatenate([[0], np.cumsum(row[data])])
            shares.append(np.diff(total[offsets]) / size)
        text, number = words.text, len(offsets) - 1
        repeated = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        keys = np.sort(text.astype(np.uint64) << np.uint64(48) | words.hashes >> np.uint64(16))
        again = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(48)).astype(np.int64), minlength=number)
        letters = np.concatenate([[0], np.cumsum(_CLASS[0][data] | _CLASS[1][data] | _CLASS[8][data])])
        wordless = np.bincount(text[letters[words.end] == letters[words.start]], minlength=number)
        upper = np.concatenate([[0], np.cumsum(_CLASS[0][data])])
        shouted = np.bincount(text[upper[words.end] - upper[words.start] > 1], minlength=number)
        symbols = np.concatenate([[0], np.cumsum(_CLASS[5][data] | _CLASS[3][data] | _CLASS[4][data])])
        marked = np.bincount(text[symbols[words.end] > symbols[words.start]], minlength=number)
        more = [
            np.bincount(text[1:][repeated], minlength=number) / count,
            again / count,
            wordless / count,
            shouted / count,
            marked / count,
            np.log1p(words.counts),
            size / count / 10,
            words.counts == 0,
        ]
        found.append(np.column_stack([*shares, *more]))
    return np.concatenate(found)


class PreferenceRanking:
    """Weights whose score difference is the log-odds that one document is preferred.

    Every good document is preferred to every bad one. Their pairs are never listed: all
    documents are summed by label and steps of their score, and pairs of steps stand for the
    pairs of documents in them.
    """

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.scale = mean, np.where(spread > 1e-9, spread, np.inf)
        self.weights, self.limit = np.zeros(len(mean)), -1.0

    @classmethod
    def fit(cls, labelled: DataFrame) -> PreferenceRanking:
        """Learn from all rows of ``labelled`` (``x``, the features, and ``good``)."""
        places = [F.col("x")[i] for i in range(FEATURES)]
        measures = [F.count("*"), F.count_if("good"), *map(F.avg, places), *map(F.stddev_pop, places)]
        count, good, *moments = labelled.agg(*(m.alias(f"m{i}") for i, m in enumerate(measures))).first()
        if not 0 < good < count:
            return cls(np.zeros(FEATURES), np.zeros(FEATURES))
        ranking = cls(*np.array(moments).reshape(2, FEATURES))
        for _ in range(ROUNDS):
            step = ranking._step(_summed(labelled, ranking.sums, 2 * STEPS * (1 + FEATURES + FEATURES**2)))
            ranking.weights += step
            if np.abs(step).max() < 1e-3:
                break
        # as many documents lie below the limit as are bad
        under, above = around_rank(labelled.mapInArrow(ranking._margins, "margin double"), count - good)
        ranking.limit = under + (above - under) * good / count
        return ranking

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -6, 6)

    def _margins(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(self._scaled(_matrix(batch)) @ self.weights)], names=["margin"])

    def sums(self, features: np.ndarray, good: np.ndarray) -> np.ndarray:
        """By label and step of the score: the number of rows, the sums of their features and of those' products."""
        values = self._scaled(features)
        step = np.clip(np.floor(values @ self.weights / STEP_WIDTH) + STEPS // 2, 0, STEPS - 1).astype(np.int64) + STEPS * good
        order = np.argsort(step, kind="stable")
        values, step = values[order], step[order]
        first = np.flatnonzero(np.diff(step, prepend=-1))
        products = (values[:, :, None] * values[:, None, :]).reshape(len(values), -1)
        rows = np.column_stack([np.ones(len(values)), values, products])
        found = np.zeros((2 * STEPS, rows.shape[1]))
        found[step[first]] = np.add.reduceat(rows, first)
        return found.ravel()

    def _step(self, sums: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
        """Newton's step on the mean logistic loss of all pairs."""
        worse, better = (part[part[:, 0] > 0] for part in sums.reshape(2, STEPS, -1))
        (bad, bad_sums, bad_products), (good, good_sums, good_products) = (
            (part[:, 0], part[:, 1 : 1 + FEATURES], part[:, 1 + FEATURES :]) for part in (worse, better)
        )
        ahead = (good_sums @ self.weights / good)[:, None] - bad_sums @ self.weights / bad
        wrong = 1 / (1 + np.exp(np.clip(ahead, -50, 50)))
        unsure, pairs = wrong * (1 - wrong), good.sum() * bad.sum()
        slope = (good_sums.T @ (wrong @ bad) - bad_sums.T @ (good @ wrong)) / pairs - penalty * self.weights
        own = ((unsure @ bad) @ good_products + (good @ unsure) @ bad_products).reshape(FEATURES, FEATURES)
        crossed = good_sums.T @ unsure @ bad_sums
        return np.linalg.solve((own - crossed - crossed.T) / pairs + penalty * np.eye(FEATURES), slope)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, ``THRESHOLD`` at the limit between bad and good."""
        odds = self._scaled(features) @ self.weights - self.limit + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, FEATURES)


def _summed(labelled: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure(features, good)``, an array of ``size`` numbers, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += measure(_matrix(batch), batch.column("good").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = labelled.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
    return parts.treeAggregate(np.zeros(size), np.add, np.add)


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``: how likely a document is of label 1, from 0 to 1.

    ``documents`` has ``doc_id`` and ``text``; all its columns stay, but for one named
    ``score``. ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other labels are left
    out. Only the text makes the score, and a null text counts as empty. Without labels
    of both kinds every document gets the same score above the threshold.

    The ranking and its limit come from all labelled documents. Only their features are
    shuffled and stored, never their texts.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_features(batch.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * FEATURES), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], names=["doc_id", "x"])

    shape = StructType([documents.schema["doc_id"], StructField("x", ArrayType(DoubleType()))])
    measured = documents.select("doc_id", "text").mapInArrow(measure, shape)
    labelled = measured.join(usable.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id").select("x", "good")
    ranking = PreferenceRanking.fit(Scratch(spark, "quality").keep(labelled))
    documents = documents.drop("score")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(ranking.score(text_features(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    return documents.mapInArrow(rate, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def run_scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(spark, documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
