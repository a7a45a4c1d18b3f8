"""Find passwords, keys and tokens in texts, by patterns and by a small character network.

Patterns find secrets whose look or name gives them away. Every other long run of key
characters is a candidate; a convolutional network that learnt from labelled findings
judges it by its characters and those around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.ranks import around_rank
from cardwatch.llm.scratch import Scratch

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "learned"]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
ASSIGNED_LETTERS = 6

#: Characters before, of and after a candidate that the network sees.
BEFORE, INSIDE, AFTER = 24, 48, 8
#: Findings that one task learns from; more of them are spread over more tasks.
SHARD_FINDINGS = 16_384
#: Share of held-out labelled secrets that must score above the threshold.
RECALL = 0.98

_CHARS = 97  # nothing, printable ASCII, anything else
_SPAN = "struct<kind: int, start: int, end: int>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets that patterns find, as (kind, start, end) in order."""
    found = [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LETTERS]
    found += [(kind, *m.span()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda span: (span[1], span[0]))


def window(text: str, start: int, end: int) -> bytes:
    """Character codes around and in a candidate, each part in its own place."""
    parts = [
        text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"),
        text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"),
        text[end : end + AFTER].ljust(AFTER, "\0"),
    ]
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 31, 96)).astype(np.uint8).tobytes()


class CharacterNetwork:
    """Filters over five characters, the strongest answer of each inside and around, and a logistic output."""

    REACH, FILTERS = 5, 24

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.taps = rng.normal(0, 0.3, (self.REACH, _CHARS, self.FILTERS)).astype(np.float32)
        self.bias = np.zeros(self.FILTERS, np.float32)
        self.weights = rng.normal(0, 0.3, 2 * self.FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.0

    def _answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest filter answers inside and outside the candidate, and their places."""
        length = codes.shape[1] - self.REACH + 1
        found = np.repeat(self.bias[None, None], length, axis=1) + sum(
            self.taps[i][codes[:, i : i + length]] for i in range(self.REACH)
        )
        inside = slice(BEFORE, BEFORE + INSIDE - self.REACH + 1)
        outside = found.copy()
        outside[:, inside] = -np.inf
        places = np.concatenate([found[:, inside].argmax(axis=1) + BEFORE, outside.argmax(axis=1)], axis=1)
        rows, filters = np.arange(len(codes))[:, None], np.tile(np.arange(self.FILTERS), 2)
        return np.maximum(found[rows, places, filters], 0), places

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._answers(codes[i : i + 1024])[0] @ self.weights + self.offset for i in range(0, len(codes), 1024)]
        return np.concatenate(parts).astype(np.float64) if parts else np.zeros(0)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(codes) + self.shift, -500, 500)))

    def _parameters(self) -> list[np.ndarray]:
        return [self.taps, self.bias, self.weights, self.offset]

    def fit(self, windows: DataFrame, count: int, secrets: int, epochs: int = 12) -> None:
        """Minimise the logistic loss over all ``windows``, both labels weighing the same.

        In each epoch every task goes on from the shared state over its own rows; the mean of
        what the tasks reach, by their numbers of rows, is the next shared state.
        """
        parameters = self._parameters()
        state = [np.zeros_like(p) for _ in range(2) for p in parameters]
        weight, steps = (0.5 * count / (count - secrets), 0.5 * count / secrets), 0
        size = 3 * sum(p.size for p in parameters) + 2

        for epoch in range(epochs):

            def run(batches: Iterator[pa.RecordBatch], seed=(6, epoch), first=steps) -> Iterator[pa.RecordBatch]:
                rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
                step, rows = first, 0
                for batch in batches:
                    rows += batch.num_rows
                    step = self._descend(_codes(batch.column("window")), _truth(batch), weight, state, step, rng)
                reached = np.concatenate([*(p.ravel() for p in (*self._parameters(), *state)), [step, 1]], dtype=np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([(rows * reached).tobytes()])], names=["sums"])

            reached = windows.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
            total = reached.treeAggregate(np.zeros(size), np.add, np.add)
            mean, low = total / total[-1], 0
            for p in (*parameters, *state):
                p[...] = mean[low : low + p.size].reshape(p.shape)
                low += p.size
            steps = int(np.ceil(mean[-2]))

    def _descend(self, codes, labels, weight, state, step: int, rng, size: int = 128, rate: float = 0.01) -> int:
        """Adam's steps over ``codes`` in random order; half of the windows lose their surroundings."""
        parameters, filters = self._parameters(), np.tile(np.arange(self.FILTERS), 2)
        order = rng.permutation(len(codes))
        for low in range(0, len(order), size):
            own = order[low : low + size]
            seen = codes[own].copy()
            alone = rng.random(len(own)) < 0.5
            seen[alone, :BEFORE] = 0
            seen[alone, BEFORE + INSIDE :] = 0
            answers, places = self._answers(seen)
            chance = 1 / (1 + np.exp(-np.clip(answers @ self.weights + self.offset, -30, 30)))
            error = ((chance - labels[own]) * np.where(labels[own], weight[1], weight[0]) / len(own)).astype(np.float32)
            back = error[:, None] * self.weights * (answers > 0)
            taps, bias = np.zeros_like(self.taps), np.zeros_like(self.bias)
            np.add.at(bias, np.broadcast_to(filters, back.shape), back)
            for i in range(self.REACH):
                np.add.at(taps[i], (np.take_along_axis(seen, places + i, axis=1), np.broadcast_to(filters, back.shape)), back)
            step += 1
            slopes = (taps, bias, answers.T @ error, error.sum(keepdims=True))
            for p, g, m, v in zip(parameters, slopes, state[:4], state[4:], strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return step

    def calibrate(self, windows: DataFrame, count: int, secrets: int, recall: float) -> None:
        """Scale the output to probabilities, then take the highest threshold that keeps the recall.

        All ``windows`` take part; only sums over them reach the driver.
        """

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                logits = pa.array(self.logits(_codes(batch.column("window"))))
                yield pa.RecordBatch.from_arrays([logits, batch.column("secret")], names=["logit", "secret"])

        judged = windows.mapInArrow(judge, "logit double, secret boolean").persist()
        # labels a little away from 0 and 1 keep the scale finite where both sides are apart
        aim = F.when(F.col("secret"), (secrets + 1) / (secrets + 2)).otherwise(1 / (count - secrets + 2))
        found = np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + F.exp(-(F.col("logit") * float(found[0]) + float(found[1]))))
            rows = judged.select("logit", (chance - aim).alias("error"), (chance * (1 - chance)).alias("unsure"))
            sums = rows.selectExpr("sum(error * logit)", "sum(error)", "sum(unsure * logit * logit)", "sum(unsure * logit)", "sum(unsure)").first()
            slope = np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + 1e-6 * np.eye(2)
            step = np.clip(np.linalg.solve(slope, np.array(sums[:2])), -1, 1)
            found = found - step
            if np.abs(step).max() < 1e-4:
                break
        self.scale, self.shift = max(found[0], 1e-3), found[1]
        _, lowest = around_rank(judged.where("secret").select("logit"), int((1 - recall) * secrets))
        judged.unpersist()
        self.threshold = float(1 / (1 + np.exp(-np.clip(self.scale * lowest + self.shift, -500, 500))))


def _codes(windows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(len(windows), BEFORE + INSIDE + AFTER)


def _truth(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("secret").to_numpy(zero_copy_only=False).astype(bool)


def train(scratch: Scratch, findings: DataFrame, recall: float = RECALL) -> CharacterNetwork | None:
    """A network fitted on all ``findings`` (``window``, ``secret``), or none without both labels.

    Equal findings count once. A quarter of them, drawn by a hash, only sets the threshold.
    """
    different = scratch.keep(findings.select("window", "secret").dropna().distinct())
    mixed = F.xxhash64("window")
    held_out = F.pmod(F.shiftright(mixed, 20), F.lit(4)) == 3
    counts = {r.held_out: r for r in different.groupBy(held_out.alias("held_out")).agg(F.count("*").alias("all"), F.count_if("secret").alias("secrets")).collect()}
    if any(part not in counts or not 0 < counts[part].secrets < counts[part]["all"] for part in (True, False)):
        return None
    network = CharacterNetwork()
    shards = -(-counts[False]["all"] // SHARD_FINDINGS)
    fitted = different.where(~held_out).repartition(shards, "window").sortWithinPartitions(mixed, "window")
    network.fit(scratch.keep(fitted), counts[False]["all"], counts[False].secrets)
    network.calibrate(different.where(held_out), counts[True]["all"], counts[True].secrets, recall)
    return network


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text its pattern spans and all candidates, with their windows."""
    for batch in batches:
        spans, candidates = [], []
        for text in batch.column("text"):
            text = text.as_py()
            base = pattern_spans(text)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in base])
            own = []
            for start, end in (m.span() for m in _CANDIDATE.finditer(text)):
                known = any(s < end and start < e for _, s, e in base)
                own.append({"start": start, "end": end, "known": known, "window": window(text, start, end)})
            candidates.append(own)
        shape = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        more = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("window", pa.binary())]))
        columns = [batch.column("id"), pa.array(spans, shape), pa.array(candidates, more)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "spans", "candidates"])


def labelled_windows(findings: DataFrame) -> DataFrame:
    """Windows of labelled ``findings``: ``text``, ``start``, ``end`` (code points) and ``secret``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("text", "start", "end")), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([window(*r) for r in rows], pa.binary()), batch.column("secret")], names=["window", "secret"])

    complete = findings.select("text", "start", "end", "secret").dropna()
    return complete.mapInArrow(cut, "window binary, secret boolean")


def find_secrets(
    spark: SparkSession, documents: DataFrame, findings: DataFrame | None = None, id_column: str = "doc_id"
) -> DataFrame:
    """Secrets in the texts of ``documents``, one row per input row: the id and ``secrets``.

    ``secrets`` is an array of ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in code
    points, by start and kind. Patterns are always reported. The network adds spans of its
    own that touch none of them. It learns from ``findings`` (``text, start, end, secret``);
    by default what the patterns find in ``documents`` counts as secret, other candidates
    as not. Without examples of both, only the patterns work.

    Null texts count as empty. Rows that repeat an id or have none stay; other columns
    don't matter.
    """
    scratch = Scratch(spark, "secrets")
    shape = f"id {documents.schema[id_column].dataType.simpleString()}, spans array<{_SPAN}>"
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    more = "candidates array<struct<start: int, end: int, known: boolean, window: binary>>"
    looked = scratch.keep(texts.mapInArrow(_look, f"{shape}, {more}"))
    if findings is None:
        learnt = looked.select(F.inline("candidates")).select("window", F.col("known").alias("secret"))
    else:
        learnt = labelled_windows(findings)
    network = spark.sparkContext.broadcast(train(scratch, learnt))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("candidates")
            found = lists.flatten()
            if network.value is None or not len(found):
                secret = np.zeros(len(found), bool)
            else:
                secret = network.value.probabilities(_codes(found.field("window"))) >= network.value.threshold
                secret &= ~found.field("known").to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            places = np.flatnonzero(secret)
            starts, ends = (found.field(name).to_numpy()[places] for name in ("start", "end"))
            kinds = pa.array(np.full(len(places), KINDS.index("learned"), np.int32))
            added = pa.StructArray.from_arrays([kinds, pa.array(starts), pa.array(ends)], names=["kind", "start", "end"])
            offsets = pa.array(np.searchsorted(places, bounds).astype(np.int32))
            columns = [batch.column("id"), batch.column("spans"), pa.ListArray.from_arrays(offsets, added)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "spans", "added"])

    judged = looked.mapInArrow(judge, f"{shape}, added array<{_SPAN}>")
    by_place = F.expr(
        "array_sort(concat(spans, added), (a, b) -> case when a.start < b.start or (a.start = b.start and a.kind < b.kind)"
        " then -1 when a.start = b.start and a.kind = b.kind then 0 else 1 end)"
    )
    return judged.select(F.col("id").alias(id_column), by_place.alias("secrets"))


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets lie in every document, with counts and a digest of those that patterns find."""
    found = find_secrets(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def listed(spans):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    base = F.filter("secrets", lambda x: x["kind"] != KINDS.index("learned"))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
