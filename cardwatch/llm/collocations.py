"""Phrases whose words occur together more often than their parts suggest.

A phrase is frequent only if its parts are. So phrases are counted by their hashes, one
length after another, and only where all shorter parts are frequent. Every pass shuffles
at most one small entry for each word of the texts, however many phrases turn out frequent.

Only the strongest phrases of a language are asked for, and a phrase can't be stronger than
its most frequent end allows. So the phrases themselves are counted only around those whose
ends are rare. Languages where these are too few to fill the ranking go on with more frequent
ends, and at last with all phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.bit_table import bit_table, marked
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import cut_words, mix, spans, text_blocks

#: Bytes at which a text falls into pieces; no phrase goes beyond its piece.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Occurrences of phrases that a task tallies at once.
SHARD_WORDS = 6_000_000
#: Hashes are summed in slices that agree in their first bits; of 32 bits, these are left.
SLICE_BITS = 22
#: Text that is counted at once in the last pass.
COUNT_BYTES = 6 << 20
#: Bits of the table that holds frequent phrases. A full table only lets more phrases be counted.
FILTER_BITS = 1 << 26
#: Occurrences up to which a word is rare, as multiples of the least count, one attempt after another.
RARE = (8, 64)

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(PIECE_ENDS)] = True
#: A-Z to a-z, ends of pieces and tabs to a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*PIECE_ENDS, 9]] = 32
_ODD = 0x7F4A7C15


def _cut(data: np.ndarray, offsets: np.ndarray, languages: pa.Array):
    """Plain bytes, words, their hashes (which differ by language) and the words left in each one's piece."""
    plain = _PLAIN[data]
    words = cut_words(plain, offsets, lower=False)
    coded = languages.dictionary_encode()
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    text = words.text
    hashes = mix(words.hashes ^ np.array(seeds, np.uint64)[coded.indices.to_numpy()][text])
    piece = np.searchsorted(np.flatnonzero(_ENDS[data]), words.start)
    last = np.flatnonzero((piece[1:] != piece[:-1]) | (text[1:] != text[:-1])) + 1
    ends = np.concatenate([last, [len(text)]])
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(text))
    return plain, words, hashes, left


class _Growing:
    """Hashes of ever longer phrases at the places where all their shorter parts were kept.

    Hashes of 64 bits end in the same 32 bits that hashes of 32 bits have.
    """

    def __init__(self, hashes: np.ndarray, left: np.ndarray):
        self.words, self.left, self.length = hashes, left, 1
        self.values, self.places = hashes, np.arange(len(hashes), dtype=np.int32)

    def grow(self, kept: np.ndarray) -> None:
        """Go on to phrases one word longer; ``kept`` marks the current ones worth it."""
        self.length += 1
        places, values = self.places[kept], self.values[kept]
        more = np.flatnonzero((np.diff(places) == 1) & (self.left[places[:-1]] >= self.length))
        self.places = places[more]
        self.values = values[more] * self.words.dtype.type(_ODD) + self.words[self.places + self.length - 1]


def _slice_bits(kind: type) -> int:
    """Bits that tell hashes of one slice apart."""
    return SLICE_BITS + 8 * np.dtype(kind).itemsize - 32


def _tallies(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each hash occurs, in one row for each slice of the hashes."""
    bits = _slice_bits(values.dtype)
    values = np.sort(values)
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    counts, values = np.diff(first, append=len(values)).astype(np.int32), values[first]
    numbers, starts = np.unique(values >> bits, return_index=True)
    values &= (1 << bits) - 1
    ranges = list(zip(starts, [*starts[1:], len(values)], strict=True))
    columns = [pa.array([part[low:high].tobytes() for low, high in ranges], pa.binary()) for part in (values, counts)]
    yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), *columns], names=["slice", "hashes", "counts"])


def _added(tallies: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes in order, and the sums of their counts."""
    hashes, counts = (np.concatenate(part) for part in zip(*tallies, strict=True))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes[first], np.add.reduceat(counts[order], first, dtype=np.int64)


def _hash_counts(scratch: Scratch, texts: DataFrame, min_count: int, length: int, table: np.ndarray | None = None) -> DataFrame:
    """Hashes (``phrase``) of the phrases of ``length`` words that occur ``n`` times, at least ``min_count``.

    ``table`` marks the shorter phrases that are frequent. Words have hashes of 64 bits, which tell
    them apart; longer phrases have 32, so that a few rarer ones come along.
    """
    shared = scratch.spark.sparkContext.broadcast(table)
    kind = np.uint64 if length == 1 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                _, _, hashes, left = _cut(data, offsets, batch.column("lang").slice(low, high - low))
                phrases = _Growing(hashes.astype(kind), left)
                while phrases.length < length:
                    phrases.grow(marked(shared.value, phrases.values))
                waiting.append(phrases.values)
                size += phrases.values.nbytes // 4
                if size >= SHARD_WORDS:
                    yield from _tallies(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield from _tallies(np.concatenate(waiting))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, size = 0, [], 0  # rows come by slice

        def found() -> pa.RecordBatch:
            hashes, counts = _added(waiting)
            enough = counts >= min_count
            whole = hashes[enough].astype(np.uint64) + np.uint64(current << _slice_bits(kind))
            return pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(counts[enough])], names=["phrase", "n"])

        for batch in batches:
            for number, hashes, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if number != current and waiting:
                    yield found()
                    waiting, size = [], 0
                current = number
                waiting.append((np.frombuffer(hashes, kind), np.frombuffer(counts, np.int32)))
                size += len(waiting[-1][0])
                if size > 2 << SLICE_BITS:
                    waiting = [_added(waiting)]
                    size = len(waiting[0][0])
        if waiting:
            yield found()

    tallies = texts.mapInArrow(count, "slice int, hashes binary, counts binary")
    return scratch.keep(tallies.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "phrase long, n long"))


def _frequent(scratch: Scratch, texts: DataFrame, min_count: int, longest: int, words: DataFrame | None = None) -> np.ndarray:
    """A bit table with the hashes of all phrases that occur at least ``min_count`` times.

    ``words`` are the counts of single words, if they are known.
    """
    if words is None:
        words = _hash_counts(scratch, texts, min_count, 1)
    table = bit_table(words.select("phrase"), FILTER_BITS)
    for length in range(2, longest + 1):
        more = bit_table(_hash_counts(scratch, texts, min_count, length, table).select("phrase"), FILTER_BITS)
        if not more.any():
            break
        table = table | more
    return table


def _around_rare(scratch: Scratch, texts: DataFrame, table: np.ndarray, rare: np.ndarray, longest: int) -> np.ndarray:
    """A bit table with all phrases that tell the rank of those which begin and end with a rare word.

    These are the phrases themselves, the parts they can be cut in, and those one word longer.
    ``table`` marks frequent phrases and ``rare`` rare words.
    """
    shared = scratch.spark.sparkContext.broadcast((table, rare))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rare = shared.value
        waiting, size = [], 0
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                _, _, hashes, left = _cut(data, offsets, batch.column("lang").slice(low, high - low))
                ends = marked(rare, hashes)
                phrases = _Growing(hashes, left)
                kept = marked(table, phrases.values)
                while phrases.length < longest and kept.any():
                    phrases.grow(kept)
                    kept = marked(table, phrases.values)
                    first, last = phrases.places, phrases.places + phrases.length - 1
                    ranked = kept & ends[first] & ends[last]
                    longer = kept & (ends[first] & ends[last - 1] | ends[first + 1] & ends[last]) & (phrases.length > 2)
                    waiting += [phrases.values[ranked | longer], *_part_hashes(hashes, first[ranked], phrases.length)]
                size += len(hashes)
                if size >= SHARD_WORDS:
                    waiting, size = [np.unique(np.concatenate(waiting))], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(waiting)).view(np.int64))], names=["phrase"])

    return bit_table(scratch.keep(texts.mapInArrow(find, "phrase long")), FILTER_BITS)


def _part_hashes(words: np.ndarray, first: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Hashes of all beginnings and ends of the phrases of ``length`` words that start at ``first``."""
    for start, stop in [(0, k) for k in range(1, length)] + [(k, length) for k in range(1, length)]:
        values = words[first + start]
        for k in range(start + 1, stop):
            values = values * np.uint64(_ODD) + words[first + k]
        yield values


def _slices(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``plain`` as strings, their words joined by one space."""
    places = spans(starts, ends - starts)
    kept = (plain[places] != 32) | (plain[places - 1] != 32)
    sizes = np.add.reduceat(kept, np.cumsum(ends - starts) - (ends - starts), dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(plain[places[kept]]))


def phrase_counts(
    scratch: Scratch, texts: DataFrame, min_count: int, longest: int, table: np.ndarray, wanted: np.ndarray | None = None
) -> DataFrame:
    """Exact counts of phrases with at least ``min_count`` occurrences, by language.

    ``texts`` has ``lang`` and ``text`` without nulls, ``table`` marks all frequent phrases and
    ``wanted`` those to count (default: all). Returns ``lang, length, phrase, n``; the row of
    length 0 has the number of all words of the language.
    """
    shared = scratch.spark.sparkContext.broadcast((table, wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, wanted = shared.value
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text"), COUNT_BYTES):
                languages = batch.column("lang").slice(low, high - low)
                plain, words, hashes, left = _cut(data, offsets, languages)
                sizes, text = words.counts, words.text
                yield pa.RecordBatch.from_arrays(
                    [languages, pa.array(np.zeros(len(sizes), np.int32)), pa.array([""] * len(sizes)), pa.array(sizes)], names=names
                )
                phrases = _Growing(hashes, left)
                while phrases.length <= longest and len(phrases.places):
                    kept = marked(table, phrases.values)
                    if not kept.any():
                        break
                    counted = kept if wanted is None else kept & marked(wanted, phrases.values)
                    if counted.any():
                        _, first, counts = np.unique(phrases.values[counted], return_index=True, return_counts=True)
                        at = phrases.places[counted][first]
                        strings = _slices(plain, words.start[at], words.end[at + phrases.length - 1])
                        lengths = pa.array(np.full(len(at), phrases.length, np.int32))
                        yield pa.RecordBatch.from_arrays([languages.take(pa.array(text[at])), lengths, strings, pa.array(counts)], names=names)
                    phrases.grow(kept)

    names = ["lang", "length", "phrase", "n"]
    counted = texts.mapInArrow(run, "lang string, length int, phrase string, n long")
    return counted.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("length") == 0))


def _strongest(counts: DataFrame, cover_percent: int, most: int, limit: int | None = None) -> DataFrame:
    """The ``most`` strongest phrases of each language by the counts of phrases and their parts.

    With a ``limit``, only phrases whose ends occur at most so often have all their counts. A phrase
    occurs no more often than either part, so one with a more frequent end scores at most
    ``1000 * n / (limit + 1)``; only phrases above that are returned.
    """
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    parts = counts.where("length > 0").select("lang", "phrase", "n")
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)"))).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - length)")}
    )
    sides = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = {name: f"cast({name} as decimal(19, 0))" for name in ("total", "l", "r")}
    score = f"cast(1000 * a as decimal(19, 0)) * {wide['total']} div ({wide['l']} * {wide['r']})"
    weakest = (
        sides.join(F.broadcast(totals), "lang")
        .groupBy("lang", "length", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct(F.expr(score).alias("score"), "cut", "l", "r")).alias("weakest"), F.count("*").alias("cuts"))
        .where("cuts = length - 1")  # without the count of a part, the weakest cut is unknown
    )
    if limit is not None:
        weakest = weakest.where(F.expr(f"weakest.score > 1000 * cast(n as decimal(19, 0)) div {limit + 1}"))

    # a phrase's count falls with every word added, so phrases one word longer tell for all longer ones
    shorter = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    around = phrases.where("length > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def collocations(
    spark: SparkSession,
    documents: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    cover_percent: int = 100,
    most: int = 2000,
) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``documents`` (``lang``, ``text``).

    Texts count with A-Z as a-z and fall into pieces at ``PIECE_ENDS``; words are what
    spaces and tabs separate. A phrase has 2 to ``longest`` words of one piece and occurs
    at least ``min_count`` times (``a``). Cut in two parts that occur ``l`` and ``r`` times
    among ``n`` words, its score is ``1000 * a * n / (l * r)``, rounded down, and the cut with
    the lowest score counts, the earliest of equal ones. Phrases inside a longer one
    that occurs ``cover_percent`` % as often or more are left out. Ranks go by
    score, then count, then the phrase's bytes.

    A null text counts as empty and a null language as ``und``. Repeated rows count each
    time, other columns don't matter, and an empty table gives no rows.
    """
    scratch = Scratch(spark, "collocations")
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = _hash_counts(scratch, texts, min_count, 1)
    table = _frequent(scratch, texts, min_count, longest, words)
    complete = []
    for limit in [min_count * times for times in RARE]:
        rare = bit_table(words.where(F.col("n") <= limit).select("phrase"), FILTER_BITS)
        wanted = _around_rare(scratch, texts, table, rare, longest)
        counts = scratch.keep(phrase_counts(scratch, texts, min_count, longest, table, wanted))
        ranked = scratch.keep(_strongest(counts, cover_percent, most, limit))
        full = ranked.where(F.col("rank") == most).select("lang")
        complete.append(ranked.join(F.broadcast(full), "lang", "left_semi"))
        if counts.where("length = 0").join(F.broadcast(full), "lang", "left_anti").isEmpty():
            break
        texts = texts.join(F.broadcast(full), "lang", "left_anti")
    else:
        counts = scratch.keep(phrase_counts(scratch, texts, min_count, longest, table))
        complete.append(_strongest(counts, cover_percent, most))
    return reduce(DataFrame.unionAll, complete)


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
