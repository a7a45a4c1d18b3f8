"""Score texts with a hierarchical Pitman-Yor language model.

Every word seen in training has a restaurant for the words after it, in which each of
them is a dish; all restaurants share one parent, whose base spreads evenly over the
known words and one unknown word. Pairs of words, their tables and the parent's dishes are
tables of their own, so the model grows with the corpus. Tasks hold only the most
frequent words and pairs, to look these up without a join.

Tasks seat the customers of their pairs alone, given the parent's probabilities; the
parent's customers are exchanged between a few rounds. Pairs of frequent words, which
are most of all pairs, travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bit_table import bit_table, marked
from cardwatch.llm.scratch import Scratch
from cardwatch.llm.words import cut_words, mix, text_blocks

#: Frequent words and pairs that every task holds; others are joined, with the same result.
COMMON_WORDS = 1 << 18
COMMON_PAIRS = 1 << 19
_SLOTS = 1 << 21
_FLUSH_WORDS = 1_000_000

DISCOUNT, STRENGTH = 0.7, 5.0
#: Rounds after which the parent is seated anew, and seatings of the last one that are averaged.
ROUNDS, SAMPLES = 2, 4
#: Bits that mark pairs seen more than once, by hash. A full table only means more lookups.
OFTEN_BITS = 1 << 26

TRAINED = "__trained"
#: Text whose pairs make one bucket, on average.
BUCKET_BYTES = 8 << 20
#: Bytes that a task hands over at once; rows of packed arrays are large.
BATCH_BYTES = 8 << 20
_PACKED = "bucket int, keys binary, counts binary"
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one end after each text, and where each text begins."""
    words = cut_words(data, offsets)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.text] = words.hashes
    return tokens, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, waiting = [], 0

    def merged() -> pa.RecordBatch:
        words, place = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in found])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            found.append(np.unique(_tokens(data, offsets)[0], return_counts=True))
            waiting += len(found[-1][0])
            if waiting > _FLUSH_WORDS:
                yield merged()
                found, waiting = [], 0
    if found:
        yield merged()


class Common:
    """The most frequent of many hashes, found in one step."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        """``hashes`` come with the most frequent first."""
        self.hashes, self.values = hashes, values
        self.slots = np.full(_SLOTS, -1, np.int32)
        # of hashes in one slot the most frequent stays, the others are looked up as rare ones
        self.slots[(hashes[::-1] % _SLOTS).astype(np.int64)] = np.arange(len(hashes), dtype=np.int32)[::-1]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = self.slots[(hashes % _SLOTS).astype(np.int64)]
        return np.where((place >= 0) & (self.hashes[place] == hashes), place, -1)

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        """Which results of ``number`` are short numbers."""
        return (numbers >= 0) & (numbers < len(self.hashes))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Short numbers for frequent words, which take less room in tables; others keep their hash."""
        place = self.find(hashes)
        return np.where(place >= 0, place, hashes.view(np.int64))

    def original(self, numbers: np.ndarray) -> np.ndarray:
        """The hashes that ``number`` was given, so that draws don't depend on which words are frequent."""
        hashes, near = numbers.view(np.uint64).copy(), self.holds(numbers)
        hashes[near] = self.hashes[numbers[near]]
        return hashes


def _pair_hashes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


def _before(words: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The word before each; a text starts as if after the end of another."""
    before = np.concatenate([[end], words[:-1]])
    before[first[:-1]] = end
    return before


def _draw(trials: np.ndarray, chance: np.ndarray, keys: np.ndarray, step: int) -> np.ndarray:
    """Binomial numbers that depend only on ``keys`` and ``step``, not on the order of rows."""

    def even(keys: np.ndarray, number: int) -> np.ndarray:
        return (mix(keys + np.uint64(2 * step + number)) >> np.uint64(11)) * 2.0**-53 + 2.0**-54

    first, chance = even(keys, 0), np.minimum(chance, 1 - 1e-9)
    if trials.max(initial=0) <= 1:
        return ((first > 1 - chance) & (trials > 0)).astype(np.int64)
    mean, drawn = trials * chance, np.zeros(len(keys), np.int64)
    low, high = np.flatnonzero(mean < 50), np.flatnonzero(mean >= 50)
    normal = np.sqrt(-2 * np.log(first[high])) * np.cos(2 * np.pi * even(keys[high], 1))
    drawn[high] = np.clip(np.rint(mean[high] + normal * np.sqrt(mean[high] * (1 - chance[high]))), 0, trials[high])
    left, trials, odds = first[low], trials[low], chance[low] / (1 - chance[low])
    term, number = (1 - chance[low]) ** trials, 0
    while len(low):
        drawn[low] = number
        more = (left > term) & (number < trials)
        low, left, trials, odds, term = low[more], (left - term)[more], trials[more], odds[more], term[more]
        number += 1
        term = term * odds * (trials - number + 1) / number
    return drawn


def seat(counts: np.ndarray, new: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample how many tables ``counts`` customers of each dish take.

    ``new`` is the weight of a new table with the dish. The first customers come one by
    one, later ones in groups of an eighth of those seated, so even a dish that everybody
    orders takes few steps.
    """
    tables, seated, step = (counts > 0).astype(np.int64), 1, 0
    waiting = np.flatnonzero(counts > seated)
    while len(waiting):
        group = max(1, seated // 8)
        chance = new[waiting] / (seated - DISCOUNT * tables[waiting] + new[waiting])
        tables[waiting] += _draw(np.minimum(group, counts[waiting] - seated), chance, keys[waiting], step)
        seated, step = seated + group, step + 1
        waiting = waiting[counts[waiting] > seated]
    return tables


def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A pair of frequent words as one number."""
    return (context.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)


def _pair(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _packed(buckets: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that has some of the ``keys``."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int32)
    order = bucket.argsort(kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    bounds = list(zip(first, [*first[1:], len(keys)], strict=True))
    blobs = [pa.array([column[order[a:b]].tobytes() for a, b in bounds], pa.binary()) for column in (keys, values)]
    return pa.RecordBatch.from_arrays([pa.array(found), *blobs], names=["bucket", "keys", "counts"])


def _unpacked(blobs: pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(blob.as_buffer(), kind) for blob in blobs]


def _merge_packs(batches: Iterator[pa.RecordBatch], kind: type = np.int64) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, one for each bucket, with the counts (of type ``kind``) of equal keys summed."""
    last, waiting = None, []

    def merged() -> pa.RecordBatch:
        keys, counts = (np.concatenate(part) for part in zip(*waiting, strict=True))
        order = keys.argsort()
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        blobs = keys[first].tobytes(), np.add.reduceat(counts[order], first).tobytes()
        return pa.RecordBatch.from_arrays([pa.array([last], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)], names=["bucket", "keys", "counts"])

    for batch in batches:
        for row in zip(batch.column("bucket").to_pylist(), _unpacked(batch.column("keys"), np.uint64), _unpacked(batch.column("counts"), kind), strict=True):
            if row[0] != last and waiting:
                yield merged()
                waiting = []
            last = row[0]
            waiting.append((row[1].copy(), row[2].copy()))
    if waiting:
        yield merged()


class Tally:
    """Sums for many words: one array for frequent words, rows for others."""

    def __init__(self, held: int, names: list[str]):
        self.names, self.sums, self.others = names, np.zeros((len(names), held)), []

    def add(self, words: np.ndarray, **values: np.ndarray) -> None:
        near = (words >= 0) & (words < self.sums.shape[1])
        rest = np.zeros((len(self.names), len(words) - int(near.sum())))
        for name, value in values.items():
            np.add.at(self.sums[self.names.index(name)], words[near], value[near])
            rest[self.names.index(name)] = value[~near]
        self.others.append((words[~near], rest))

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """What is ready to go; sums of frequent words go ``last``."""
        if not last and len(self.others) < 64:
            return
        if last:
            words = np.flatnonzero(self.sums.any(axis=0))
            self.others.append((words, self.sums[:, words]))
        words, values = np.concatenate([w for w, _ in self.others]), np.concatenate([v for _, v in self.others], axis=1)
        self.others = []
        yield pa.RecordBatch.from_arrays([pa.array(words), *map(pa.array, values)], names=["word", *self.names])


def _tallied(
    near: DataFrame, far: DataFrame, held: int, names: list[str], add: Callable[..., None], first: tuple[Callable, Callable] = (iter, iter)
) -> DataFrame:
    """Sum by word what ``add`` tells of arrays of pairs: context, word, count and, if there, tables.

    ``first`` has a function that near and far batches go through before, in the same Python process.
    """

    def run(batches: Iterator[pa.RecordBatch], before: Callable) -> Iterator[pa.RecordBatch]:
        tally = Tally(held, names)
        for batch in before(batches):
            if "keys" in batch.schema.names:
                columns = [_unpacked(batch.column("keys"), np.uint64), _unpacked(batch.column("counts"), np.int64)]
                if "tables" in batch.schema.names:
                    columns.append(_unpacked(batch.column("tables"), np.float32))
                for keys, *values in zip(*columns, strict=True):
                    add(tally, *_pair(keys), *values)
            else:
                add(tally, *(column.to_numpy() for column in batch.columns))
            yield from tally.batches()
        yield from tally.batches(last=True)

    shape = ", ".join(["word long", *(f"{name} double" for name in names)])
    near, far = (rows.mapInArrow(partial(run, before=before), shape) for rows, before in zip((near, far), first, strict=True))
    sums = near.union(far)
    return sums.groupBy("word").agg(*(F.sum(name).alias(name) for name in names))


class Restaurants:
    """What pairs need to know of their words, given the tables in ``words``."""

    def __init__(self, words: DataFrame, dishes: int, held: int):
        sent, top = words.agg(F.coalesce(F.sum("sent"), F.lit(0.0)), F.coalesce(F.sum("top"), F.lit(0.0))).first()
        self.held, self.base = held, (STRENGTH + DISCOUNT * top) / dishes
        self.words = words.select("word", "n", "sent", "top", "seated")
        common = self.words.where(F.col("word").between(0, held - 1)).toArrow()
        table = np.zeros((4, held))
        table[:, common["word"].to_numpy()] = [common[name].to_numpy() for name in ("n", "sent", "top", "seated")]
        self.shared = words.sparkSession.sparkContext.broadcast((table, self.base, STRENGTH + sent))

    def join(self, pairs: DataFrame) -> DataFrame:
        """Add the counts of both words, null where tasks hold both and 0 for unknown words."""
        common = F.col("word").between(0, self.held - 1) & F.col("context").between(0, self.held - 1)
        word = self.words.select("word", F.col("n").alias("word_n"), "sent", "top")
        context = self.words.select(F.col("word").alias("context"), F.col("n").alias("context_n"), "seated")
        added = ["word_n", "sent", "top", "context_n", "seated"]
        near = pairs.where(common).select("*", *(F.lit(None).cast("double").alias(name) for name in added))
        far = pairs.where(~common).join(word, "word", "left").join(context, "context", "left")
        return near.unionByName(far.fillna(0.0, added))


def _probabilities(sent: np.ndarray, top: np.ndarray, seated: np.ndarray, base: float, total: float) -> tuple:
    """The parent's probability of words, and the mass that contexts leave to the parent."""
    return (sent - DISCOUNT * top + base) / total, STRENGTH + DISCOUNT * seated


def _known(batch: pa.RecordBatch, held: tuple[np.ndarray, float, float]) -> tuple[np.ndarray, ...]:
    """Of joined pairs the word's count and parent probability, the context's count and mass."""
    table, base, total = held
    columns = ("word_n", "sent", "top", "context_n", "seated")
    word_n, sent, top, context_n, seated = (batch.column(n).to_numpy(zero_copy_only=False).copy() for n in columns)
    near = np.flatnonzero(np.isnan(word_n))
    word, context = (batch.column(n).to_numpy()[near] for n in ("word", "context"))
    word_n[near], sent[near], top[near] = table[:3, word]
    context_n[near], seated[near] = table[0, context], table[3, context]
    parent, mass = _probabilities(sent, top, seated, base, total)
    return word_n, parent, context_n, mass


def fit(
    scratch: Scratch, near: DataFrame, far: DataFrame, numbers: Broadcast, held: int
) -> tuple[DataFrame, DataFrame, Restaurants, int]:
    """Mean tables of pairs, the restaurants they give, and the number of known words.

    The second table leaves out pairs seen once. ``near`` has packed pairs of frequent words, ``far`` rows ``context, word, n`` of others.
    Each round seats the customers of all restaurants anew, given the parent's
    probabilities, and then those of the parent, whose customers are the tables below. The
    last round seats them several times. A pair seen once always has one table, so only
    the others are seated.
    """

    def count(tally: Tally, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> None:
        one, once = np.ones(len(n)), (n == 1).astype(np.float64)
        tally.add(word, n=n, once_before=once, sent=one)
        tally.add(context, once_after=once, seated=one)

    def move(tally: Tally, context: np.ndarray, word: np.ndarray, n: np.ndarray, tables: np.ndarray) -> None:
        often = n > 1
        tally.add(word[often], more_sent=tables[often])
        tally.add(context[often], more_seated=tables[often])

    words = _tallied(near, far, held, ["n", "once_before", "sent", "once_after", "seated"], count)
    words = scratch.keep(words.withColumn("top", F.lit(1.0)))
    dishes, often = words.count() + 1, far.where("n > 1")
    for number in range(ROUNDS):
        state, last = Restaurants(words, dishes, held), number == ROUNDS - 1

        def mean_tables(context, word, n, new, number=number, draws=SAMPLES if last else 1) -> np.ndarray:
            keys = _pair_hashes(*map(numbers.value.original, (context, word)))
            return sum(seat(n, new, mix(keys + np.uint64(1000 * number + i))) for i in range(draws)) / draws

        def seat_near(batches: Iterator[pa.RecordBatch], shared=state.shared, mean_tables=mean_tables) -> Iterator[pa.RecordBatch]:
            table, base, total = shared.value
            parent, mass = _probabilities(*table[1:], base, total)
            for batch in batches:
                found = []
                for keys, n in zip(_unpacked(batch.column("keys"), np.uint64), _unpacked(batch.column("counts"), np.int64), strict=True):
                    tables, often = np.ones(len(n), np.float32), np.flatnonzero(n > 1)
                    context, word = _pair(keys[often])
                    tables[often] = mean_tables(context, word, n[often], mass[context] * parent[word])
                    found.append(tables.tobytes())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "tables"])

        def seat_far(batches: Iterator[pa.RecordBatch], shared=state.shared, mean_tables=mean_tables) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context, word, n = (batch.column(c).to_numpy() for c in ("context", "word", "n"))
                _, parent, _, mass = _known(batch, shared.value)
                tables = mean_tables(context, word, n, mass * parent)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (context, word, n, tables)], names=["context", "word", "n", "tables"])

        sums = ["more_sent", "more_seated"]
        if last:
            seated_near = scratch.keep(near.mapInArrow(seat_near, f"{_PACKED}, tables binary"))
            seated_far = scratch.keep(state.join(often).mapInArrow(seat_far, "context long, word long, n long, tables double"))
            moved = _tallied(seated_near, seated_far, held, sums, move)
        else:
            moved = _tallied(near, state.join(often), held, sums, move, (seat_near, seat_far))
        before = words
        words = scratch.keep(_seat_words(words.join(moved, "word", "left"), numbers, state.base, number))
        scratch.drop(before)
        state.shared.destroy()
    scratch.drop(near)
    return seated_near, seated_far, Restaurants(words, dishes, held), dishes - 1


def _seat_words(words: DataFrame, numbers: Broadcast, base: float, number: int) -> DataFrame:
    """Send the tables of all pairs to the parent and seat its customers."""
    names = ["word", "n", "once_before", "sent", "once_after", "seated", "top"]
    sums = {
        "sent": F.col("once_before") + F.coalesce("more_sent", F.lit(0.0)),
        "seated": F.col("once_after") + F.coalesce("more_seated", F.lit(0.0)),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {name: batch.column(name).to_numpy() for name in names}
            keys = mix(numbers.value.original(found["word"]) + np.uint64(number))
            customers = np.rint(found["sent"]).astype(np.int64)
            found["top"] = np.minimum(seat(customers, np.full(len(keys), base), keys), found["sent"])
            yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in names], names=names)

    return words.withColumns(sums).select(names).mapInArrow(run, "word long, " + ", ".join(f"{name} double" for name in names[1:]))


def score_texts(
    spark: SparkSession,
    documents: DataFrame,
    training: DataFrame,
    common_words: int = COMMON_WORDS,
    common_pairs: int = COMMON_PAIRS,
    trained_column: str | None = None,
) -> DataFrame:
    """Add to ``documents`` the log10 probability of each text under a model of ``training``.

    Both have ``text``; null counts as empty. A text's tokens are its words, A-Z equal to
    a-z, and one end. Columns added: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one estimate from word counts) and ``score``.
    Both scores spread probability over the known words and one unknown word, so
    ``10 ** (-score / n_tokens)`` is the perplexity. Other columns of ``documents`` stay.
    ``common_words`` and ``common_pairs`` say how many of them each task holds.
    ``trained_column`` may name a boolean that tells which rows are in ``training``, too:
    their pairs are known to be there, which saves most lookups.
    """
    scratch = Scratch(spark, "language-model", BATCH_BYTES)
    counted = training.select("text").mapInArrow(_count_words, "word long, n long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    numbers = Common(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy())
    shared, end = spark.sparkContext.broadcast(numbers), int(numbers.number(np.array([END]))[0])

    size = training.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = 1 + size // BUCKET_BYTES

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0

        def merged() -> Iterator[pa.RecordBatch]:
            context, word = (np.concatenate(part) for part in zip(*found, strict=True))
            found.clear()
            both = shared.value.holds(context) & shared.value.holds(word)
            keys, counts = np.unique(_key(context[both], word[both]), return_counts=True)
            packs = _packed(buckets, keys, counts)
            yield pa.RecordBatch.from_arrays([*packs.columns, *(pa.nulls(len(packs), pa.int64()) for _ in range(3))], names=names)
            context, word = context[~both], word[~both]
            _, place, counts = np.unique(_pair_hashes(context, word), return_index=True, return_counts=True)
            blank = [pa.nulls(len(place), kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*blank, *map(pa.array, (context[place], word[place], counts))], names=names)

        names = ["bucket", "keys", "counts", "context", "word", "n"]
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                tokens, first = _tokens(data, offsets)
                words = shared.value.number(tokens)
                found.append((_before(words, first, end), words))
                waiting += len(words)
                if waiting > _FLUSH_WORDS:
                    yield from merged()
                    waiting = 0
        if found:
            yield from merged()

    counted = scratch.keep(training.select("text").mapInArrow(count_pairs, f"{_PACKED}, context long, word long, n long"))
    packs = counted.where("bucket is not null").select("bucket", "keys", "counts")
    near = scratch.keep(packs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_merge_packs, _PACKED))
    far = scratch.keep(counted.where("bucket is null").groupBy("context", "word").agg(F.sum("n").alias("n")))
    scratch.drop(counted)
    near, often_far, state, known = fit(scratch, near, far, shared, common_words)
    train_tokens = int(state.words.agg(F.coalesce(F.sum("n"), F.lit(0.0))).first()[0])
    norm = float(np.log10(train_tokens + known + 1))

    # tasks hold as many of the most frequent pairs as they may
    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            columns = (_unpacked(batch.column(c), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64), ("tables", np.float32)))
            for keys, n, tables in zip(*columns, strict=True):
                yield keys[n > 1], n[n > 1], tables[n > 1]

    def count_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, n, _ in often(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(n, return_counts=True)], names=["n", "pairs"])

    with scratch.limits():
        sizes = near.mapInArrow(count_sizes, "n long, pairs long").groupBy("n").agg(F.sum("pairs")).collect()
    sizes = sorted(map(tuple, sizes), reverse=True)
    fitting = int(np.searchsorted(np.cumsum([c for _, c in sizes]), common_pairs, side="right"))
    least = sizes[fitting - 1][0] if fitting else train_tokens + 1

    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, tables in often(batches):
            top = n >= least
            columns = [keys[top].view(np.int64), n[top], n[top] - DISCOUNT * tables[top].astype(np.float64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "n", "own"])

    with scratch.limits():
        top = near.mapInArrow(most_frequent, "key long, n long, own double").toArrow()
    top = top.sort_by([("n", "descending"), ("key", "ascending")])
    hashes = _pair_hashes(*_pair(top["key"].to_numpy().view(np.uint64)))
    shared_pairs = spark.sparkContext.broadcast(Common(hashes, top["own"].to_numpy()))
    del top, hashes

    def hash_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, _ in often(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_pair_hashes(*_pair(keys)).view(np.int64))], names=["pair"])

    def hash_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _pair_hashes(batch.column("context").to_numpy(), batch.column("word").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["pair"])

    repeated = near.mapInArrow(hash_near, "pair long").union(often_far.select("context", "word").mapInArrow(hash_far, "pair long"))
    with scratch.limits():
        repeated = spark.sparkContext.broadcast(bit_table(repeated, OFTEN_BITS))
    held = state.shared

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, pairs, row = shared.value, shared_pairs.value, TaskContext.get().partitionId() << 40
        table, base, total = held.value
        parent, mass = _probabilities(*table[1:], base, total)
        base_logs = np.log10(table[0] + 1)
        for batch in batches:
            keep = [name for name in batch.schema.names if name not in ("text", TRAINED)]
            for low, high, data, offsets in text_blocks(batch.column("text")):
                tokens, first = _tokens(data, offsets)
                place = numbers.find(tokens)
                word = np.where(place >= 0, place, tokens.view(np.int64))
                context = _before(word, first, end)
                hashes = _pair_hashes(context, word)
                pair = pairs.find(hashes)
                done, seen = np.flatnonzero(pair >= 0), place >= 0
                scores, rest = np.zeros(len(word)), pair < 0
                share = pairs.values[pair[done]] + mass[context[done]] * parent[word[done]]
                scores[done] = np.log10(share / (STRENGTH + table[0, context[done]]))
                # a pair of a training text that isn't marked occurs there and nowhere else
                trained = np.repeat(batch.column(TRAINED).to_numpy(zero_copy_only=False)[low:high], np.diff(first))
                once = rest & trained & ~marked(repeated.value, hashes)
                near = seen & numbers.holds(context)
                done = np.flatnonzero(once & near)
                share = 1 - DISCOUNT + mass[context[done]] * parent[word[done]]
                scores[done] = np.log10(share / (STRENGTH + table[0, context[done]]))
                asked = np.flatnonzero(rest & near & ~once)
                keys, cuts = _key(context[asked], word[asked]), np.searchsorted(asked, first).tolist()
                rest &= ~near
                bounds = pa.array(np.concatenate([[0], np.cumsum(rest)])[first].astype(np.int32))
                columns = [
                    pa.array(row + np.arange(high - low)),
                    pa.array(np.diff(first)),
                    pa.array(np.add.reduceat(seen.astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(np.where(seen, base_logs[place], 0), first[:-1])),
                    pa.array(np.add.reduceat(scores, first[:-1])),
                    pa.array([keys[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()),
                    pa.ListArray.from_arrays(bounds, pa.array(context[rest])),
                    pa.ListArray.from_arrays(bounds, pa.array(word[rest])),
                    pa.ListArray.from_arrays(bounds, pa.array(once[rest])),
                ]
                # block by block, as the answers take more room than the texts
                others = (batch.column(name).slice(low, high - low) for name in keep)
                yield pa.RecordBatch.from_arrays([*others, *columns], names=[*keep, *names])
                row += high - low

    added = "row long, n_tokens long, n_known long, base_score double, score double"
    added += ", asked binary, contexts array<long>, words array<long>, once array<boolean>"
    names = [part.split()[0] for part in added.split(", ")]
    kept = documents.drop(*names, "train_tokens")
    others = kept.drop("text")
    shape = spark.createDataFrame([], added).schema
    for field in reversed(others.schema.fields):
        shape.fields.insert(0, field)
        shape.names.insert(0, field.name)
    trained = F.coalesce(F.col(trained_column), F.lit(False)) if trained_column else F.lit(False)
    scored = scratch.keep(kept.withColumn(TRAINED, trained).mapInArrow(score, shape))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def packs() -> pa.RecordBatch:
            keys, rows = (np.concatenate(part) for part in zip(*waiting, strict=True))
            return _packed(buckets, keys, rows)

        for batch in batches:
            asked = batch.column("asked")
            keys = np.frombuffer(b"".join(asked.to_pylist()), np.uint64)
            waiting.append((keys, np.repeat(batch.column("row").to_numpy(), pc.binary_length(asked).to_numpy() // 8)))
            size += len(keys)
            if size > _FLUSH_WORDS:
                yield packs()
                waiting, size = [], 0
        if size:
            yield packs()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, base, total = held.value
        parent, mass = _probabilities(*table[1:], base, total)
        known, own = np.zeros(1, np.uint64), np.zeros(1)  # no key is 0 twice, and an own part of 0 adds nothing
        bucket, waiting, size = None, [], 0

        def packs() -> pa.RecordBatch:
            rows, sums = (np.concatenate(part) for part in zip(*waiting, strict=True))
            rows, place = np.unique(rows, return_inverse=True)
            return _packed(buckets, rows.view(np.uint64), np.bincount(place, sums))

        for batch in batches:
            for i in range(len(batch)):
                keys, values = (np.frombuffer(batch.column(c)[i].as_buffer(), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64)))
                if batch.column("bucket")[i].as_py() != bucket:
                    bucket, known, own = batch.column("bucket")[i].as_py(), np.zeros(1, np.uint64), np.zeros(1)
                if batch.column("tables")[i].is_valid:
                    tables = np.frombuffer(batch.column("tables")[i].as_buffer(), np.float32)
                    known, own = keys.copy(), values - DISCOUNT * tables.astype(np.float64)
                    continue
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                context, word = _pair(keys)
                share = np.where(known[place] == keys, own[place], 0) + mass[context] * parent[word]
                rows, inverse = np.unique(values, return_inverse=True)
                waiting.append((rows, np.bincount(inverse, np.log10(share / (STRENGTH + table[0, context])))))
                size += len(rows)
                if size > _FLUSH_WORDS:
                    yield packs()
                    waiting, size = [], 0
        if size:
            yield packs()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged in _merge_packs(batches, np.float64):
            rows, sums = (_unpacked(merged.column(c), kind)[0] for c, kind in (("keys", np.int64), ("counts", np.float64)))
            nothing = np.zeros(len(rows))
            columns = [pa.array(c) for c in (rows, nothing.astype(np.int64), nothing, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "more_known", "more_base", "more_score"])

    questions = scored.select("row", "asked").mapInArrow(ask, _PACKED).withColumn("tables", F.lit(None).cast("binary"))
    # each bucket's pairs come before the questions about them
    met = near.union(questions).repartition("bucket").sortWithinPartitions("bucket", F.col("tables").isNull())
    # a text has pairs in most buckets; its sums travel packed, too, and become one row
    answers = scratch.keep(met.mapInArrow(look_up, _PACKED))
    scratch.drop(near)
    near_more = answers.repartition("bucket").sortWithinPartitions("bucket")
    near_more = scratch.keep(near_more.mapInArrow(add_up, "row long, more_known long, more_base double, more_score double"))
    scratch.drop(answers)

    # pairs with a rare word: first what their own customers add, then the parent's part, then the context's
    pairs_left = F.arrays_zip(F.col("contexts").alias("context"), F.col("words").alias("word"), F.col("once").alias("once"))
    rest = scored.select("row", F.inline(pairs_left)).toDF("row", "context", "word", "once")
    # one key of 64 bits is sorted much faster than two
    pair = F.xxhash64("context", "word").alias("pair")
    once = far.where("n = 1").select(pair, F.lit(1 - DISCOUNT).alias("own"))
    own = often_far.select(pair, (F.col("n") - DISCOUNT * F.col("tables")).alias("own")).union(once)
    asked = rest.where("not once").select("row", "context", "word", pair).join(own, "pair", "left").drop("pair").fillna({"own": 0.0})
    asked = scratch.keep(asked)
    scratch.drop(far)
    scratch.drop(often_far)
    rest = asked.unionByName(rest.where("once").drop("once").withColumn("own", F.lit(1 - DISCOUNT)))
    _, base, total = held.value
    parent = (F.col("sent") - DISCOUNT * F.col("top") + base) / total
    ranked = state.words.select("word", F.when(~F.col("word").between(0, common_words - 1), F.col("n")).alias("rare_n"), parent.alias("parent"))
    rest = rest.join(ranked, "word", "left").drop("word").fillna({"parent": base / total})
    parented = scratch.keep(rest)
    scratch.drop(asked)
    mass = state.words.select(F.col("word").alias("context"), F.col("n").alias("context_n"), (STRENGTH + DISCOUNT * F.col("seated")).alias("mass"))
    met = parented.join(mass, "context", "left").fillna({"context_n": 0.0, "mass": STRENGTH})
    more = met.select(
        "row",
        F.col("rare_n").isNotNull().cast("long").alias("more_known"),
        F.log10(F.coalesce("rare_n", F.lit(0.0)) + 1).alias("more_base"),
        F.log10((F.col("own") + F.col("mass") * F.col("parent")) / (STRENGTH + F.col("context_n"))).alias("more_score"),
    ).union(near_more)
    more = more.groupBy("row").agg(*(F.sum(name).alias(name) for name in ("more_known", "more_base", "more_score")))
    sums = {
        "n_known": F.col("n_known") + F.coalesce("more_known", F.lit(0)),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": F.col("base_score") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * norm,
        "score": F.col("score") + F.coalesce("more_score", F.lit(0.0)),
    }
    return scored.join(more, "row", "left").withColumns(sums).select(
        *others.columns, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def run_scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    documents = documents.withColumn("trained", ~F.col("held_out"))
    scored = score_texts(spark, documents, documents.where("trained"), trained_column="trained")
    return scored.drop("trained")
