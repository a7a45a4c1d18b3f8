"""Pack tokenised examples into sequences of fixed length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: White space of this length is cut out before the pattern is applied, which would run out of stack on it.
LONG_BLANK = 10_000
# Python's \s has four control characters that the pattern's hasn't
_LONG_BLANK = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{%d,}" % LONG_BLANK)
#: Pieces that wait for a sequence before the next ones are filled.
POOL = 256


@lru_cache(maxsize=4)
def _encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    """The function from a text to its ids; names of special tokens in a text are ordinary text."""
    encode = _encoding(vocabulary).encode_ordinary

    def encode_any(text: str) -> list[int]:
        if len(text) < LONG_BLANK:
            return encode(text)
        ids, done = [], 0
        for blank in _LONG_BLANK.finditer(text):
            # the last white-space character before a word is split off, as the pattern does
            end = blank.end() - (blank.end() < len(text))
            ids += encode(text[done : blank.start()])
            ids += _encoding(vocabulary, r"\s+").encode_ordinary(text[blank.start() : end])
            done = end
        return ids + encode(text[done:])

    return encode_any


class VectorPacker:
    """Vector bin packing of examples that may be cut.

    A piece asks for tokens, for one segment and for loss-bearing tokens; a sequence
    has a limit on each. The next piece is the one whose demand has the largest dot
    product with what is left. Where no whole piece fits, one is cut to fill the rest.
    """

    def __init__(self, limits: tuple[int, int, int]):
        self.limits = np.array(limits, np.float64)
        self.waiting: list[tuple[object, int, int, int]] = []  # example, start, length, loss-free ids at its start
        self.tokens = 0  # of all waiting pieces
        self.sequences = 0

    def add(self, example, length: int, prompt: int) -> Iterator[list[tuple[object, int, int]]]:
        """Take in an example; yields the sequences that are full, as lists of (example, start, length)."""
        self.waiting.append((example, 0, length, prompt))
        self.tokens += length
        if len(self.waiting) >= POOL and self.tokens >= 2 * self.limits[0]:
            yield from self.fill(POOL // 2, int(self.limits[0]))

    def fill(self, leave: int = 0, tokens: int = 0) -> Iterator[list[tuple[object, int, int]]]:
        """Fill sequences until at most ``leave`` pieces or ``tokens`` tokens wait."""
        demand = np.array([self._demand(*piece[1:]) for piece in self.waiting], np.float64).reshape(-1, 3)
        while len(self.waiting) > leave and self.tokens > tokens:
            room, sequence = self.limits.copy(), []
            while len(self.waiting) and room[0] >= 1 and room[1] >= 1:
                fits = (demand <= room).all(axis=1)
                worth = (demand / self.limits) @ (room / self.limits)
                if fits.any():
                    chosen = int(np.where(fits, worth, -1).argmax())
                    example, start, length, _ = self.waiting[chosen]
                    room -= demand[chosen]
                    self.waiting[chosen] = self.waiting[-1]
                    demand[chosen] = demand[-1]
                    self.waiting.pop()
                    demand = demand[:-1]
                else:
                    chosen = int(worth.argmax())
                    example, start, length, prompt = self.waiting[chosen]
                    free = max(0, prompt - start)
                    length = int(min(room[0], free + room[2], length))
                    if length < 1:
                        break
                    room -= self._demand(start, length, prompt)
                    rest = (example, start + length, self.waiting[chosen][2] - length, prompt)
                    self.waiting[chosen], demand[chosen] = rest, self._demand(*rest[1:])
                sequence.append((example, start, length))
                self.tokens -= length
            self.sequences += 1
            yield sequence

    @staticmethod
    def _demand(start: int, length: int, prompt: int) -> tuple[int, int, int]:
        return length, 1, length - min(length, max(0, prompt - start))


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    max_tokens: int = 2048,
    max_segments: int | None = None,
    max_loss_tokens: int | None = None,
    end_id: int = 1,
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``) and pack all ids into sequences.

    ``vocabulary`` is a file of byte-pair ranks, read where this is called. A null text
    counts as empty; every text is followed by ``end_id``. ``prompt_column`` names a text
    that goes before a document's own and bears no loss. Returns one row per piece:
    where it starts in its document, its length, ``ids`` (little-endian 32-bit), the
    document's length, its sequence and its offset there. A document may be cut, and
    each of its ids lies in exactly one piece. ``max_segments`` and ``max_loss_tokens``
    limit the pieces and the loss-bearing tokens of a sequence, for instruction data;
    they can leave sequences partly empty. An empty table gives no rows.

    Each task packs the rows it reads, so nothing is shuffled and only the last
    sequence of a task can have room left.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    limits = (max_tokens, max_segments or max_tokens, max_loss_tokens or max_tokens)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    columns.append((F.coalesce(prompt_column, F.lit("")) if prompt_column else F.lit("")).alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        packer, task = VectorPacker(limits), TaskContext.get().partitionId() << 40

        def sequences():
            for batch in batches:
                for doc_id, text, prompt in zip(*batch.columns, strict=True):
                    before = encode(prompt.as_py())
                    ids = np.array([*before, *encode(text.as_py()), end_id] if before else [*encode(text.as_py()), end_id], "<u4")
                    yield from packer.add((doc_id.as_py(), ids), len(ids), len(before))
            yield from packer.fill()

        rows, size = [], 0
        for number, sequence in enumerate(sequences()):
            offset = 0
            for (doc_id, ids), start, length in sequence:
                rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), task + number, offset))
                offset += length
            size += offset
            if size > 1_000_000:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)

    return documents.select(*columns).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    columns = zip(*rows, strict=True) if rows else ([] for _ in names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def run_packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every token of all documents lies in sequences of 2048, with a checksum of each piece.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
