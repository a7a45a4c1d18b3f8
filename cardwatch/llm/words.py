"""Words of many texts at once, as numpy arrays over the texts' own bytes.

A word is a longest run of bytes other than space and 0x09-0x0D. Whole columns of
text are cut and hashed without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 8192

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: By the number of bytes a word has in an eight-byte piece: the bits that belong to it.
_PIECE = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into ranges of about ``limit`` bytes; null counts as empty.

    Yields the range's first and last position, its bytes, and the offsets of its
    texts in them. A longer text makes a range of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), low + BLOCK_TEXTS, len(texts))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def cut_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts that ``offsets`` delimit in ``data``; ``lower`` equates A-Z with a-z."""
    solid = ~_BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    start = np.flatnonzero(begins)
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = solid[edges]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first, _hash_words(_LOWER[data] if lower else data, start, end))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash words eight bytes at a time; each further piece concerns only the longer words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    pieces = np.ndarray(len(data) + 1, dtype=np.dtype("<u8"), buffer=padded, strides=(1,))
    left = end - start
    hashes = mix((pieces[start] & _PIECE[np.minimum(left, 8)]) + left.astype(np.uint64) * _STEP)
    longer = np.flatnonzero(left > 8)
    at, left = start[longer] + 8, left[longer] - 8
    while len(longer):
        hashes[longer] = mix(hashes[longer] * _STEP + (pieces[at] & _PIECE[np.minimum(left, 8)]))
        more = left > 8
        longer, at, left = longer[more], at[more] + 8, left[more] - 8
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, built by doubling."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total, covered = np.zeros(len(hashes), np.uint64), 0
    power, span, scale, done = hashes, 1, _STEP, np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if width & span:
                total = total[: len(hashes) - covered - span + 1] + done * power[covered : len(hashes) - span + 1]
                covered += span
                done = done * scale
            if covered == width:
                return mix(total)
            power = power[:-span] + scale * power[span:]
            scale = scale * scale
            span *= 2


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + count`` of every range, one after another."""
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def window_starts(words: Words, width: int) -> np.ndarray:
    """Positions at which ``width`` consecutive words lie in one text."""
    return spans(words.first[:-1], np.maximum(words.counts - width + 1, 0))
