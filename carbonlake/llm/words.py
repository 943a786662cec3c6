"""Words of whole texts as NumPy arrays, for operators that run inside Arrow batches.

A word is a longest run of characters other than space and the control
characters tab to carriage return. All of them are single bytes in UTF-8 and
never part of another character, so words are found on the bytes directly.
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a single longer text is still handled whole.
CHUNK_BYTES = 1 << 21

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers for hash functions."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


BYTE_VALUES = constants(256, 1)
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((STEP, STEP_INVERSE)):
            factors = np.full(max(n, CHUNK_BYTES), base)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers[0], _powers[1]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each; every row is in one slice."""
    offsets, _ = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and the UTF-8 bytes; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


class Words:
    """The words of some texts: ``start`` and ``end`` in ``data``; text i has words first[i] to first[i + 1]."""

    def __init__(self, texts: pa.Array, lower: bool = True):
        self.offsets, data = text_bytes(texts)
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = IN_WORD[data]
        opens = inside[:-1].copy()
        opens[1:] &= ~inside[:-2]
        bounds = self.offsets[:-1]
        bounds = bounds[bounds < len(data)]
        opens[bounds] = inside[bounds]
        self.start = np.flatnonzero(opens)
        closes = inside[:-1] & ~inside[1:]
        last = bounds[bounds > 0] - 1
        closes[last] = inside[last]
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _powers_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers[:len(self.data)], out=sums[1:])
        return sums

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each ``start`` to ``end``, equal for equal bytes."""
        _, inverse = _powers_to(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.start, self.end)

    def strings(self) -> pa.Array:
        """The words as an Arrow string array."""
        ends = np.zeros(len(self) + 1, np.int64)
        np.cumsum(self.end - self.start, out=ends[1:])
        data = self.data[IN_WORD[self.data]]
        return pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(ends), pa.py_buffer(data))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each text's begin (one more entry than texts).

        A text with fewer words has one: its whole word sequence. A text without words has none.
        """
        factors = constants(size, 7)
        n = self.counts
        runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.zeros(len(n) + 1, np.int64)
        np.cumsum(runs, out=first[1:])
        at = np.arange(first[-1]) - np.repeat(first[:-1] - self.first[:-1], runs)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        total = padded[at] * factors[0]
        lengths = np.repeat(np.minimum(n, size), runs) if (n < size).any() else None
        for k in range(1, size):
            part = padded[at + k] * factors[k]
            total += part if lengths is None else np.where(lengths > k, part, np.uint64(k))
        return mix(total), first
