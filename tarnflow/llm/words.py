"""Words and their hashes for a whole batch of texts at once, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside a character, so
splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = [0x20, *range(0x09, 0x0E)]
_IS_WORD = np.ones(256, bool)
_IS_WORD[SPACES] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: An odd base is invertible modulo 2**64, so the hash of any byte range comes
#: from two running sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (an invertible finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        with np.errstate(over="ignore"):
            _powers = tuple(
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b, np.uint64)]))
                for b in (_BASE, _INVERSE)
            )
    return _powers


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``values`` (random numbers that stand for something) in each range."""
    up, down = _powers_up_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range."""
    return sequence_hashes(_BYTE_VALUES[data], starts, ends)


@dataclass
class Words:
    """Words of a batch, in order. ``doc`` numbers the row of each word;
    ``starts`` and ``ends`` are byte positions in ``data``; ``first`` has the
    index of each row's first word, and one more entry with the total."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; ``lower`` folds A-Z first."""
        return range_hashes(_LOWER[self.data] if lower else self.data, self.starts, self.ends)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each row begins in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    data, rows = bytes_of(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = rows[(rows > 0) & (rows < len(data))]
    begins[cuts] = inside[cuts]
    ends = ~inside
    ends[0] = False
    ends[1:] &= inside[:-1]
    ends[cuts] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(starts, rows)
    return Words(data, rows, starts, ends, np.repeat(np.arange(len(rows) - 1), np.diff(first)), first)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each row's runs begin.
    A row with fewer words, but at least one, has its whole sequence as one run."""
    counts = np.diff(first)
    with np.errstate(over="ignore"):
        runs = np.maximum(counts - width + 1, np.minimum(counts, 1))
        begin = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(begin[-1]) - np.repeat(begin[:-1], runs) + np.repeat(first[:-1], runs)
        stop = np.repeat(first[1:], runs)
        total = np.zeros(len(at), np.uint64)
        for k in range(width):
            word = hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else total
            total = mix(total * np.uint64(_BASE) + np.where(at + k < stop, word, np.uint64(0)) + np.uint64(1))
    return total, begin
