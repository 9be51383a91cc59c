"""Fingerprints of substrings and word sequences, computed for many texts at once.

All are polynomials modulo 2**64 over random values of bytes or words, from
running sums, so that any substring costs the same. Equal content always gets
equal fingerprints, wherever it stands and whichever task computes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x5851F42D4C957F2D
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes that end a word: space and the five control characters from tab to carriage return.
BREAKS = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint8)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each salt gives another order of the same values."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base % (1 << 64), dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _first_powers(n: int, base: int) -> np.ndarray:
    return _powers(1 << max(16, int(n).bit_length()), base)[:n]


class Sequence:
    """Running sums over a sequence of values, for fingerprints of any part of it."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _first_powers(len(values), BASE), out=self.sums[1:])
        self.back = _first_powers(len(values) + 1, pow(BASE, -1, 1 << 64))

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of all windows of ``width`` values, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[tuple]:
    """(rows, bytes, offsets) for runs of whole texts of about ``size`` bytes.

    Bounds the working memory of a task by the block or by one long text.
    """
    for batch in batches:
        texts = batch.column(column)
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1]
        offsets = offsets.astype(np.int64)
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


@dataclass
class Words:
    """The words of a block of texts: fingerprints and byte range of each, and word offsets per text."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = BREAKS, fold: np.ndarray = SAME) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]  # words that touch across two texts
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    names = Sequence(BYTE_VALUES[fold][data]).parts(starts, ends)
    return Words(names, starts, ends, np.searchsorted(starts, offsets))


def inner_windows(offsets: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of all windows over a concatenation lie within one text."""
    valid = np.zeros(max(0, total - width + 1), dtype=np.int8)
    if len(valid):
        lengths = np.diff(offsets)
        fits = lengths >= width
        edges = np.zeros(len(valid) + 1, dtype=np.int64)
        np.add.at(edges, offsets[:-1][fits], 1)
        np.add.at(edges, offsets[1:][fits] - width + 1, -1)
        valid = np.cumsum(edges[:-1])
    return valid > 0
