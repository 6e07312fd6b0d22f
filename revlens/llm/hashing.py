"""Word positions and hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit polynomial sums over random byte values, so one pass of
cumulative sums hashes every word, and every run of words, of a column at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C1B  # 3 modulo 8, so that powers of it stay far apart
WORD_BASES = (0xC2B2AE3D27D4EB53, 0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..count-1 of an odd base modulo 2**64, and of its inverse."""
    have = _CACHE.get(base)
    if have is None or len(have[0]) < count:
        size = max(count, 1 << 16)
        have = _powers(base, size), _powers(pow(base, -1, 2**64), size)
        if size <= 1 << 22:
            _CACHE[base] = have
    return have[0][:count], have[1][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one on 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sums(values: np.ndarray, base: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[first:end]`` for every pair of bounds."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[first]) * down[first])


class Words:
    """The words of a column's texts: ``bounds[i]:bounds[i + 1]`` are those of row i.

    ``white`` marks the bytes that separate words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, white: np.ndarray = WHITE):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.at = at = at - at[0]
        self.raw = LOWER[raw] if lower else raw
        inside = np.concatenate(([False], ~white[raw], [False]))
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        self.first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.bounds = np.searchsorted(self.first, at)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hash = sums(BYTE_VALUE[self.raw], BASE, self.first, self.end)

    def runs(self, length: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start word of every run of ``length`` words inside one row, and the run's hash."""
        last = self.bounds[1:][self.row] - length
        start = np.flatnonzero(np.arange(len(self.row)) <= last)
        return start, sums(self.hash, WORD_BASES[which], start, start + length)

    def sequences(self, which: int = 0) -> np.ndarray:
        """Hash of every row's whole word sequence, as signed 64-bit integers."""
        return sums(self.hash, WORD_BASES[which], self.bounds[:-1], self.bounds[1:]).view(np.int64)


def text_slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one piece holds about two megabytes of text (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours; the result is ``width - 1`` shorter."""
    have, out = 1, values
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def first_of_each(rows: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """True at the first occurrence of every (row, values) combination."""
    order = np.lexsort((*values, rows))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (rows, *values)], axis=0)
    out = np.zeros(len(order), bool)
    out[order[new]] = True
    return out


def per_row(rows: np.ndarray, n_rows: int, values: np.ndarray) -> pa.ListArray:
    """Lists of 64-bit values, one for every row; ``rows`` is ascending."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
