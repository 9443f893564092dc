"""Vectorised hashing of text held in Arrow columns.

Texts stay UTF-8 bytes in one buffer; words, n-grams and windows are found
with array arithmetic instead of loops over strings.  Hashes are polynomials
modulo 2**64 over a table of random values, finished with a bit mixer, so any
run of tokens is hashed from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)
_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _tables.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _tables[int(base)] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class RunHasher:
    """Hashes of arbitrary runs ``[start, end)`` of one token sequence."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, n), out=self._sums[1:])
        self._undo = _powers(_INVERSE, n + 1)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._undo[start])

    def grams(self, k: int) -> np.ndarray:
        """The hash of every run of ``k`` tokens, by its start."""
        n = len(self._sums) - k
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[k:] - self._sums[:n]) * self._undo[:n])


@dataclass
class Texts:
    """Some documents' bytes in one array; document i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 18) -> Iterator[Texts]:
    """Cut a string column into runs of whole documents of about ``max_bytes``; nulls count as empty.

    Work on a run takes dozens of times its bytes, so short runs keep a Python worker small.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


@dataclass
class Words:
    """Words (runs of anything but space and the controls 9 to 13) of some documents."""

    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    bounds: np.ndarray  # words of document i are bounds[i]:bounds[i + 1]
    hashes: np.ndarray


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte unchanged."""
    upper = (data >= 65) & (data <= 90)
    return data + (upper.astype(np.uint8) << 5)


def words_of(texts: Texts) -> Words:
    data, n = texts.data, len(texts.data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.bounds] = True
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    start = np.flatnonzero(solid[1:-1] & (edge[:-1] | ~solid[:-2]))
    end = np.flatnonzero(solid[1:-1] & (edge[1:] | ~solid[2:])) + 1
    bounds = np.searchsorted(start, texts.bounds)
    return Words(start, end, bounds, RunHasher(_BYTE_VALUES[data]).runs(start, end))


def byte_hasher(texts: Texts) -> RunHasher:
    return RunHasher(_BYTE_VALUES[texts.data])


def window_room(bounds: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` tokens that end inside their own document."""
    sizes = np.diff(bounds)
    ok = np.zeros(int(bounds[-1]) + 1, dtype=np.int8)
    fits = sizes >= width
    np.add.at(ok, bounds[:-1][fits], 1)
    np.add.at(ok, bounds[1:][fits] - width + 1, -1)
    return np.flatnonzero(np.cumsum(ok, dtype=np.int8))


def anchors(grams: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each window start, the position of the smallest of ``width`` gram hashes from there on.

    Equal windows choose the same relative position (the leftmost of equal
    hashes), so a window repeats only if the gram at its anchor repeats.
    Neighbouring windows mostly share their anchor.
    """
    if not len(starts):
        return starts
    n = len(grams)
    bits = np.uint64(max(1, int(n).bit_length()))
    least = (grams >> bits << bits) | np.arange(n, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    chosen = np.minimum(least[starts], least[starts + width - span])
    return (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the runs ``[start, end)``."""
    step = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(step)[:n] > 0
