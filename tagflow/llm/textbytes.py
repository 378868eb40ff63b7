"""Vectorised word splitting and hashing over Arrow string columns.

A batch of texts is one long byte buffer with row offsets. Words are found and
hashed with whole-buffer numpy operations, so a row costs nothing by itself and
the work follows the number of bytes. Rows are taken in slices of about
``SLICE_BYTES``, which bounds memory; a single text longer than that is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Texts(NamedTuple):
    """A slice of rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i`` as UTF-8."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: byte ranges, 64-bit hashes, and ``row_at[i]``, the first word of row i.

    ``sums`` holds running sums from which the hash of any byte range follows.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_at: np.ndarray
    sums: np.ndarray

    def heads(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, or of all of a shorter one."""
        return range_hashes(self.sums, self.starts, np.minimum(self.starts + size, self.ends))

    def tails(self, size: int) -> np.ndarray:
        """Hashes of the last ``size`` bytes of each word, or of all of a shorter one."""
        return range_hashes(self.sums, np.maximum(self.ends - size, self.starts), self.ends)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_at) - 1), np.diff(self.row_at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into slices of rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(pa.scalar(b"", column.type))
    if not len(column):
        return
    kind = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, at, body = column.buffers()
    offsets = np.frombuffer(at, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Texts(first, data[own[0] : own[-1]], own - own[0])
        first = last


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and nothing else."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for n positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def split_words(texts: Texts) -> Words:
    """Words are runs of anything but space and the control characters tab to carriage return; A-Z lower-cased."""
    data, offsets = ascii_lower(texts.data), texts.offsets
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    opens, closes = np.ones(n, bool), np.ones(n, bool)
    opens[1:] = ~inside[:-1]
    closes[:-1] = ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = True
    closes[edges - 1] = True
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    sums = running_sums(data)
    return Words(starts, ends, range_hashes(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the first bytes, from which ``range_hashes`` tells the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
    inverse = _tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all runs of ``width`` words in one row.

    A row with fewer words, but not none, has one run: its whole word sequence.
    """
    counts = np.diff(words.row_at)
    hashes, n = words.hashes, len(words.hashes)
    rows = words.rows()
    after = words.row_at[1:][rows] - np.arange(n)  # words from here to the row's end
    total = np.zeros(n, np.uint64)
    for k in range(width):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        part = np.zeros(n, np.uint64)
        part[: n - k] = hashes[k:] * factor
        total += np.where(after > k, part, np.uint64(0))
    whole = (counts < width)[rows]
    first = np.zeros(n, bool)
    first[words.row_at[:-1][counts > 0]] = True
    keep = np.where(whole, first, after >= width)
    length = np.where(whole, counts[rows], width).astype(np.uint64)
    return mix(total + length)[keep], rows[keep]
