"""Words and word shingles of text columns as 64-bit hashes, vectorised over Arrow batches.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased.  Null texts have no words.
Words are compared by a mixed 64-bit polynomial hash; among ten billion
distinct words about three pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (9, 10, 11, 12, 13, 32)
BASE = 0x9E3779B97F4A7C15
SHINGLE = 5
WINDOW = 1 << 17  # bytes hashed at a time, so that the work arrays stay in cache
CHUNK = 512 << 10  # bytes of text handed out at a time; work arrays take some 60 bytes for each

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_ORDER = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    half, factor = np.uint64(32), np.uint64(0xD6E8FEB86659FD93)
    y = x >> half
    x = x ^ y
    for _ in range(2):
        np.multiply(x, factor, out=x)
        np.right_shift(x, half, out=y)
        np.bitwise_xor(x, y, out=x)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACES[-1]) | ((data >= SPACES[0]) & (data <= SPACES[-2]))


def text_chunks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of rows with their bytes and row offsets, about ``CHUNK`` bytes each."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that cut no word."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + WINDOW, n)
        while hi < n:
            ahead = _is_space(data[hi:hi + 4096])
            k = int(ahead.argmax()) if ahead.any() else len(ahead)
            row = int(offsets[np.searchsorted(offsets, hi)])
            if row <= hi + k:
                hi = row
                break
            hi += k
            if k < len(ahead):
                break
        yield lo, hi
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word, in text order."""
    starts, hashes = [], []
    work = np.empty((2, WINDOW + 8193), np.uint64)  # reused: fresh memory costs more than the arithmetic
    for lo, hi in _windows(data, offsets):
        b = data[lo:hi]
        n = len(b)
        solid = ~_is_space(b)
        edge = np.zeros(n + 1, bool)
        a, z = np.searchsorted(offsets, (lo, hi + 1))
        edge[offsets[a:z] - lo] = True
        edge[[0, n]] = True
        opens = edge[:-1].copy()
        opens[1:] |= ~solid[:-1]
        closes = edge[1:].copy()
        closes[:-1] |= ~solid[1:]
        s = np.flatnonzero(solid & opens)
        e = np.flatnonzero(solid & closes) + 1
        power, inverse = _powers(max(WINDOW + 8192, 1 << (n - 1).bit_length()))
        value, total = work[:, :n + 1] if n < work.shape[1] else np.empty((2, n + 1), np.uint64)
        total[0] = 0
        _LOWER.take(b, out=value[:n], mode="clip")
        np.multiply(value[:n], power[:n], out=value[:n])
        np.cumsum(value[:n], out=total[1:])
        starts.append(s + lo)
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    per_row = np.diff(np.searchsorted(np.concatenate(starts), offsets))
    return np.repeat(np.arange(len(per_row)), per_row), np.concatenate(hashes)


def word_counts(column: pa.Array) -> np.ndarray:
    """Number of words of every row."""
    out = np.zeros(len(column), np.int64)
    for rows, data, offsets in text_chunks(column):
        solid = ~_is_space(data)
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        begins = offsets[:-1][offsets[:-1] < len(data)]
        opens[begins] = solid[begins]
        before = np.zeros(len(data) + 1, np.int64)
        np.cumsum(opens, out=before[1:])
        out[rows] = np.diff(before[offsets])
    return out


def shingles(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every ``n``-word shingle, repeats included, in text order.

    A row with fewer words has its whole sequence as one shingle; a row without words has none.
    """
    row, h = words(data, offsets)
    if not len(h):
        return row, h
    full = np.zeros(len(h), bool)
    if len(h) >= n:
        full[:len(h) - n + 1] = row[:len(h) - n + 1] == row[n - 1:]
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.zeros(len(count), np.int64)
    first[1:] = np.cumsum(count)[:-1]
    short = first[(count > 0) & (count < n)]
    at = np.flatnonzero(full)
    at = np.sort(np.concatenate([at, short])) if len(short) else at
    total = np.minimum(count[row[at]], n).astype(np.uint64) * np.uint64(BASE)
    if not len(short):
        for k in range(n):
            total += h[at + k] * _ORDER[k]
    else:
        size = np.minimum(count[row[at]], n)
        for k in range(n):
            inside = k < size
            total[inside] += h[at[inside] + k] * _ORDER[k]
    return row[at], mix(total)
