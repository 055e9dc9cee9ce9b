"""Hashed words and shingles of whole Arrow batches, computed with array operations.

Texts stay in Arrow's own buffers: no Python string is made per word. A word is
a run of ASCII letters, ASCII digits or non-ASCII characters. Callers lower-case
the text in Spark first where case should not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text handled at once; a longer text is handled alone

BASE = 0x9E3779B97F4A7C15  # odd, so that powers of it can be undone modulo 2^64
_UNDO = pow(BASE, -1, 1 << 64)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


@dataclass(frozen=True)
class Texts:
    """Some rows' UTF-8 bytes, one after the other; row i is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a text column in slices of about ``max_bytes``; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
        yield Texts(start, data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
        start = end


@dataclass(frozen=True)
class Words:
    """Hashes of the words of some texts in order; row i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: Texts) -> Words:
    """Every word's 64-bit hash."""
    data, bounds = texts.data, texts.bounds
    inside = _IS_WORD[data]
    if not inside.any():
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    # A word's bytes are the digits of a number in base BASE, taken from running sums.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(BASE, len(data)))))
    hashes = mix((sums[ends] - sums[starts]) * _powers(_UNDO, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, bounds))


def ngrams(found: Words, n: int) -> Words:
    """Hashes of every ``n`` words in a row within one text; none where a text has fewer."""
    h = found.hashes
    if len(h) < n:
        return Words(np.zeros(0, np.uint64), np.zeros_like(found.bounds))
    joined = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        joined = joined * np.uint64(BASE) + h[i:len(h) - n + 1 + i]
    left = np.maximum(np.diff(found.bounds) - (n - 1), 0)
    kept = np.arange(len(joined)) < np.repeat(found.bounds[1:], np.diff(found.bounds))[:len(joined)] - (n - 1)
    return Words(mix(joined[kept]), np.concatenate(([0], np.cumsum(left))))


def shingles(found: Words, n: int) -> Words:
    """Like ``ngrams``, but a text of one to ``n - 1`` words has one shingle of all its words."""
    full = ngrams(found, n)
    counts = np.diff(found.bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if not len(short):
        return full
    whole = np.zeros(len(short), np.uint64)
    for i in range(n - 1):
        has = counts[short] > i
        whole[has] = whole[has] * np.uint64(BASE) + found.hashes[found.bounds[short[has]] + i]
    hashes = np.insert(full.hashes, full.bounds[short], mix(whole + counts[short].astype(np.uint64)))
    sizes = np.diff(full.bounds)
    sizes[short] = 1
    return Words(hashes, np.concatenate(([0], np.cumsum(sizes))))
