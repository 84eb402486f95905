"""Word and shingle fingerprints of whole text columns, computed with numpy inside tasks.

A word is a run of bytes other than the six ASCII white-space characters. All texts of an
Arrow batch are hashed together, a few megabytes at a time, so memory does not depend on
the batch size and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """All words of a run of texts: the text each belongs to, its byte range and its hash."""

    first_row: int
    n_rows: int
    data: np.ndarray  # bytes of the run
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # where each text begins in the bytes, and their end

    def row_starts(self) -> np.ndarray:
        """Index of each text's first word, and the total as a last entry."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = _powers(_BYTE_BASE, size), _powers(_BYTE_INVERSE, size)
        if n > 2 * SLICE_BYTES:  # one huge text: do not keep its tables
            return tables
        _tables["up"], _tables["down"] = tables
    return _tables["up"], _tables["down"]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text gets its own range."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, last
        first = last


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Hashes of the byte ranges; ``lower`` ignores the case of A to Z."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Iterator[Words]:
    """Words of all texts, a run of rows at a time. A null text has no words.

    ``lower`` makes the hash ignore the case of A to Z; ``breaks`` marks the bytes between words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for first, last in slices(texts):
        run = texts.slice(first, last - first)
        bounds = np.frombuffer(run.buffers()[1], np.int64)[run.offset : run.offset + len(run) + 1]
        data = np.frombuffer(run.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if not len(data):
            none = np.zeros(0, np.int64)
            yield Words(first, last - first, data, none, none, none, none.astype(np.uint64), bounds)
            continue
        inside = ~breaks[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = bounds[:-1] < bounds[1:]
        begins[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
        ends[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = span_hashes(data, start, end, lower)
        yield Words(first, last - first, data, np.searchsorted(bounds, start, "right") - 1, start, end, hashes, bounds)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` consecutive words of one text, and the index of their first word."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n].copy()
    for j in range(1, k):
        total *= _WORD_BASE
        total += words.hash[j : j + n]
    at = np.flatnonzero(words.row[:n] == words.row[k - 1 :])
    return mix(total[at]), at
