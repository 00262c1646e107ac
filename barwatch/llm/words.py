"""Words of many texts as 64-bit hashes, computed in NumPy without a Python loop over words.

A word is a run of bytes other than the space and the control characters 0x09
to 0x0D. A text column arrives as one Arrow buffer; it is worked through in
slices of about a megabyte, so memory does not grow with the batch. Each byte
contributes ``value[byte] * base ** position`` to a running sum modulo 2**64;
the difference of two sums, moved back to position 0, is a hash of the bytes
between them wherever they stand.

Null and empty texts have no words. A text longer than a slice is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SHINGLE_FACTORS = np.random.default_rng(20_11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse for i below n, grown when a longer text comes."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Slice(NamedTuple):
    """Words of rows ``first`` to ``first + len(bounds) - 2``; row i has words bounds[i] to bounds[i + 1]."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset at which each row starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def row_slices(offsets: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``slice_bytes`` bytes, one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def word_slices(texts: pa.Array | pa.ChunkedArray, fold_case: bool = True) -> Iterator[Slice]:
    """Word hashes of a text column; with ``fold_case``, A-Z count as a-z."""
    data, offsets = text_buffer(texts)
    for first, last in row_slices(offsets):
        rows = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        yield Slice(first, *_words(part, rows, fold_case))


def _words(part: np.ndarray, rows: np.ndarray, fold_case: bool):
    if not len(part):
        none = np.zeros(0, np.int64)
        return np.zeros(len(rows), np.int64), np.zeros(0, np.uint64), part, none, none
    inside = ~_IS_SPACE[part]
    edge = np.zeros(len(part) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[rows] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return np.searchsorted(starts, rows), range_hashes(part, starts, ends, fold_case), part, starts, ends


def range_hashes(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """One hash per byte range of ``part``, the same for equal bytes wherever they stand."""
    up, down = _power_tables(len(part) + 1)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(_VALUES[fold_case][part] * up[: len(part)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per range of words, the same for equal words in a row wherever they stand."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` consecutive values; result i covers values i to i + width - 1."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : k + n] * _SHINGLE_FACTORS[k]
    return mix(total)
