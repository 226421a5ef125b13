"""Whole texts as numpy arrays inside tasks: bytes, words and hashes of word runs.

All functions work on a slice of a text column at once: the UTF-8 bytes of
consecutive texts in one array and the bounds of each text in it. Hashes are 64-bit
polynomial sums that depend on content only, never on the place in the slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tiltwatch.functions.shipping import ship_with_tasks

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below ``length``; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < length:
        factors = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit constants."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


#: A code per byte value for hashing; none is zero.
BYTE_CODES = constants(256, seed=1)


def utf8_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``slice_bytes``, never inside a text.

    Yields the first row, the bytes of its run and the bounds of each text in
    them. A null text reads as empty.
    """
    if len(column) == 0:
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), row + 60_000, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_codes(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Hash code per byte value: 0 for bytes between words; A-Z count as a-z if ``fold_case``."""
    codes = BYTE_CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


def word_hashes(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per word of the slice, the word bounds of each text, and where each word starts."""
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), np.empty(0, np.int64)
    values = codes[data]
    inside = values != 0
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    fresh[firsts] = inside[firsts]
    starts = np.flatnonzero(fresh)
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64), starts
    sums = np.add.reduceat(values * powers(BASE, len(data)), starts)
    return mixed(sums * powers(UNBASE, len(data))[starts]), np.searchsorted(starts, bounds), starts


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ``size`` - 1 words have none."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for offset, factor in enumerate(constants(size, seed=2)):
        total += words[offset : offset + count] * factor
    return mixed(total)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and the text of each.

    A text of fewer words, but not none, gives one hash of all its words.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = run_hashes(words, size)
    inside = bounds[1:][owner[: len(runs)]] - np.arange(len(runs)) >= size
    values, owners = runs[inside], owner[: len(runs)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for offset, factor in enumerate(constants(size, seed=2)):
            has = counts[short] > offset
            total[has] += words[bounds[short][has] + offset] * factor
        values, owners = np.concatenate([values, mixed(total)]), np.concatenate([owners, short])
    return values, owners


ship_with_tasks(__name__)
