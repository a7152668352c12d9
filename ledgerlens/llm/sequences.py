"""Hashing words, byte strings and windows of many texts at once.

Texts are taken from an Arrow column as one block of UTF-8 bytes with offsets, so no Python string
is made. A hash of any stretch of symbols costs one subtraction and two multiplications, because it
is the difference of two prefix sums of ``key[symbol] * BASE**position`` (arithmetic modulo 2**64).
Null texts count as empty ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One odd 64-bit key for each byte, with capital letters kept apart or folded to small ones.
BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
FOLDED_KEYS = BYTE_KEYS.copy()
FOLDED_KEYS[65:91] = BYTE_KEYS[97:123]

#: Word bytes: all but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Word bytes: ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, kept for the next call."""
    p = _powers[base]
    while len(p) < n:
        p = _powers[base] = np.concatenate([p, p * np.uint64(pow(base, len(p), 2**64))])
    return p[:n]


def text_block(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and the offset at which each text begins (and the last ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = 1 << 20):
    """Ranges (first, end) of texts that hold about ``size`` bytes, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end
        first = end


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(BASE, len(symbols)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of symbols[start:end]; equal stretches have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each maximal run of word bytes starts and ends; no word crosses two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    change = np.empty(len(data) + 1, bool)
    change[0], change[1:] = inside[0], inside[1:] != inside[:-1]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = np.unique(edges[inside[edges] & inside[edges - 1]])
    bounds = np.flatnonzero(change)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    return bounds[::2], bounds[1::2]


def word_hashes(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray = BYTE_KEYS, is_word: np.ndarray = NOT_SPACE):
    """(hash, number of its text, start, end) of every word."""
    starts, ends = word_bounds(data, offsets, is_word)
    hashes = stretch_hash(prefix_sums(keys[data]), starts, ends)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1, starts, ends
