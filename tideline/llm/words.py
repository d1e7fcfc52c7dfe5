"""Words of whole Arrow text columns as 64-bit hashes, without a Python step for each word.

A word is a run of bytes without ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row's begin (one more entry for the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more entry for the end)."""
    return hashes_and_endings(column)[:2]


def hashes_and_endings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` and a number for the last two letters of each word that ends in letters."""
    data, offsets = text_bytes(column)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = rows[1:] - 1
    ends[last] = inside[last]
    if len(data):
        ends[-1] = inside[-1]
    stop = np.flatnonzero(ends) + 1
    # Byte i of the column weighs step^i; dividing by the word's first weight makes equal words equal.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_STEP, len(data)), out=total[1:])
    hashes = mix((total[stop] - total[start]) * _powers(_BACK, len(data))[start]) if len(start) else np.zeros(0, np.uint64)
    # Punctuation at the end says little about a word: step over one sign.
    last = stop - 1
    last = np.where((data[last] < 48) & (last > start), last - 1, last) if len(start) else last
    endings = (_BYTE[data[last]] + np.where(last > start, _BYTE[data[last - 1]] * _STEP, np.uint64(0))) if len(start) else hashes
    return hashes, np.searchsorted(start, offsets), endings


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles of each row, ascending, and where each row's begin.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    words, at = word_hashes(column)
    counts = np.diff(at)
    joined = words.copy()
    for k in range(1, width):
        joined[: len(words) - k] = mix(joined[: len(words) - k] * _STEP + words[k:])
    keep = np.ones(len(words), bool)
    for k in range(1, width):
        ends = at[1:][counts >= k] - k
        keep[ends] = False
    owner = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    for row in short:
        value = np.array([counts[row]], np.uint64)
        for word in words[at[row] : at[row + 1]]:
            value = mix(value * _STEP + word)
        joined[at[row]], keep[at[row]] = value[0], True
    joined, owner = joined[keep], owner[keep]
    order = np.lexsort((joined, owner))
    joined, owner = joined[order], owner[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
    return joined[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
