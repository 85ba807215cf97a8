"""Many texts at once as numpy arrays: bytes, word bounds and word hashes.

A text column arrives in Arrow batches, whose UTF-8 bytes lie in one buffer.
The functions here find and hash all words of many texts with a few array
operations, without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 21

#: Byte values that belong to words when words are split at white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Byte values of letters, digits and all characters beyond ASCII, after lower-casing.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins (with a last end); null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``limit`` bytes, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (with a last total).

    No word crosses the end of a text.
    """
    inside = word_bytes[data]
    full = np.flatnonzero(np.diff(bounds))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    for edge, at in ((opens, bounds[full]), (closes, bounds[full + 1] - 1)):
        edge[at] = inside[at]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: differences of one running sum, shifted to the word's start."""
    steps = np.ones((2, len(data) + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, :-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words of each text, and the number of runs before each text.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(size):
        sums = sums * np.uint64(0xC2B2AE3D27D4EB4F) + padded[k:k + len(words)]
    last = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    keep = last >= size
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        at, whole = first[i], np.uint64(counts[i])
        for w in words[at:first[i + 1]]:
            whole = np.array([whole], np.uint64) * np.uint64(0xA0761D6478BD642F) + w
        sums[at], keep[at] = whole[0], True
    runs = np.concatenate([[0], np.cumsum(keep)])
    return mixed(sums[keep]), runs[first]
