"""Word and shingle hashes of many texts at once, with NumPy on their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A shingle is ``width`` words in a
row; a text with fewer words has its whole word sequence as its only shingle,
and a text without words has none.  Hashes have 64 bits and depend on the words
alone, so they can be compared between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 256), _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes and offsets, about ``SLICE_BYTES`` at a time; null counts as empty."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    for chunk in chunks:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="left"))
            stop = min(max(stop, start + 1), len(chunk))
            yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
            start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]  # words end where their text ends
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    # position of each byte in its word; the spaces after a word add nothing to its sum
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = (_LOWER[data[starts[0] :]].astype(np.uint64) + np.uint64(1)) * _powers_to(int(lengths.max()))[place]
    values[~inside[starts[0] :]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in order, repeats included, and where each text's shingles begin."""
    words, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    total = int(begins[-1])
    if not total:
        return np.zeros(0, np.uint64), begins
    at = np.arange(total) + np.repeat(bounds[:-1] - begins[:-1], counts)
    end = np.repeat(bounds[1:], counts)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(total, np.uint64)
    for k in range(width):
        out = out * _STEP + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(out), begins


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = WIDTH) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    for data, offsets in text_slices(texts):
        hashes, begins = shingle_hashes(data, offsets, width)
        for a, b in zip(begins[:-1], begins[1:]):
            own = np.sort(hashes[a:b])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            yield own
