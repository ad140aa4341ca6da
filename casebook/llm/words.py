"""Words of many texts at once, as positions and hashes in one array of UTF-8 bytes.

All separators are ASCII, so words can be cut without decoding the texts.  Nothing here makes a
Python string per word, which keeps both time and memory near those of the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers for hashes modulo 2^64.
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# A value without pattern for each byte.
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * _A
    h = (h ^ (h >> np.uint64(29))) * _B
    return h ^ (h >> np.uint64(32))


def byte_class(characters: str) -> np.ndarray:
    """A table that tells for each byte whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more for the end).
    A NULL text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``size`` bytes that end with a text.  A text longer than that is worked
    through in parts, which end after a byte in the table ``cuts``."""
    start, end = 0, len(data)
    while start < end:
        stop = start + size
        while stop < end:
            cut = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if cut <= start and len(found := np.flatnonzero(cuts[data[start:stop]])):
                cut = start + int(found[-1]) + 1
            if cut > start:
                stop = cut
                break
            stop += size
        yield start, min(stop, end)
        start = stop


def hashes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: ``starts`` are the words' first bytes, in order, and
    ``counts`` tells for each byte whether it belongs to a word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _A, np.uint64))
    values = np.where(counts[starts[0]:], _BYTE[data[starts[0]:]] * power[place], np.uint64(0))
    return mixed(np.add.reduceat(values, starts - starts[0]))
