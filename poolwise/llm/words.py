"""Word hashes of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
WORD_SIZE = 1 << 64

#: Letters and digits in lower case; all other ASCII signs separate words (0).
LOWER = np.zeros(256, np.uint8)
LOWER[128:] = np.arange(128, 256)
for low, high in (("0", "9"), ("a", "z")):
    LOWER[ord(low) : ord(high) + 1] = np.arange(ord(low), ord(high) + 1)
LOWER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@lru_cache(maxsize=2)
def powers(size: int, base: int) -> np.ndarray:
    """base to the power 0, 1, ... modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of texts that lie one after the other in `data`.

    `bounds` has each text's start and the end last. Returns the hashes and each text's first word (and the count
    last). A word's hash depends on its letters alone, so it can be taken from one running sum over all texts.
    """
    letters = LOWER[data]
    inside = letters > 0
    before = np.concatenate([[False], inside[:-1]])
    before[bounds[:-1][bounds[:-1] < data.size]] = False  # a text's first letter starts a word
    starts = np.flatnonzero(inside & ~before)
    closes = np.concatenate([~inside[1:], [True]])
    closes[bounds[1:][bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & closes) + 1
    size = 1 << max(20, int(data.size).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers(size, BASE)[: data.size], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * powers(size, pow(BASE, -1, WORD_SIZE))[starts])
    return hashes, np.searchsorted(starts, bounds)


def text_groups(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about `most_bytes` together: first and last row, their UTF-8 bytes and bounds."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
