"""Word and string hashing of many texts at once, on the bytes that Arrow holds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random odd number per byte value, and per place in a shingle; the same in every process.
RANDOM = np.random.default_rng(11).integers(1, 2 ** 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def blocks(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes; a longer text is a run of its own."""
    out, first = [], 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        out.append((first, last))
        first = last
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place."""
    h ^= h >> np.uint64(32)
    h *= BASE
    h ^= h >> np.uint64(29)
    return h


def powers(n: int) -> np.ndarray:
    table = np.full(max(n, 1), BASE)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def shingle_sets(data: np.ndarray, ends: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as ascending hashes, ASCII letters in lower case.

    A text with fewer words has its whole word sequence as its one shingle.
    """
    word = ~SPACES[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    heads = ends[:-1][np.diff(ends) > 0]
    starts[heads] = word[heads]
    first = np.flatnonzero(starts)
    count = np.diff(np.searchsorted(first, ends))
    if not len(first):
        return [np.zeros(0, np.uint64)] * (len(ends) - 1)
    at = np.cumsum(word)[first] - 1
    letters = LOWER[data[word]]
    length = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, length)
    hashes = mixed(np.add.reduceat(RANDOM[letters] * powers(int(length.max()))[place], at))
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(shingle):
        grams[:len(hashes) - k] += hashes[k:] * RANDOM[256 + k]
    mixed(grams)
    out, begin = [], 0
    for n in count.tolist():
        if n >= shingle:
            out.append(np.unique(grams[begin:begin + n - shingle + 1]))
        else:
            whole = (hashes[begin:begin + n] * RANDOM[300:300 + n]).sum(dtype=np.uint64, keepdims=True)
            out.append(mixed(whole) if n else whole[:0])
        begin += n
    return out
