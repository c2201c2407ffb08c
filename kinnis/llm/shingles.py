"""Hashed word shingles of whole texts, computed in arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of the multiplier and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    out = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(1 << bits, base)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, A to Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    space = np.concatenate([[True], SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    up, down = powers(max(16, int(len(data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(byte_values()[data] * up[:len(data)])])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle."""
    word = word_hashes(text or "")
    width = min(words, len(word))
    if not width:
        return word
    total = np.full(len(word) - width + 1, np.uint64(width))
    for i in range(width):
        total = mixed(total * MULTIPLIER + word[i:len(word) - width + 1 + i])
    return np.unique(total)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if not len(a) or not len(b):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
