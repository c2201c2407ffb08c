"""Canonical, length-limited Huffman codes for token ids, encoded and decoded in arrays.

A block of ids becomes a bit string with a checkpoint every ``RUN`` ids.  The
stretches between checkpoints are independent, so all of a block's stretches
are decoded side by side, one table lookup per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

RUN = 64


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)  # which items of this level are single symbols
        merged = merged[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass(frozen=True)
class Codebook:
    """Code lengths of the ids in use; the codes follow from them."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray, limit: int = 18) -> Codebook:
        order = np.argsort(ids)
        return cls(np.asarray(ids)[order].astype(np.int64), code_lengths(np.asarray(counts)[order], limit))

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids by length and value, with their canonical codes."""
        order = np.lexsort((self.ids, self.lengths))
        lengths = self.lengths[order]
        # Each code is the sum of the code space that the earlier ones take.
        space = np.int64(1) << (self.width - lengths)
        return order, (np.cumsum(space) - space) >> (self.width - lengths)

    @property
    def width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _encoder(self) -> tuple[np.ndarray, np.ndarray]:
        order, codes = self._ranked
        size = int(self.ids.max(initial=0)) + 1
        code, length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        code[self.ids[order]], length[self.ids] = codes, self.lengths
        return code, length

    @cached_property
    def _decoder(self) -> np.ndarray:
        """For every string of ``width`` bits, the id it starts with and that code's length."""
        order, _ = self._ranked
        entry = (self.ids[order] << 5) | self.lengths[order]
        table = np.repeat(entry, np.int64(1) << (self.width - self.lengths[order]))
        return np.concatenate([table, np.ones((1 << self.width) - len(table), np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of a block, and the number of bits of each run as unsigned 16-bit numbers."""
        if not len(ids):
            return b"", b""
        code, length = self._encoder
        bits = length[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        word = starts >> 5
        value = code[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out = np.zeros((int(ends[-1]) >> 5) + 2, np.uint64)
        out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        data = out.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8]
        return data, np.add.reduceat(bits, np.arange(0, len(ids), RUN)).astype("<u2").tobytes()

    def decode(self, data: bytes, runs: bytes, size: int) -> np.ndarray:
        """The ``size`` ids of a block."""
        if not size:
            return np.zeros(0, np.int64)
        padded = data + bytes(-len(data) % 4 + 4 * (RUN + 2))  # room for reads past the last id
        word = np.frombuffer(padded, ">u4").astype(np.uint64)
        pair = (word[:-1] << np.uint64(32)) | word[1:]
        bits = np.frombuffer(runs, "<u2").astype(np.int64)
        at = np.cumsum(bits) - bits
        out = np.empty((RUN, len(bits)), np.int64)
        table, drop = self._decoder, np.uint64(64 - self.width)
        for step in range(min(RUN, size)):
            entry = table[(pair[at >> 5] << (at & 31).astype(np.uint64)) >> drop]
            out[step] = entry >> 5
            at += entry & 31
        return out.T.ravel()[:size]
