"""Interpolated Kneser-Ney character models of order four, several at a time.

Characters are mapped to 64 symbols: one for everything that is not a letter,
26 for a to z, and 37 that the other letters share by code point.  A 4-gram thus
fits in 24 bits, so a model never holds more than 2**24 of them however large
the corpus is.  Counting runs on Spark over all texts; the estimate and the
lookup work on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = 64
ORDER = 4
# Texts are handled in groups of about this many characters, to bound memory.
GROUP_CHARS = 1 << 20


@cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point, upper and lower case alike."""
    table = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        ch = chr(cp)
        if ch.isalpha():
            low = ord(ch.lower()[0])
            table[cp] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``GROUP_CHARS`` characters together."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= GROUP_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams of all texts as 24-bit numbers, and where each text's begin.

    Runs of non-letters count as one.  Three blanks stand before and after
    each text, so its 4-grams do not depend on its neighbours.
    """
    gap = "\n" * (ORDER - 1)
    points = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "replace"), np.uint32)
    symbols = symbol_table()[points]
    starts = np.cumsum([0] + [len(t) + ORDER - 1 for t in texts]) + ORDER - 1
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    for back in range(1, ORDER):
        keep[starts - back] = True
    s = symbols[keep].astype(np.int32)
    codes = (s[:-3] << 18) | (s[1:-2] << 12) | (s[2:-1] << 6) | s[3:]
    return codes, (np.cumsum(keep) - keep)[starts[:-1]] - (ORDER - 1)


def count_grams(texts: DataFrame, text: str, group: str) -> DataFrame:
    """Occurrences of each 4-gram per value of ``group``, over all rows with a text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby(group, sort=False)[text]:
                part = list(part)
                for i, j in groups(part):
                    gram, n = np.unique(grams(part[i:j])[0], return_counts=True)
                    yield pd.DataFrame({"name": name, "gram": gram, "n": n})

    rows = texts.where(F.col(text).isNotNull() & F.col(group).isNotNull()).select(
        F.col(text), F.col(group).cast("string"))
    return (rows.mapInPandas(count, "name string, gram int, n long")
            .groupBy("name", "gram").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class CharModels:
    """Log probabilities (natural) of several models over one sorted array of 4-grams."""

    names: tuple[str, ...]
    keys: np.ndarray      # sorted 4-grams seen by any model
    seen: np.ndarray      # their log probability under each model
    backoff: np.ndarray   # log weight left for unseen ends, by 3-gram context
    lower: np.ndarray     # log probability given the last two symbols, by 3-gram

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, codes)
        at[at == len(self.keys)] = 0
        out = self.seen[at]
        miss = np.flatnonzero(self.keys[at] != codes)
        if len(miss):
            code = codes[miss]
            out[miss] = self.backoff[code >> 6] + self.lower[code & 0x3FFFF]
        return out

    def text_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probability of each text under each model, and its number of 4-grams."""
        sums, sizes = [np.zeros((0, len(self.names)))], [np.zeros(0, np.int64)]
        for i, j in groups(texts):
            codes, starts = grams(texts[i:j])
            sums.append(np.add.reduceat(self.log_probability(codes), starts, axis=0, dtype=np.float64))
            sizes.append(np.diff(np.append(starts, len(codes))))
        return np.concatenate(sums), np.concatenate(sizes)


def estimate(counts: pd.DataFrame, discount: float = 0.75) -> CharModels:
    """Interpolated Kneser-Ney models from the columns name, gram and n."""
    names = tuple(sorted(counts["name"].unique()))
    keys, row = np.unique(counts["gram"].to_numpy(np.int32), return_inverse=True)
    c = np.zeros((len(keys), len(names)))
    c[row, np.searchsorted(np.array(names), counts["name"].to_numpy(str))] = counts["n"]

    def grouped(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.column_stack([np.bincount(index, v, size) for v in values.T])

    def smoothed(count: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of an order from its (continuation) counts and the order below."""
        context = np.arange(len(count)) >> 6
        size = len(count) >> 6
        total, kinds = grouped(context, count, size), grouped(context, (count > 0) * 1.0, size)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(count - discount, 0) / np.maximum(total, 1)[context]
        return own + left[context] * lower[np.arange(len(count)) % len(lower)], left

    # A lower order counts the distinct symbols that come before each gram.
    three = grouped(keys & 0x3FFFF, (c > 0) * 1.0, SYMBOLS ** 3)
    two = grouped(np.arange(SYMBOLS ** 3) & 0xFFF, (three > 0) * 1.0, SYMBOLS ** 2)
    one = grouped(np.arange(SYMBOLS ** 2) & 0x3F, (two > 0) * 1.0, SYMBOLS)
    p1, _ = smoothed(one, np.full((SYMBOLS, len(names)), 1 / SYMBOLS))
    p2, _ = smoothed(two, p1)
    p3, _ = smoothed(three, p2)
    context = keys >> 6
    total = grouped(context, c, SYMBOLS ** 3)
    left = np.where(total > 0, discount * grouped(context, (c > 0) * 1.0, SYMBOLS ** 3)
                    / np.maximum(total, 1), 1.0)
    p4 = np.maximum(c - discount, 0) / np.maximum(total, 1)[context] + left[context] * p3[keys & 0x3FFFF]
    as32 = lambda p: np.log(p).astype(np.float32)
    return CharModels(names, keys, as32(p4), as32(left), as32(p3))


def fit(texts: DataFrame, text: str = "text", group: str | Column = "lang",
        discount: float = 0.75) -> CharModels | None:
    """Models of all texts, one per value of ``group``; None without any text.

    The driver receives one row per distinct 4-gram and model, at most 2**24
    per model.
    """
    named = texts.select(F.col(text).alias("text"),
                         (F.col(group) if isinstance(group, str) else group).alias("group"))
    counts = count_grams(named, "text", "group").toPandas()
    return estimate(counts, discount) if len(counts) else None
