"""Reproducible random draws as column expressions.

Every draw hashes (seed, purpose, row index) with the built-in 64-bit
xxHash, so a value depends only on those three and never on partitioning,
task order or retries; ``F.rand`` would change with the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = float(1 << 53)


def draw(seed: int, purpose: str, idx: Column, *more: Column) -> Column:
    """A uniformly distributed signed 64-bit value for this seed, purpose and row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), idx, *more)


def draw_int(lo: int | Column, hi: int | Column, seed: int, purpose: str, idx: Column,
             *more: Column) -> Column:
    """Uniform integer in ``[lo, hi]`` (both inclusive)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    span = (hi_c - lo_c + 1).cast("bigint")
    return (lo_c + F.pmod(draw(seed, purpose, idx, *more), span)).cast("bigint")


def draw_unit(seed: int, purpose: str, idx: Column, *more: Column) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(draw(seed, purpose, idx, *more), F.lit(1 << 53)).cast("double") / F.lit(TWO_53)


def draw_choice(values: Sequence[str], seed: int, purpose: str, idx: Column,
                *more: Column) -> Column:
    """Uniform pick from a fixed list of strings."""
    arr = F.array(*[F.lit(v) for v in values])
    pos = draw_int(1, len(values), seed, purpose, idx, *more).cast("int")
    return F.element_at(arr, pos)


def draw_optional(p: float, value: Column, seed: int, purpose: str, idx: Column) -> Column:
    """``value`` with probability ``p``, otherwise null."""
    return F.when(draw_unit(seed, purpose, idx) < F.lit(p), value)


def draw_digits(width: int, seed: int, purpose: str, idx: Column) -> Column:
    """A fixed-width string of decimal digits (zip codes, phone numbers)."""
    n = draw_int(0, 10**width - 1, seed, purpose, idx)
    return F.lpad(n.cast("string"), width, "0")


def draw_past(span_seconds: int, as_of: Column, seed: int, purpose: str, idx: Column) -> Column:
    """A whole-second timestamp within ``span_seconds`` before ``as_of``."""
    back = draw_int(1, span_seconds, seed, purpose, idx)
    return F.timestamp_add("SECOND", -back, as_of).cast("timestamp_ntz")


def draw_sentences(count: int, words: Sequence[str], seed: int, purpose: str, idx: Column,
                   min_words: int = 4, max_words: int = 10) -> Column:
    """``count`` sentences of ``min_words``..``max_words`` words from ``words``."""
    arr = F.array(*[F.lit(w) for w in words])

    def sentence(j: Column) -> Column:
        length = draw_int(min_words, max_words, seed, purpose + ":len", idx, j)
        picked = F.transform(
            F.sequence(F.lit(1), length.cast("int")),
            lambda w: F.element_at(arr, draw_int(1, len(words), seed, purpose, idx, j, w)
                                   .cast("int")))
        text = F.array_join(picked, " ")
        return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20), F.lit("."))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(count)), sentence), " ")
