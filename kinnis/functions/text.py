"""Scalar column functions shared by reports, checks and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed around by the optimizer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals of the stored place names and their plain counterparts:
# the tables' case- and accent-insensitive collation treats each pair as equal.
FOLD_FROM = "ÄÖÕÜŠŽ"
FOLD_TO = "AOOUSZ"

# The as-of time the stored data describes; reports use it in place of NOW()
# so that results are reproducible.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key of the tables' collation.

    Trailing spaces are removed, the text is upper-cased and the accented
    capitals above are replaced by plain letters.  Leading spaces stay.  Two
    values are equal under the collation exactly when their keys are equal, and
    keys sort by code point.
    """
    return F.translate(F.upper(F.rtrim(_col(c))), FOLD_FROM, FOLD_TO)


def norm_enum(c: str | Column) -> Column:
    """Enumerated value as stored: trailing spaces removed, lower case."""
    return F.lower(F.rtrim(_col(c)))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def byte_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def has_text(c: str | Column) -> Column:
    """True when the value is not null and keeps a byte after trimming spaces.

    Never null, so it can be combined with ``|`` and ``~`` without
    three-valued surprises.
    """
    col = _col(c)
    return F.coalesce(col.isNotNull() & (byte_length(trim_spaces(col)) > 0), F.lit(False))


def timestamp_literal(ts: dt.datetime | str) -> Column:
    """A timestamp_ntz literal.

    The time is passed as text: a Python datetime would go through the time
    zones of the process and of the session.
    """
    text = ts if isinstance(ts, str) else ts.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def as_of_literal(as_of: dt.datetime | str | None = None) -> Column:
    """The job's notion of "now" as a timestamp_ntz literal, cut to whole seconds."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return timestamp_literal(as_of.replace(microsecond=0))


def minus_days(ts: Column, days: int) -> Column:
    """``ts - days * 24h``, keeping the time of day (not a date subtraction)."""
    return ts - F.make_dt_interval(F.lit(days))


def _less(ts: Column, minutes: Column, seconds: Column) -> Column:
    zero = F.lit(0)
    return ts - F.make_dt_interval(zero, zero, minutes, seconds)


def to_seconds(ts: str | Column) -> Column:
    """Drop fractional seconds.  Subtracting them needs no time zone, unlike ``date_trunc``."""
    return _less(_col(ts), F.lit(0), F.date_part(F.lit("second"), _col(ts)) % 1)


def to_hours(ts: str | Column) -> Column:
    """The start of the clock hour, without going through a time zone."""
    col = _col(ts)
    return _less(col, F.date_part(F.lit("minute"), col).cast("int"), F.date_part(F.lit("second"), col))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from one zone-less time to another."""
    gap = _col(end) - _col(start)
    part = lambda unit, size: F.date_part(F.lit(unit), gap).cast("double") * size
    return part("day", 86400) + part("hour", 3600) + part("minute", 60) + part("second", 1)
