"""Scalar column expressions: safe logs, codes, break dummies and local time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def names_with(df: DataFrame, part: str, without: Iterable[str] = ()) -> list[str]:
    """Columns whose name contains ``part``, in the table's order."""
    return [c for c in df.columns if part in c and c not in set(without)]


def safe_log(c: str | Column) -> Column:
    """Natural log; NULL for NULL, NaN, zero or negative input."""
    x = col(c)
    return F.when((x > 0) & ~F.isnan(x), F.log(x))


def safe_exp(c: str | Column) -> Column:
    """Level from a log value; plain ``exp`` with no bias correction."""
    return F.exp(col(c))


def break_dummy(period: str | Column, at: int) -> Column:
    """1 from the break period on (inclusive), else 0."""
    return (col(period) >= F.lit(at)).cast("int")


def norm_code(c: str | Column) -> Column:
    """Trimmed lower-case code, for comparing free-typed labels."""
    return F.lower(F.trim(col(c)))


def collapse_ws(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def pct_change(cur: str | Column, prev: str | Column, scale: float = 1.0) -> Column:
    """``scale * (cur / prev - 1)``; NULL when either is NULL or prev is 0."""
    c, p = col(cur), col(prev)
    return F.when(c.isNotNull() & p.isNotNull() & (p != 0), F.lit(scale) * (c / p - 1))


def local_wallclock(ts: str | Column, time_zone: str | Column) -> Column:
    """Wall-clock time of an instant in an IANA zone, as TIMESTAMP_NTZ.

    The instant is first read in the session zone and then moved to the
    target zone, so the result does not depend on the session setting.
    Year, day and hour taken from it are those of the local calendar.
    """
    tz = F.lit(time_zone) if isinstance(time_zone, str) and "/" in time_zone else col(time_zone)
    return F.convert_timezone(None, tz, col(ts))


def utc_wallclock(ts: str | Column) -> Column:
    """Wall-clock time of an instant in UTC, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), col(ts))
