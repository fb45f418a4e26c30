"""Period-series operators: growth across gaps, forward fill, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powercast.functions.columns import pct_change


def last_known_before(value: str, keys: Sequence[str], order: str) -> Column:
    """The last non-NULL ``value`` of an earlier row of the same series.

    Gaps and NULLs are bridged by that value.  The window is partitioned by
    the series keys, so each series is ordered within one task; apply it
    after rolling up to periods, where a series is short.
    """
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return F.last(F.col(value), ignorenulls=True).over(w)


def growth(df: DataFrame, keys: Sequence[str], order: str, columns: dict[str, str],
           scale: float = 1.0) -> DataFrame:
    """Add ``scale * (x / previous - 1)`` for each ``{out: x}``, where previous
    is the last non-NULL x of an earlier period.  NULL for a series' first
    period, a NULL x, or a zero previous value."""
    prev = {out: last_known_before(src, keys, order) for out, src in columns.items()}
    return df.withColumns({out: pct_change(F.col(src), prev[out], scale)
                           for out, src in columns.items()})


def dedup_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal on ``keys`` are copies."""
    return df.dropDuplicates(list(keys))
