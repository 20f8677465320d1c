"""Operators over monthly series, keyed by any number of series columns.

Each function takes ``keys`` (the series identity, such as the reporting entity) and the
order column; windows are always partitioned by the keys, so series never affect each other
and Spark can spread series over tasks. A series has one row per month, so a window partition
is bounded by the length of the calendar, not by the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import safe_pct_change


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def positional_growth(
    value: str,
    keys: Sequence[str],
    order: str = "report_month",
    periods: int = 1,
) -> Column:
    """Percentage change on the row ``periods`` positions back, gaps forward-filled.

    f(i) is the last non-NULL value at or before row i; the result is 100 * (f(i) / f(i-p) - 1),
    NULL on the first rows or when f(i-p) is NULL or 0. Growth is by position, not by calendar:
    a missing month makes the next row compare with the month before the gap.
    """
    w = series_window(keys, order)
    filled = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return safe_pct_change(filled, F.lag(filled, periods).over(w))


def with_positional_growth(
    df: DataFrame,
    columns: dict[str, tuple[str, int]],
    keys: Sequence[str],
    order: str = "report_month",
) -> DataFrame:
    """Add growth columns: ``{out: (value_column, periods)}``.

    The forward fill is computed once per value column and reused for every lag of it.
    """
    w = series_window(keys, order)
    filled_cols = {}
    for src, _ in columns.values():
        if src not in filled_cols:
            filled_cols[src] = f"__filled_{src}"
    out = df
    for src, tmp in filled_cols.items():
        out = out.withColumn(
            tmp, F.last(F.col(src), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
    for name, (src, periods) in columns.items():
        tmp = filled_cols[src]
        out = out.withColumn(name, safe_pct_change(F.col(tmp), F.lag(F.col(tmp), periods).over(w)))
    return out.drop(*filled_cols.values())


def calendar_growth(value: str, keys: Sequence[str], order: str = "report_month") -> Column:
    """Percentage change on the same series' calendar month before; NULL if that month is absent.

    With one row per month, the calendar month before, when present, is the previous row, so a
    lag and a date check replace a self-join.
    """
    w = series_window(keys, order)
    prev_month = F.lag(F.col(order)).over(w)
    prev = F.lag(F.col(value)).over(w)
    return F.when(prev_month == F.add_months(F.col(order), -1), safe_pct_change(F.col(value), prev))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the row with the smallest ``priority`` tuple, carrying ``payload``.

    Written as ``min(struct(priority..., payload...))`` so that the work is a hash aggregate with
    map-side partial aggregation: a hot key (one entity holding a third of all rows, or a month
    sent in hundreds of revisions) is reduced inside each task before the shuffle.
    """
    fields = list(priority) + [c for c in payload if c not in priority]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in fields])
