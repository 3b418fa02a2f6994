"""Cursor filters, high-water marks and "latest row" lookups for incremental runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CURSOR = "2000-01-01 00:00:00"


def ts_literal(value, data_type: str = "timestamp_ntz") -> Column:
    """A typed timestamp literal at full precision (text, datetime or Column).

    For a ``timestamp`` (instant) column the wall-clock value is read as UTC.
    """
    if data_type == "timestamp":
        return utc_instant(value)
    if isinstance(value, Column):
        return value.cast(data_type)
    # As text: a naive datetime would be read in the time zone of the host.
    return F.lit(str(value)).cast(data_type)


def utc_instant(value) -> Column:
    """A ``timestamp`` literal for wall-clock text or a naive datetime read as UTC."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.concat(F.lit(str(value)), F.lit("Z")).cast("timestamp")


def rows_after_cursor(df: DataFrame, column: str, cursor) -> DataFrame:
    """Rows with ``column > cursor``; NULL times never match."""
    return df.where(F.col(column) > ts_literal(cursor, dict(df.dtypes)[column]))


# Date partition column written beside a load-time column, for partition pruning.
LOAD_DATE = "load_date"


def rows_between(df: DataFrame, column: str, after, until) -> DataFrame:
    """Rows with ``after < column <= until`` (the upper bound fixed by the caller).

    When the table is partitioned by ``load_date`` (the date of ``column``),
    the same bounds are applied to that column too, so only the partitions
    of the range are read.
    """
    t = dict(df.dtypes)[column]
    cond = (F.col(column) > ts_literal(after, t)) & (F.col(column) <= ts_literal(until, t))
    if LOAD_DATE in df.columns and t == "timestamp_ntz":
        low, high = ts_literal(after, t), ts_literal(until, t)
        cond = cond & (F.col(LOAD_DATE) >= F.to_date(low)) & (F.col(LOAD_DATE) <= F.to_date(high))
    return df.where(cond)


def gate(df: DataFrame, column: str, cursor) -> DataFrame:
    """One row: ``has_new`` and ``new_rows`` for rows after the cursor."""
    new = rows_after_cursor(df, column, cursor)
    return new.agg(F.count("*").alias("new_rows")).select(
        (F.col("new_rows") > 0).alias("has_new"), "new_rows"
    )


def has_new_rows(df: DataFrame, column: str, cursor) -> bool:
    """True when at least one row lies after the cursor (stops at the first row found)."""
    return not rows_after_cursor(df, column, cursor).isEmpty()


def high_water_mark(df: DataFrame, column: str, cursor) -> DataFrame:
    """One row: ``next_cursor`` = greatest ``column`` after the cursor, else the cursor itself."""
    t = dict(df.dtypes)[column]
    new = rows_after_cursor(df, column, cursor)
    return new.agg(F.coalesce(F.max(column), ts_literal(cursor, t)).alias("next_cursor"))


def latest_row(df: DataFrame, time_col: str, tie_breakers: list[str]) -> DataFrame:
    """The row with the greatest non-NULL ``time_col``; ties go to the smallest tie-breakers.

    Planned as a top-1 (``TakeOrderedAndProject``): each task keeps its best
    row and only those rows are merged, so no sort of the whole table happens.
    """
    order = [F.col(time_col).desc()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return df.where(F.col(time_col).isNotNull()).orderBy(*order).limit(1)
