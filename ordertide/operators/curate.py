"""Curation of staged order records into the order fact.

The chain is: round the amounts, parse the two business times, derive
``delivery_time`` in floored hours, drop the operational columns, cast amounts
to double, and finally drop every row with a NULL (or NaN) in any kept column.
The order matters: NULLs in the dropped columns must not remove a row.  The
chain contains no action, so it also runs on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.money import decimals_to_double, round_money
from ordertide.functions.timestamps import hours_between, lenient_time
from ordertide.schemas import CURATION_DROPPED, FACT_COLUMNS, MONEY_FIELDS


def round_amounts(df: DataFrame, cols: list[str] = MONEY_FIELDS, scale: int = 2) -> DataFrame:
    return df.withColumns({c: round_money(F.col(c), scale) for c in cols})


def parse_business_times(df: DataFrame) -> DataFrame:
    cols = ["order_purchase_timestamp", "order_delivered_customer_date"]
    return df.withColumns({c: lenient_time(F.col(c)) for c in cols})


def add_delivery_time(
    df: DataFrame,
    start: str = "order_purchase_timestamp",
    end: str = "order_delivered_customer_date",
) -> DataFrame:
    """``delivery_time`` = floor((end - start seconds) / 3600); negatives kept."""
    return df.withColumn("delivery_time", hours_between(F.col(start), F.col(end)))


def drop_operational_columns(df: DataFrame) -> DataFrame:
    """Drop the columns curation does not keep; absent names are ignored."""
    return df.drop(*CURATION_DROPPED)


def prepare_fact_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curation up to, but not including, the final completeness filter; ``keep`` names further columns."""
    out = (
        df.transform(round_amounts)
        .transform(parse_business_times)
        .transform(add_delivery_time)
        .transform(drop_operational_columns)
        .transform(decimals_to_double)
    )
    return out.select(*FACT_COLUMNS, *keep)


def is_complete(df: DataFrame):
    """True when no column of ``df`` is NULL (or NaN in a float column), as ``na.drop`` decides."""
    types = dict(df.dtypes)
    checks = []
    for c in df.columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        checks.append(ok)
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows with NULL or NaN in any column; ``''`` and ``[]`` are kept."""
    return df.na.drop(how="any")


def curate(df: DataFrame) -> DataFrame:
    """Staging rows to order-fact rows, always with the fact schema."""
    return df.transform(prepare_fact_columns).transform(drop_incomplete_rows)


def null_counts_by_column(df: DataFrame) -> DataFrame:
    """For each fact column, the number of rows where it is NULL (or NaN) before the final drop.

    One pass over the data: all counts are computed in a single aggregate and
    then unpivoted into (column_name, rows).
    """
    prepared = prepare_fact_columns(df)
    types = dict(prepared.dtypes)

    def missing(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = prepared.agg(*[F.count_if(missing(c)).alias(c) for c in FACT_COLUMNS])
    return counts.unpivot([], FACT_COLUMNS, "column_name", "rows")
