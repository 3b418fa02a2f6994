"""Order-record rules: required fields and id lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.cursor import ts_literal
from ordertide.functions.money import decimals_to_double
from ordertide.schemas import ID_FIELDS, MAX_ID_LENGTH, RECORD_FIELDS, REQUIRED_FIELDS


def record_errors() -> Column:
    """Sorted names of the broken rules of a record row (an empty array when valid).

    Rules: every required field is not NULL, and ids have at most 32
    characters.  A NULL ``payment_type`` is allowed.
    """
    broken = []
    for c in sorted(set(REQUIRED_FIELDS) | set(ID_FIELDS)):
        failed = F.col(c).isNull() if c in REQUIRED_FIELDS else F.lit(False)
        if c in ID_FIELDS:
            failed = failed | F.coalesce(F.length(F.col(c)) > F.lit(MAX_ID_LENGTH), F.lit(False))
        broken.append(F.when(failed, F.lit(c)))
    return F.array_compact(F.array(*broken))


def validate_orders(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split record rows into (valid, rejects); rejects carry an ``errors`` array."""
    checked = df.withColumn("errors", record_errors())
    valid = checked.where(F.size("errors") == 0).drop("errors")
    rejects = checked.where(F.size("errors") > 0)
    return valid, rejects


def order_record_errors(order_log: DataFrame) -> DataFrame:
    """One row per order-log row breaking a rule: order_id, log_time, errors."""
    _, rejects = validate_orders(order_log)
    return rejects.select("order_id", "log_time", "errors")


def served_records(order_log: DataFrame, after, until) -> tuple[DataFrame, DataFrame]:
    """Validated records with ``after < log_time <= until``, amounts as double; and the invalid ones."""
    window = order_log.where((F.col("log_time") > ts_literal(after)) & (F.col("log_time") <= ts_literal(until)))
    valid, rejects = validate_orders(window)
    return decimals_to_double(valid.select(*RECORD_FIELDS)), rejects
