"""Amount and integer handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal that fits decimal(10,2): at most 8 integer and 2 fraction digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def parse_plain_int(c: Column) -> Column:
    """Optional sign and digits within int range, else NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_plain_amount(c: Column) -> Column:
    """A plain decimal number that fits ``decimal(10,2)``, else NULL."""
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(T.DecimalType(10, 2)))


def round_money(c: Column, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(c, scale)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double."""
    cols = {f.name: F.col(f.name).cast("double") for f in df.schema.fields if isinstance(f.dataType, T.DecimalType)}
    return df.withColumns(cols) if cols else df
