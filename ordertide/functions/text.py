"""Text cleaning for loaded dimension and export values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when values are trimmed.
WHITESPACE = " \t\r\n\x0b\x0c"
BYTE_ORDER_MARK = "\ufeff"


def strip_chars(c: Column, chars: str = WHITESPACE) -> Column:
    """Remove the given characters from both ends (plain ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(chars))


def rstrip_chars(c: Column, chars: str = WHITESPACE) -> Column:
    return F.rtrim(c, F.lit(chars))


def drop_leading_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")


def clean_label(c: Column) -> Column:
    """Leading byte-order mark removed and surrounding white space trimmed."""
    return strip_chars(drop_leading_bom(c))


def match_key(c: Column) -> Column:
    """Name used to match categories: leading BOM and trailing white space removed."""
    return rstrip_chars(drop_leading_bom(c))


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip_chars(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept as is."""
    return F.when(~is_blank(c), c)


def empty_to_null(c: Column) -> Column:
    """Exactly ``''`` becomes NULL; white space is kept."""
    return F.nullif(c, F.lit(""))


def normalise_code(c: Column) -> Column:
    """Upper-cased code with surrounding white space removed."""
    return F.upper(strip_chars(c))
