"""Parsers for the two list notations of the order export, and list-to-JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.text import WHITESPACE

# One element of an array literal: a double-quoted string with backslash
# escapes, or unquoted text without quotes, commas, braces or backslashes.
# Repetition is possessive, so its depth never grows with the text.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE = r'[^\s",{}\\](?:[^",{}\\]*[^\s",{}\\])?'
_ELEMENT = f"(?:{_QUOTED}|{_BARE})"
ARRAY_LITERAL_PATTERN = rf"^\s*\{{\s*(?:{_ELEMENT}\s*(?:,\s*{_ELEMENT}\s*)*+)?\}}\s*\z"
ELEMENT_PATTERN = _ELEMENT


def parse_brace_list(c: Column) -> Column:
    """``{a, b}`` to ``[a, b]``.

    The braced body is split on every comma (quotes are not special) and each
    item is trimmed.  Empty, blank-bodied, unbraced or NULL text gives ``[]``,
    never NULL.
    """
    body = F.substring(c, F.lit(2), F.length(c) - F.lit(2))
    braced = c.startswith("{") & c.endswith("}") & (F.length(c) >= 2)
    nonblank = F.btrim(body, F.lit(WHITESPACE)) != F.lit("")
    items = F.transform(F.split(body, ",", -1), lambda x: F.btrim(x, F.lit(WHITESPACE)))
    return F.when(braced & nonblank, items).otherwise(F.array().cast("array<string>"))


def is_array_literal(c: Column) -> Column:
    """True when the text is a well-formed one-dimensional array literal."""
    return F.coalesce(c.rlike(ARRAY_LITERAL_PATTERN), F.lit(False))


def parse_array_literal(c: Column) -> Column:
    """Array-literal text (``{a,"b,c",NULL}``) to ``array<string>``.

    Double quotes group commas and allow backslash escapes; a bare ``NULL``
    is a NULL element.  Malformed text gives NULL (check with
    :func:`is_array_literal`).
    """
    tokens = F.regexp_extract_all(c, F.lit(ELEMENT_PATTERN), 0)

    def element(t: Column) -> Column:
        quoted = t.startswith('"')
        unquoted = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - F.lit(2)), r"\\(.)", "$1")
        return F.when(quoted, unquoted).when(F.upper(t) == F.lit("NULL"), F.lit(None)).otherwise(t)

    return F.when(is_array_literal(c), F.transform(tokens, element))


def array_to_json_text(c: Column) -> Column:
    """JSON text of a string array with ``", "`` between items; NULL gives ``null``."""
    parts = F.transform(c, lambda e: F.regexp_extract(F.to_json(F.array(e)), r"^\[(.*)\]$", 1))
    return F.coalesce(F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]")), F.lit("null"))


def json_text_to_array(c: Column) -> Column:
    """JSON array text back to ``array<string>``; ``null`` or unparseable gives NULL."""
    return F.from_json(c, "array<string>")
