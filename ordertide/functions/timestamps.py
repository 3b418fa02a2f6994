"""Timestamp parsing, durations and conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.text import is_blank, strip_chars

EXPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_export_time(c: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz``.

    Blank text gives NULL.  Text that does not follow the pattern or names an
    impossible date also gives NULL; use :func:`export_time_fails` to tell the
    two apart.
    """
    text = strip_chars(c)
    return F.when(text.rlike(EXPORT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def export_time_fails(c: Column) -> Column:
    """True when the text is not blank yet does not parse as a time."""
    return ~is_blank(c) & parse_export_time(c).isNull()


def lenient_time(c: Column) -> Column:
    """Any text Spark reads as a timestamp, else NULL (never raises)."""
    return c.try_cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, floored, negative when ``end`` is earlier.

    Both ends are reduced to whole epoch seconds first.  Time-zone free for
    ``timestamp_ntz`` values.
    """
    seconds = F.unix_timestamp(end) - F.unix_timestamp(start)
    return F.floor(seconds / F.lit(3600)).cast("bigint")


def to_epoch_seconds(c: Column) -> Column:
    return F.unix_timestamp(c)


def to_epoch_millis(c: Column) -> Column:
    return F.unix_millis(c.cast("timestamp"))


def from_epoch_seconds(c: Column) -> Column:
    """Epoch seconds to ``timestamp_ntz`` wall time in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", c, epoch)


def format_time(c: Column, millis: bool = False) -> Column:
    """Text form ``YYYY-MM-DD HH:MM:SS`` (with ``.SSS`` when ``millis``)."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS" if millis else "yyyy-MM-dd HH:mm:ss")


def parse_time_text(c: Column) -> Column:
    """Text written by :func:`format_time` (or ISO-8601 with ``T``) back to ``timestamp_ntz``."""
    return c.try_cast("timestamp_ntz")


def convert_time_columns(df, cols: list[str], to: str):
    """Convert time columns in one projection.

    ``to`` is one of ``epoch_seconds``, ``epoch_millis``, ``text``,
    ``text_millis`` (from ``timestamp_ntz``), or ``timestamp`` (from epoch
    seconds or text back to ``timestamp_ntz``).
    """
    conversions = {
        "epoch_seconds": to_epoch_seconds,
        "epoch_millis": to_epoch_millis,
        "text": format_time,
        "text_millis": lambda c: format_time(c, millis=True),
    }

    def back(c: Column) -> Column:
        return F.when(c.cast("string").rlike(r"^-?[0-9]+$"), from_epoch_seconds(c.cast("bigint"))).otherwise(
            parse_time_text(c.cast("string"))
        )

    fn = back if to == "timestamp" else conversions[to]
    return df.withColumns({c: fn(F.col(c)) for c in cols})
