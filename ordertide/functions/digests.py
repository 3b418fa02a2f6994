"""Digests of whole rows, to compare rows without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """A 256-bit digest of these columns; rows that are equal in all of them share it."""
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"ignoreNullFields": "false", "timestampFormat": times, "timestampNTZFormat": times}
    return F.sha2(F.to_json(F.struct(*columns), options), 256)
