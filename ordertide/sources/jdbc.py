"""Incremental reads from a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc_since(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    since,
    until=None,
    options: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``since < column <= until``, the filter pushed to the database.

    Credentials and driver class come in ``options`` at run time.  With a
    numeric or ``TIMESTAMP`` ``partition_column`` and its bounds, the read is
    split over ``num_partitions`` parallel queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    cond = F.col(column) > F.lit(since).cast("timestamp")
    if until is not None:
        cond = cond & (F.col(column) <= F.lit(until).cast("timestamp"))
    return df.where(cond)
