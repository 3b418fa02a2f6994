"""Gap-free global row positions without moving all rows into one task.

A global ``row_number()`` over an unpartitioned window sorts everything in a
single task.  Here the rows are range-partitioned and sorted by the ordering
(a distributed sort), each row gets its position within its partition, and
the position of each partition's first row comes from the per-partition row
counts, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def global_positions(
    spark: SparkSession,
    df: DataFrame,
    order: list[Column],
    materialise_path: str,
    name: str = "position",
) -> DataFrame:
    """``df`` with a 1-based ``name`` column: the row's place in ``order`` (ties in any fixed order).

    The sorted and numbered rows are written to ``materialise_path`` before
    the offsets are computed, so the positions stay fixed even if tasks are
    retried, and the lineage is cut there.
    """
    numbered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id()
    )
    numbered.write.mode("overwrite").parquet(materialise_path)
    stored = spark.read.parquet(materialise_path)
    counts = stored.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_in_part").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per partition of the sort: a bounded lookup table.
    joined = stored.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    position = F.col("_offset") + (F.col("_in_part") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, position.cast("bigint")).drop("_part", "_in_part", "_offset", "_first")
