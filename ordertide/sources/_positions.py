"""Line numbers for rows read from text files, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_in_file_order(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Adds ``line_no`` from ``_file`` and the increasing ``_pos`` Spark assigns while reading.

    Within one file, splits are read in order and ``_pos`` rises with the
    position, so the rank of ``_pos`` per file is the row's place.  Counting
    per (file, split) and adding the counts of earlier splits keeps the work
    distributed; only the small per-split count table is windowed.
    """
    tagged = df.withColumn("_split", F.spark_partition_id())
    counts = tagged.groupBy("_file", "_split").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(F.broadcast(offsets.select("_file", "_split", "_offset", "_first")), ["_file", "_split"])
    line = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(2)
    return joined.withColumn("line_no", line.cast("bigint")).drop("_file", "_split", "_pos", "_offset", "_first")
