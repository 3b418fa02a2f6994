"""File sources: the CSV export, landed JSON documents and static dimension CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.schemas import EXTRACT_FIELDS, RECORD_JSON_SCHEMA
from ordertide.sources._positions import numbered_in_file_order

_TEXT_EXTRACT = T.StructType([T.StructField(n, T.StringType()) for n in EXTRACT_FIELDS])


def read_order_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The 18-field export read by position, every field as text.

    Comma-delimited, double-quote quoting and escaping, UTF-8, header line
    skipped.  ``multi_line`` allows quoted fields holding line breaks; leave it
    off otherwise, since it stops Spark from splitting a file across tasks.
    Empty fields read as ``''``.  ``line_no`` numbers the data lines in file
    order starting at 2 (line 1 is the header); Spark's reader skips blank
    lines before numbering.
    """
    df = (
        spark.read.schema(_TEXT_EXTRACT)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # A CSV field is text: an empty field is '' (Spark's reader would give NULL).
    df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXTRACT_FIELDS])
    numbered = df.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    return numbered_in_file_order(spark, numbered).select("line_no", *EXTRACT_FIELDS)


def read_order_json(spark: SparkSession, path: str) -> DataFrame:
    """Order records landed as JSON array documents, read with the 19-field record schema.

    Missing keys read as NULL and extra keys are ignored.  Amounts are doubles.
    """
    return spark.read.schema(RECORD_JSON_SCHEMA).option("multiLine", True).option("allowSingleQuotes", False).json(path)


def read_dimension_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A static lookup CSV with a header (a leading byte-order mark and CRLF line ends are handled)."""
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)
