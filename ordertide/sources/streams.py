"""Streaming sources: tables landed as files, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.sources.tables import table_path


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` in ``data_dir`` as a stream: one Parquet file, or a folder whose new files are picked up as they land."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream takes a plain path for a folder; a pattern, which matches only this table, may also find a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_messages(
    spark: SparkSession,
    source: str,
    max_per_trigger: int = 10_000,
    fmt: str = "parquet",
    schema=None,
    options: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Message envelopes as a stream.

    For Kafka (``fmt="kafka"``) at most ``max_per_trigger`` records are taken
    per trigger.  For landed files the cap comes from the landing layout: the
    publisher writes at most ``max_per_trigger`` messages per file and each
    trigger takes ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.option("maxOffsetsPerTrigger", max_per_trigger).load()
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def kafka_envelopes(records: DataFrame) -> DataFrame:
    """Kafka records (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``) as envelopes.

    The record value is the payload, so it is base64-encoded into
    ``message.data`` and the rest of the collection path stays the same; the
    topic, partition and offset form the ack id and the message id.
    """
    position = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        position.alias("ack_id"),
        F.struct(
            F.base64(F.col("value")).alias("data"),
            position.alias("message_id"),
            F.col("timestamp").alias("publish_time"),
            F.col("key").cast("string").alias("ordering_key"),
        ).alias("message"),
        F.lit(None).cast("int").alias("delivery_attempt"),
    ).withColumn("message", F.col("message").withField("data", F.regexp_replace("message.data", r"[\r\n]", "")))
