"""Collection runs: pulled message envelopes into staging, with counts and rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.collect import decode_envelopes, redelivered_records, rows_to_add, staging_rows
from ordertide.operators.collect import LOG_DATE, batch_counts, stored_keys_that_can_collide
from ordertide.operators.collect import message_rejects as rejects_of
from ordertide.operators.dedupe import anti_join_keys, first_per_key
from ordertide.operators.message_fields import profile_message_fields as fields_of
from ordertide.operators.ranking import global_positions
from ordertide.plans.incremental import materialise
from ordertide.schemas import RECORD_KEY, STAGED_COLUMNS
from ordertide.sources.tables import is_missing_path, read_table
from ordertide.workspace import new_run_dir

MAX_MESSAGES_PER_RUN = 10_000

_KEY_SCHEMA = "order_id string, order_item_id int, payment_sequential int, log_time timestamp_ntz"


def _latest_publish_time(messages: DataFrame) -> datetime:
    """Default load time of a run: when its newest message was published (UTC wall time)."""
    latest = messages.agg(F.max(F.col("message.publish_time")).alias("t")).select(
        F.to_utc_timestamp(F.col("t"), F.current_timezone()).cast("timestamp_ntz").alias("t")
    ).first()[0]
    return latest or datetime(2000, 1, 1)


def _stored_keys(spark: SparkSession, existing_staging: DataFrame | None, target: str) -> DataFrame | None:
    """Record keys already stored: the given staging table plus what earlier runs appended to ``target``."""
    given = None if existing_staging is None else existing_staging.select(*RECORD_KEY, F.to_date("log_time").alias(LOG_DATE))
    try:
        # With its schema given, a folder that no run has added a row to is an empty table.
        appended = spark.read.schema(f"{_KEY_SCHEMA}, {LOG_DATE} date").parquet(target).select(*RECORD_KEY, LOG_DATE)
    except Exception as error:
        if is_missing_path(error):
            return given
        raise
    return appended if given is None else given.unionByName(appended)


def run_collection(
    spark: SparkSession,
    messages: DataFrame,
    existing_staging: DataFrame | None,
    load_time,
    root: str,
) -> dict:
    """One collection run: decode, quarantine rejects, append new keys to staging, count.

    The decoded batch is materialised once; the quarantine, the staging
    append and the counts all read that copy.
    """
    decoded = materialise(spark, decode_envelopes(messages), f"{root}/decoded")
    decoded.where(F.col("reason").isNotNull()).select("ack_id", "message_id", "reason").write.mode("overwrite").parquet(
        f"{root}/quarantine"
    )
    stored_keys = _stored_keys(spark, existing_staging, f"{root}/staging")
    added = rows_to_add(staging_rows(decoded, load_time), stored_keys)
    added_path = f"{root}/added"
    added.write.mode("overwrite").parquet(added_path)
    stored = spark.read.schema(added.schema).parquet(added_path)
    # Cursor reads take the load days of their range, and the search for stored keys the log days of its batch.
    dated = stored.withColumns({"load_date": F.to_date("timestamp"), LOG_DATE: F.to_date("log_time")})
    dated.write.mode("append").partitionBy("load_date", LOG_DATE).parquet(f"{root}/staging")
    counts = batch_counts(decoded).first()
    return {"fetched": counts.fetched, "failed": counts.failed, "added": stored.count(), "rows": stored}


def collect_messages_to_staging(
    spark: SparkSession, data_dir: str, load_time=None, work_dir: str | None = None
) -> DataFrame:
    """Decode pulled envelopes into staging rows not yet stored; returns the rows added."""
    messages = read_table(spark, data_dir, "order_messages")
    load_time = load_time if load_time is not None else _latest_publish_time(messages)
    root = work_dir or new_run_dir(spark, "collect")
    result = run_collection(spark, messages, read_table(spark, data_dir, "order_staging"), load_time, root)
    return result["rows"].select(*STAGED_COLUMNS)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes whose payload does not decode into an order record, with the reason."""
    return rejects_of(read_table(spark, data_dir, "order_messages"))


def profile_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that messages carry, of which types and since when, with the known fields that some lack."""
    return fields_of(read_table(spark, data_dir, "order_messages"))


def collect_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched, failed and added counts of one collection run over all pulled messages.

    One plan, no writes: every envelope contributes to ``fetched`` (and to
    ``failed`` when undecodable), every new record key to ``added``; the two
    row sets are unioned and summed in a single aggregate.
    """
    decoded = decode_envelopes(read_table(spark, data_dir, "order_messages"))
    keys = decoded.where(F.col("reason").isNull()).select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    new_keys = anti_join_keys(keys, stored_keys_that_can_collide(keys, read_table(spark, data_dir, "order_staging")), RECORD_KEY)
    flags = decoded.select(
        F.lit(1).alias("f"), F.col("reason").isNotNull().cast("int").alias("x"), F.lit(0).alias("a")
    ).unionByName(new_keys.select(F.lit(0).alias("f"), F.lit(0).alias("x"), F.lit(1).alias("a")))
    return flags.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fetched"),
        F.coalesce(F.sum("x"), F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("added"),
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records that arrived more than once: copies, distinct ack ids, distinct message ids."""
    return redelivered_records(decode_envelopes(read_table(spark, data_dir, "order_messages")))


def collect_until_drained(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_MESSAGES_PER_RUN, work_dir: str | None = None
) -> DataFrame:
    """Collection runs of at most ``max_messages`` envelopes, in publish order, until none are left.

    Round r takes the next ``max_messages`` rows by (publish_time, ack_id).
    Positions come from a distributed sort; a key is added in the first round
    that holds a decodable copy of it.  Output per round: fetched, failed,
    added.
    """
    root = work_dir or new_run_dir(spark, "drain")
    messages = read_table(spark, data_dir, "order_messages")
    order = [F.col("message.publish_time").asc_nulls_last(), F.col("ack_id").asc_nulls_last()]
    positioned = global_positions(spark, messages, order, f"{root}/positions")
    rounds = positioned.withColumn("round", (F.floor((F.col("position") - 1) / F.lit(max_messages)) + 1).cast("int"))
    decoded = decode_envelopes(rounds, keep=["round"])
    per_round = decoded.groupBy("round").agg(
        F.count("*").alias("fetched"), F.count_if(F.col("reason").isNotNull()).alias("failed")
    )
    first_round = decoded.where(F.col("reason").isNull()).groupBy(*RECORD_KEY).agg(F.min("round").alias("round"))
    added = first_round.groupBy("round").agg(F.count("*").alias("added"))
    return per_round.join(added, "round", "left").select(
        "round", "fetched", "failed", F.coalesce(F.col("added"), F.lit(0)).cast("bigint").alias("added")
    )


def dedupe_staging_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staging row per record key: earliest load time, then smallest id; all columns kept."""
    staging = read_table(spark, data_dir, "order_staging")
    cols = ["id"] + STAGED_COLUMNS
    return first_per_key(staging.select(*cols), RECORD_KEY, [F.col("timestamp"), F.col("id")])


def newest_published_first(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Staging rows ranked by publish time descending (NULLs first), ties by id; ranks 1..n."""
    root = work_dir or new_run_dir(spark, "newest-first")
    staging = read_table(spark, data_dir, "order_staging").select("id", "publish_time")
    order = [F.col("publish_time").desc_nulls_first(), F.col("id").asc()]
    return global_positions(spark, staging, order, f"{root}/positions", name="rank").select("id", "publish_time", "rank")
