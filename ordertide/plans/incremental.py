"""Incremental curation of staging into the order fact.

A run takes the staging rows loaded after the committed cursor and up to an
upper bound fixed once for the run, curates them, writes the batch to the
warehouse table and the Parquet folder, and only then commits the new cursor
(the greatest raw load time of the batch, so the cursor advances even when
curation removes every row).  The batch is materialised once under the run
folder and both sinks are written from that copy; each sink overwrites only
the batch's own partition, so a retry never stores a row twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.curate import curate, drop_incomplete_rows, is_complete, prepare_fact_columns
from ordertide.operators.cursor import DEFAULT_CURSOR, gate, high_water_mark, rows_between, utc_instant
from ordertide.operators.dedupe import anti_join_keys, first_per_key
from ordertide.schemas import FACT_COLUMNS
from ordertide.sinks.batch_log import Batch, BatchLog
from ordertide.sinks.facts import FolderSink, fact_sinks, write_fanout
from ordertide.sources.tables import read_table
from ordertide.workspace import new_run_dir

LOAD_TIME = "timestamp"


def now_utc() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back: later actions reuse the copy and the lineage ends here."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_fact(spark: SparkSession, sink: FolderSink) -> DataFrame:
    return sink.read(spark).select(*FACT_COLUMNS)


def curate_first_complete(staging: DataFrame) -> DataFrame:
    """Fact rows and their staging ``id``, one for each ack id: of its rows that survive curation, the one with the smallest id."""
    # Curation drops the id itself.
    prepared = prepare_fact_columns(staging.withColumn("_first", F.col("id")), keep=("_first",))
    return first_per_key(drop_incomplete_rows(prepared), ["ack_id"], [F.col("_first")]).withColumnRenamed("_first", "id")


class IncrementalCuration:
    """Curation state and sinks of one curated fact, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, sinks: list[FolderSink] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sinks = sinks if sinks is not None else fact_sinks(self.root)
        self.log = BatchLog(spark, f"{self.root}/state")

    def cursor(self, default=DEFAULT_CURSOR) -> datetime:
        last = self.log.last_commit()
        return last.cursor if last is not None else as_datetime(default)

    def next_batch(self, until=None, after=None) -> Batch:
        """The pending batch if a run failed before committing, else a new one."""
        pending = self.log.pending()
        if pending is not None:
            return pending
        last = self.log.last_commit()
        batch_id = 0 if last is None else last.batch_id + 1
        start = as_datetime(after) if after is not None else self.cursor()
        return Batch(batch_id, start, as_datetime(until) if until is not None else now_utc())

    def run(self, staging: DataFrame, until=None, after=None, skip_existing_acks: bool = False, lookback=None) -> dict:
        """Curate one increment; returns a summary (batch id, bounds, cursor, rows, written).

        The slice of staging is read once: it is curated up to the
        completeness check and materialised with a completeness flag, and both
        the new cursor (greatest raw load time) and the fact rows come from
        that copy.  With ``skip_existing_acks`` (look-back runs) the slice is
        first reduced to one row per new ack id.  The intent is recorded
        before the sinks are written and the commit after; nothing is written
        to the sinks or the log when the slice is empty.

        Look-back runs also replace stored rows whose ack id turns up again
        with a smaller staging id, so the fact doesn't depend on load order.
        """
        pending = self.log.pending()
        batch = pending if pending is not None else self.next_batch(until, after)
        low = batch.after - lookback if lookback is not None else batch.after
        raw = rows_between(staging, LOAD_TIME, low, batch.until)
        summary = {"batch_id": batch.batch_id, "after": batch.after, "until": batch.until}
        if raw.isEmpty():
            if pending is not None:
                self.log.commit(Batch(batch.batch_id, batch.after, batch.until, batch.after, 0))
            return {**summary, "cursor": batch.after, "rows": 0, "written": False}
        repeats = None
        if skip_existing_acks:
            stats = raw.agg(F.max(LOAD_TIME).alias("cursor"), F.count(F.lit(1)).alias("rows")).first()
            first_copies = materialise(self.spark, curate_first_complete(raw), f"{self.root}/batches/batch_id={batch.batch_id}")
            stored = first_copies
            # A retry must take the batch's own rows again, for the sink that misses them.
            stored_fact = self.stored_fact_or_none(except_batch=batch.batch_id)
            if stored_fact is not None:
                # Only the few repeats are written again; what is stored is searched for them once, not for each sink.
                known = first_copies.join(stored_fact.select("ack_id"), "ack_id", "left_semi")
                repeats = materialise(self.spark, known, f"{self.root}/repeats/batch_id={batch.batch_id}")
                stored = anti_join_keys(first_copies, repeats, ["ack_id"], null_safe=False)
        else:
            prepared = prepare_fact_columns(raw)
            flagged = prepared.withColumn("_complete", is_complete(prepared))
            copy = materialise(self.spark, flagged, f"{self.root}/batches/batch_id={batch.batch_id}")
            stats = copy.agg(F.max(LOAD_TIME).alias("cursor"), F.count(F.lit(1)).alias("rows")).first()
            stored = copy.where(F.col("_complete")).drop("_complete")
        next_cursor = max(stats["cursor"], batch.after)
        if pending is None:
            self.log.record_intent(batch)
        write_fanout(stored, self.sinks, batch.batch_id)
        if repeats is not None and not repeats.isEmpty():
            for sink in self.sinks:
                self._replace_later_copies(sink, repeats, batch.batch_id)
        rows = stored.count()
        self.log.commit(Batch(batch.batch_id, batch.after, batch.until, next_cursor, rows))
        return {**summary, "cursor": next_cursor, "rows": rows, "written": True}

    def _replace_later_copies(self, sink: FolderSink, rows: DataFrame, batch_id: int) -> None:
        """Where another batch stored an ack id from a greater staging id, put the row of ``rows`` in its place."""
        earlier = sink.read(self.spark).where(F.col("batch_id") != batch_id)
        better = rows.alias("new").join(earlier.select("ack_id", "id", "batch_id").alias("old"), "ack_id").where("new.id < old.id")
        better = materialise(self.spark, better.select("new.*", "old.batch_id"), f"{self.root}/replaced/{sink.name}/{batch_id}")
        for (changed,) in better.select("batch_id").distinct().collect():
            own = better.where(F.col("batch_id") == changed)
            kept = earlier.where(F.col("batch_id") == changed).join(own.select("ack_id"), "ack_id", "left_anti")
            merged = materialise(self.spark, kept.unionByName(own).drop("batch_id"), f"{self.root}/merged/{sink.name}/{batch_id}-{changed}")
            sink.write_batch(merged, changed)

    def stored_fact_or_none(self, except_batch: int = -1) -> DataFrame | None:
        try:
            return self.sinks[0].read(self.spark).where(F.col("batch_id") != except_batch).select(*FACT_COLUMNS)
        except Exception as exc:  # nothing stored yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def fact(self, sink: int = 1) -> DataFrame:
        return read_fact(self.spark, self.sinks[sink])

    def batch_fact(self, batch_id: int, sink: int = 1) -> DataFrame:
        return self.sinks[sink].read(self.spark).where(F.col("batch_id") == batch_id).select(*FACT_COLUMNS)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_staging")


def curation_gate(spark: SparkSession, data_dir: str, cursor=DEFAULT_CURSOR) -> DataFrame:
    """Whether staging holds rows loaded after the cursor, and how many."""
    return gate(_staging(spark, data_dir), LOAD_TIME, cursor)


def staging_high_water_mark(spark: SparkSession, data_dir: str, cursor=DEFAULT_CURSOR) -> DataFrame:
    """The next cursor: greatest raw load time after the cursor, else the cursor."""
    return high_water_mark(_staging(spark, data_dir), LOAD_TIME, cursor)


def staging_rows_after_cursor(spark: SparkSession, data_dir: str, cursor=DEFAULT_CURSOR, until=None) -> DataFrame:
    """Every staging column for rows with ``cursor < timestamp <= until``."""
    return rows_between(_staging(spark, data_dir), LOAD_TIME, cursor, until if until is not None else now_utc())


def curate_staging_increment(
    spark: SparkSession, data_dir: str, cursor=None, until=None, work_dir: str | None = None
) -> DataFrame:
    """Curate staging rows loaded after the cursor into both sinks, then commit the cursor.

    Returns the batch's fact rows as stored in the Parquet folder.
    """
    root = work_dir or new_run_dir(spark, "curate-increment")
    job = IncrementalCuration(spark, root)
    summary = job.run(_staging(spark, data_dir), until=until, after=cursor)
    if not summary["written"]:
        return spark.createDataFrame([], curate(_staging(spark, data_dir)).schema)
    return job.batch_fact(summary["batch_id"])


def backfill_staging_range(
    spark: SparkSession,
    data_dir: str,
    after=DEFAULT_CURSOR,
    until=None,
    existing_fact: DataFrame | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Re-curate staging rows published in ``(after, until]``; rows whose ack id is stored are skipped.

    The live cursor is not read or moved.  Within the range one row per ack id
    is kept (the smallest id).  The rows inserted are written to both sinks
    of ``work_dir`` and returned.
    """
    root = work_dir or new_run_dir(spark, "backfill")
    # A backfill that failed before its commit is repeated with its own bounds and number.
    log = BatchLog(spark, f"{root}/backfill-state")
    batch = log.pending()
    if batch is None:
        number = int(datetime.now().timestamp() * 1000)
        batch = Batch(number, as_datetime(after), as_datetime(until) if until is not None else now_utc())
        log.record_intent(batch)
    after, until = batch.after, batch.until
    staging = _staging(spark, data_dir)
    in_range = staging.where(
        (F.col("publish_time") > utc_instant(after)) & (F.col("publish_time") <= utc_instant(until))
    )
    sinks = fact_sinks(root)
    for fact in (existing_fact, IncrementalCuration(spark, root, sinks).stored_fact_or_none(except_batch=batch.batch_id)):
        if fact is not None:
            in_range = anti_join_keys(in_range, fact, ["ack_id"], null_safe=False)
    stored = materialise(spark, curate_first_complete(in_range), f"{root}/batches/batch_id={batch.batch_id}")
    write_fanout(stored, sinks, batch.batch_id)
    log.commit(Batch(batch.batch_id, after, until, until, None))
    return stored.select(*FACT_COLUMNS)


def five_minute_window_end(ts):
    """End of the hour-aligned five-minute window ``(w, w + 5 min]`` holding ``ts``."""
    seconds_in_hour = F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    steps = F.ceil(seconds_in_hour / F.lit(300)).cast("int")
    return (F.date_trunc("hour", ts).cast("timestamp_ntz") + F.make_dt_interval(mins=steps * 5)).cast("timestamp_ntz")


def curate_in_five_minute_rounds(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every five-minute round of load time as the scheduled runs would curate it.

    All rounds are computed in one distributed pass over staging: each row is
    assigned its round and curated up to the completeness check, and that
    prepared batch is materialised once.  The complete rows go to both sinks,
    partitioned by load day with the round id (``batch_id``) as a column; a
    rerun overwrites exactly the days it covers.  Then one commit record per
    round is appended to the batch log.  Output per round: window_end,
    staging_rows, fact_rows, cursor.
    """
    root = work_dir or new_run_dir(spark, "five-minute-rounds")
    staging = _staging(spark, data_dir).where(F.col(LOAD_TIME).isNotNull())
    prepared = prepare_fact_columns(staging)
    end = five_minute_window_end(F.col(LOAD_TIME))
    flagged = prepared.select(
        "*",
        end.alias("window_end"),
        F.unix_timestamp(end).alias("batch_id"),
        is_complete(prepared).alias("_complete"),
    )
    stored = materialise(spark, flagged, f"{root}/batches/all")
    fact = stored.where(F.col("_complete")).drop("_complete", "window_end")
    # Sinks are partitioned by load day, with the round kept as a column:
    # five-minute partitions would mean hundreds of tiny folders per day.
    # Rebalance clusters rows by day so each day lands in few files, while
    # adaptive execution still splits a day too large for one task.
    by_day = fact.withColumn("load_date", F.to_date(F.col(LOAD_TIME))).hint("rebalance", "load_date")
    for sink in fact_sinks(root):
        (
            by_day.write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy("load_date")
            .format(sink.fmt)
            .save(sink.path)
        )
    rounds = stored.groupBy("window_end", "batch_id").agg(
        F.count("*").alias("staging_rows"),
        F.count_if(F.col("_complete")).alias("fact_rows"),
        F.max(LOAD_TIME).alias("cursor"),
    )
    summary = materialise(spark, rounds, f"{root}/rounds")
    # Rounds are few (one per five minutes of load time), so the lag runs over a small table.
    previous = F.lag("cursor").over(Window.orderBy("window_end"))
    commits = summary.select(
        "batch_id",
        F.coalesce(previous, F.lit(DEFAULT_CURSOR).cast("timestamp_ntz")).alias("after"),
        F.col("window_end").alias("until"),
        "cursor",
        F.col("fact_rows").alias("rows"),
    )
    BatchLog(spark, f"{root}/state").commit_frame(commits)
    return summary.select("window_end", "staging_rows", "fact_rows", "cursor")


def curate_with_lookback(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(minutes=10),
    increment: timedelta = timedelta(days=1),
    work_dir: str | None = None,
) -> DataFrame:
    """Successive increments that re-read ``lookback`` before the cursor, storing each ack id once.

    Late rows loaded with a time just before the cursor are picked up by the
    next increment; rows whose ack id is already in the fact are skipped, and
    within an increment the smallest staging id per ack id wins.  Returns the
    final fact.
    """
    root = work_dir or new_run_dir(spark, "lookback")
    staging = _staging(spark, data_dir)
    bounds = staging.agg(F.min(LOAD_TIME), F.max(LOAD_TIME)).first()
    job = IncrementalCuration(spark, root)
    if bounds[0] is None:
        return spark.createDataFrame([], curate(staging).schema)
    until = bounds[0].replace(hour=0, minute=0, second=0, microsecond=0) + increment
    while True:
        job.run(staging, until=until, skip_existing_acks=True, lookback=lookback)
        if until >= bounds[1]:
            break
        until = until + increment
    return job.fact()


def write_fact_fanout(spark: SparkSession, data_dir: str, batch_id: int = 1, attempts: int = 1, work_dir: str | None = None) -> DataFrame:
    """Write one curated batch (all of staging) to both sinks ``attempts`` times; rows per sink read back.

    The batch is materialised once, each sink overwrites the batch's own
    partition, and the batch is marked committed last.
    """
    root = work_dir or new_run_dir(spark, "fanout")
    sinks = fact_sinks(root)
    log = BatchLog(spark, f"{root}/state")
    stored = materialise(spark, curate(_staging(spark, data_dir)), f"{root}/batches/batch_id={batch_id}")
    for _ in range(attempts):
        write_fanout(stored, sinks, batch_id)
    log.commit(Batch(batch_id, as_datetime(DEFAULT_CURSOR), now_utc(), None, None))
    parts = [sink.read(spark).where(F.col("batch_id") == batch_id).agg(F.count("*").alias("rows")).select(F.lit(sink.name).alias("sink"), "rows") for sink in sinks]
    return parts[0].unionByName(parts[1])


def curation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: staging rows, curated fact rows and rows removed as incomplete (one scan)."""
    prepared = prepare_fact_columns(_staging(spark, data_dir))
    per_day = prepared.groupBy(F.to_date(F.col(LOAD_TIME)).alias("load_date")).agg(
        F.count("*").alias("staging_rows"), F.count_if(is_complete(prepared)).alias("fact_rows")
    )
    return per_day.select("load_date", "staging_rows", "fact_rows", (F.col("staging_rows") - F.col("fact_rows")).alias("removed"))


def collection_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows per minute of load time."""
    staging = _staging(spark, data_dir).where(F.col(LOAD_TIME).isNotNull())
    return staging.groupBy(F.date_trunc("minute", F.col(LOAD_TIME)).cast("timestamp_ntz").alias("minute")).agg(
        F.count("*").alias("records")
    )


def peak_collection_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest load minute and its record count (earliest minute on ties)."""
    per_minute = collection_rate_per_minute(spark, data_dir)
    return per_minute.orderBy(F.col("records").desc(), F.col("minute").asc()).limit(1)
