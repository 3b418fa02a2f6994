"""Runs that are repeated, or find their rows in another order.  All changed rows are made up for the tests."""

import base64
import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ordertide.operators.curate import curate
from ordertide.plans import collection, incremental
from ordertide.plans.incremental import IncrementalCuration, curate_first_complete
from ordertide.schemas import FACT_COLUMNS
from ordertide.sinks.batch_log import BatchLog
from ordertide.sources.tables import read_table


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return sorted(map(str, df.select(*FACT_COLUMNS).collect()))


@pytest.mark.parametrize("days", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_smallest_id_wins_in_any_load_order(spark, small, work_dir, days):
    """Copies 5, 2 and 9 of each record arrive on different days; another record shares the first day's batch."""
    table = read_table(spark, small, "order_staging")
    *acks, last = [r.ack_id for r in curate(table).select("ack_id").distinct().orderBy("ack_id").limit(3).collect()]
    one = table.where(F.col("ack_id").isin(acks)).dropDuplicates(["ack_id"])
    staging = table.where(F.col("ack_id") == last).withColumn("timestamp", F.lit("2025-03-01 10:00:00").cast("timestamp_ntz"))
    for number, day in zip((5, 2, 9), days, strict=True):
        loaded = F.lit(f"2025-03-0{day} 12:00:00").cast("timestamp_ntz")
        staging = staging.unionByName(one.withColumns({"id": F.lit(number).cast("bigint"), "timestamp": loaded, "order_status": F.lit(f"copy {number}")}))
    staging = incremental.materialise(spark, staging, f"{work_dir}/staging")
    job = IncrementalCuration(spark, f"{work_dir}/fact")
    for day in (1, 2, 3):
        job.run(staging, until=datetime(2025, 3, day, 23), skip_existing_acks=True, lookback=timedelta(minutes=10))
    assert rows(job.fact(0)) == rows(job.fact(1)) == rows(curate_first_complete(staging))
    assert job.fact().where("order_status = 'copy 2'").count() == 2


def test_increments_without_repeats_do_not_search_the_sinks(spark, small, work_dir):
    incremental.curate_with_lookback(spark, small, lookback=timedelta(0), increment=timedelta(days=8), work_dir=work_dir)
    assert (Path(work_dir) / "batches").exists() and not (Path(work_dir) / "replaced").exists()


def test_a_repeated_backfill_adds_nothing(spark, small, work_dir):
    known = curate(read_table(spark, small, "order_staging")).limit(5)
    first = incremental.backfill_staging_range(spark, small, existing_fact=known, work_dir=work_dir)
    assert first.columns == FACT_COLUMNS and first.count() > 0
    assert incremental.backfill_staging_range(spark, small, existing_fact=known, work_dir=work_dir).count() == 0
    assert IncrementalCuration(spark, work_dir).fact().count() == first.count()


def test_rounds_are_committed_once(spark, small, work_dir):
    first = incremental.curate_in_five_minute_rounds(spark, small, work_dir=work_dir).count()
    assert incremental.curate_in_five_minute_rounds(spark, small, work_dir=work_dir).count() == first
    assert len(BatchLog(spark, f"{work_dir}/state").commits()) == first


def test_an_increment_without_rows_writes_nothing(spark, small, tmp_path):
    assert incremental.curate_staging_increment(spark, small, cursor="2030-01-01 00:00:00", work_dir=str(tmp_path)).count() == 0
    assert not list(tmp_path.iterdir())


def test_collection_goes_on_after_a_run_that_added_nothing(spark, small, work_dir):
    messages, load_time = read_table(spark, small, "order_messages"), datetime(2025, 3, 3)
    assert collection.run_collection(spark, messages.limit(0), None, load_time, work_dir)["added"] == 0
    assert collection.run_collection(spark, messages, None, load_time, work_dir)["added"] > 0
    assert collection.run_collection(spark, messages, None, load_time, work_dir)["added"] == 0


JSON_TEXTS = {
    '{"order_id": "a"}': None,
    ' {"order_id": "b", "order_id": "a"}\n': None,
    "{}": None,
    '{"order_id": "a"} xyz': "json",
    '{"order_id": "a"}{"b": 2}': "json",
    '{"order_id": "a"}, {"b": 2}': "json",
    '{"order_id": "a"}], [1': "json",
    "{'order_id': 'a'}": "json",
    '{"order_id": NaN}': "json",
    '{"order_id": "a"': "json",
    '{"order_id": "a",}': "json",
    " ": "json",
    "[]": "not_object",
    '"text"': "not_object",
    "12": "not_object",
    "null": "not_object",
}
