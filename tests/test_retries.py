"""Retries, host time zones, long texts and empty results.  All changed rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ordertide.functions.lists import is_array_literal, parse_array_literal
from ordertide.functions.money import parse_plain_int
from ordertide.operators.curate import curate
from ordertide.operators.cursor import ts_literal
from ordertide.plans import catalog, incremental
from ordertide.sources.tables import read_table


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def acks(df):
    return sorted(r.ack_id for r in df.select("ack_id").collect())


def test_an_incomplete_copy_does_not_hide_a_complete_one(spark, small):
    row = read_table(spark, small, "order_staging").limit(200)
    complete = row.join(curate(row).select("ack_id").limit(1), "ack_id", "left_semi").select(*row.columns)
    both = complete.withColumns({"id": F.lit(-1).cast("bigint"), "price": F.lit(None).cast("decimal(10,2)")}).unionByName(complete)
    assert incremental.curate_first_complete(both).count() == 1


def test_time_literals_ignore_the_zone_of_the_host(spark, monkeypatch):
    import time
    from datetime import datetime

    monkeypatch.setenv("TZ", "Asia/Seoul")
    time.tzset()
    try:
        text = spark.range(1).select(ts_literal(datetime(2025, 3, 3, 1, 2, 3)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-03-03 01:02:03"


def test_very_long_lists_and_items(spark):
    texts = ['{"' + "x" * 100_000 + '"}', "{" + ",".join(["a"] * 20_000) + "}", '{"' + "x" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(is_array_literal(F.col("v")), F.size(parse_array_literal(F.col("v")))).collect()
    assert [tuple(r) for r in got][:2] == [(True, 1), (True, 20_000)]
    assert got[2][0] is False


def test_a_line_end_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in df.select(parse_plain_int(F.col("v"))).collect()] == [None, 12]


def test_querying_a_stored_fact_leaves_it_alone(spark, small, work_dir):
    path = f"{work_dir}/fact"
    curate(read_table(spark, small, "order_staging")).limit(7).write.parquet(path)
    assert catalog.query_fact(spark, small, "SELECT count(*) AS n FROM order_fact", path).first().n == 7
    assert spark.read.parquet(path).count() == 7
