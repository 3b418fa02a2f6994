"""Physical plans: no Python evaluation, pruned scans, bounded broadcasts."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ordertide.operators.cursor import rows_between
from ordertide.plans import collection, regional
from ordertide.sources.tables import read_table


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_regional_scan_reads_only_kept_columns(spark, data_root):
    text = plan_text(regional.delivery_by_region(spark, f"{data_root}/sf0.01"))
    staging_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "ack_id" in line]
    assert staging_scans
    for line in staging_scans:
        for dropped in ("order_approved_at", "order_estimated_delivery_date", "delivery_attempt", "ordering_key"):
            assert dropped not in line


def test_review_shuffle_carries_no_text(spark, data_root):
    text = plan_text(regional.reviews_by_region(spark, f"{data_root}/sf0.01"))
    review_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "review_score" in line]
    assert review_scans
    exchanges = text.split("Exchange")[1:]
    assert all("review_comment_message" not in e.split("Arguments")[0] for e in exchanges)


def test_small_seller_lookup_is_broadcast(spark, data_root):
    text = plan_text(regional.delivery_by_region(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in text


def test_cursor_reads_prune_load_date_partitions(spark, data_root, work_dir):
    staging = read_table(spark, f"{data_root}/sf0.01", "order_staging")
    staging.withColumn("load_date", F.to_date("timestamp")).write.partitionBy("load_date").parquet(f"{work_dir}/staging")
    stored = spark.read.parquet(f"{work_dir}/staging")
    window = rows_between(stored, "timestamp", "2025-03-05 00:00:00", "2025-03-06 12:00:00")
    text = plan_text(window)
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "2025-03-05" in partition_filters[0] and "2025-03-06" in partition_filters[0]
    expected = staging.where("timestamp > '2025-03-05 00:00:00' AND timestamp <= '2025-03-06 12:00:00'").count()
    assert window.count() == expected


def test_first_row_per_key_is_combined_before_the_shuffle(spark, data_root):
    text = plan_text(collection.dedupe_staging_replays(spark, f"{data_root}/sf0.01"), "simple")
    assert "partial_min" in text
