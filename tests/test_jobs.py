"""Job-level properties: retries, replays, increments, streams and the laws of each job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators.curate import curate
from ordertide.operators.regions import order_region_basis
from ordertide.plans import catalog, collection, incremental, regional
from ordertide.plans.incremental import IncrementalCuration
from ordertide.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def multiset(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_increments_equal_one_full_run(spark, small, work_dir):
    staging = read_table(spark, small, "order_staging")
    job = IncrementalCuration(spark, work_dir)
    for until in ("2025-03-05 00:00:00", "2025-03-10 12:00:00", "2030-01-01 00:00:00"):
        job.run(staging, until=until)
    assert multiset(job.fact()) == multiset(curate(staging))


def test_nothing_new_writes_nothing(spark, small, work_dir):
    staging = read_table(spark, small, "order_staging")
    job = IncrementalCuration(spark, work_dir)
    job.run(staging, until="2030-01-01 00:00:00")
    commits = len(job.log.commits())
    summary = job.run(staging, until="2031-01-01 00:00:00")
    assert not summary["written"] and len(IncrementalCuration(spark, work_dir).log.commits()) == commits


def test_cursor_advances_when_cleaning_removes_everything(spark, small, work_dir):
    staging = read_table(spark, small, "order_staging").withColumn("payment_type", F.lit(None).cast("string"))
    job = IncrementalCuration(spark, work_dir)
    summary = job.run(staging, until="2030-01-01 00:00:00")
    assert summary["rows"] == 0 and summary["cursor"] == staging.agg(F.max("timestamp")).first()[0]


def test_fanout_retries_never_duplicate(spark, small, work_dir):
    once = {r.sink: r.rows for r in incremental.write_fact_fanout(spark, small, batch_id=7, attempts=3, work_dir=work_dir).collect()}
    expected = curate(read_table(spark, small, "order_staging")).count()
    assert once == {"warehouse": expected, "parquet": expected}


def test_backfill_twice_adds_nothing(spark, small, work_dir):
    first = incremental.backfill_staging_range(spark, small, work_dir=work_dir)
    second = incremental.backfill_staging_range(spark, small, work_dir=work_dir)
    assert first.count() > 0 and second.count() == 0


def test_collection_job_replayed_into_the_same_folder_adds_nothing(spark, small, work_dir):
    first = collection.collect_messages_to_staging(spark, small, work_dir=work_dir).count()
    again = collection.collect_messages_to_staging(spark, small, work_dir=work_dir).count()
    assert first > 0 and again == 0
    assert spark.read.parquet(f"{work_dir}/staging").count() == first


def test_collection_replay_adds_nothing(spark, small, work_dir):
    added = collection.collect_messages_to_staging(spark, small, work_dir=work_dir)
    counts = collection.collect_batch_counts(spark, small).first()
    assert added.count() == counts.added and counts.fetched >= counts.failed + counts.added
    messages = read_table(spark, small, "order_messages")
    replay = collection.run_collection(spark, messages, spark.read.parquet(f"{work_dir}/staging").select(*added.columns).unionByName(
        read_table(spark, small, "order_staging").select(*added.columns)), dt.datetime(2025, 3, 20), f"{work_dir}/replay")
    assert replay["added"] == 0


def test_region_basis_counts_orders_once_per_region(spark, small):
    basis = regional.order_regions(spark, small)
    assert basis.count() == basis.select("order_id", "region").distinct().count()


def test_approximations_are_within_bounds(spark, data_root):
    data = f"{data_root}/sf0.1"
    exact = {r.region: r.orders for r in regional.delivery_by_region(spark, data).collect()}
    approx = {r.region: r.approx_orders for r in regional.approx_distinct_orders_by_region(spark, data).collect()}
    assert set(exact) == set(approx)
    for region, n in exact.items():
        if n < 100:
            assert approx[region] == n
        else:
            assert abs(approx[region] - n) <= 0.05 * n
    basis = regional.region_basis(spark, data, with_reviews=False).where("hours >= 0 AND region IS NOT NULL")
    medians = {r.region: r.median_hours for r in regional.approx_median_delivery_by_region(spark, data).collect()}
    for region, hours in basis.groupBy("region").agg(F.sort_array(F.collect_list("hours")).alias("h")).collect():
        n = len(hours)
        below = sum(1 for h in hours if h < medians[region])
        at_or_below = sum(1 for h in hours if h <= medians[region])
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


def test_review_risk_model_ranks_held_out_orders(spark, data_root):
    from ordertide.operators.regions import order_review_scores
    from ordertide.operators.risk_model import area_under_roc

    data = f"{data_root}/sf0.1"
    scored = catalog.low_review_risk_model(spark, data)
    labels = order_review_scores(read_table(spark, data, "order_reviews")).select(
        "order_id", (F.col("score") <= 2).cast("int").alias("label")
    )
    joined = scored.join(labels, "order_id")
    assert joined.count() == scored.count()
    assert scored.where("p_low < 0 OR p_low > 1").count() == 0
    assert scored.where(F.substring("order_id", 1, 1).isin(*list("0123456789ab"))).count() == 0
    assert area_under_roc(joined) >= 0.55


def test_category_refresh_only_rewrites_on_change(spark, small, work_dir):
    path = f"{work_dir}/names"
    current = catalog.load_category_names(spark, small)
    _, changed = catalog.refresh_dimension(spark, current, path)
    _, unchanged = catalog.refresh_dimension(spark, current, path)
    stored, changed_again = catalog.refresh_dimension(spark, current.limit(5), path)
    assert (changed, unchanged, changed_again) == (True, False, True) and stored.count() == 5


def test_query_fact_runs_sql_over_the_stored_fact(spark, small, work_dir):
    out = catalog.query_fact(spark, small, "SELECT count(*) AS n FROM order_fact", fact_path=f"{work_dir}/f").first()
    assert out.n == curate(read_table(spark, small, "order_staging")).count()


@pytest.fixture()
def no_broadcast(spark):
    """Lookup tables as if they were too large to broadcast, and partitions that count as skewed early."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_regions_without_broadcasts_match_the_report(spark, small, no_broadcast):
    shuffled = multiset(regional.order_regions(spark, small))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert multiset(regional.order_regions(spark, small)) == shuffled


def test_hot_seller_holding_a_third_of_lines(spark, no_broadcast):
    # Made-up rows: one seller carries a third of all orders, and some orders have no seller.
    seller = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 10 != 1, F.concat(F.lit("s"), F.col("id") % 50))
    fact = spark.range(3000).select(F.concat(F.lit("o"), "id").alias("order_id"), F.lit(5).alias("delivery_time"), F.to_json(F.array(seller)).alias("seller_ids"))
    dim = spark.range(50).select(F.concat(F.lit("s"), "id").alias("seller_id"), F.lit("R").alias("region"), F.lit("M").alias("macro_region"))
    dim = dim.unionByName(spark.createDataFrame([("hot", "H", "M")], "seller_id string, region string, macro_region string"))
    found = {r.region: r["count"] for r in order_region_basis(fact, dim, include_unmatched=True).groupBy("region").count().collect()}
    assert found == {"H": 1000, "R": 1800, None: 200}


def test_failure_after_both_sinks_before_commit_then_retry(spark, small, work_dir):
    staging = read_table(spark, small, "order_staging")
    job = IncrementalCuration(spark, work_dir)

    def lost_commit(*args, **kwargs):
        raise RuntimeError("commit lost")

    job.log.commit = lost_commit
    with pytest.raises(RuntimeError):
        job.run(staging, until="2025-03-09 00:00:00")
    retry = IncrementalCuration(spark, work_dir)
    summary = retry.run(staging, until="2030-01-01 00:00:00")
    assert summary["batch_id"] == 0 and summary["until"] == dt.datetime(2025, 3, 9)
    expected = multiset(curate(staging.where(F.col("timestamp") <= "2025-03-09 00:00:00")))
    assert multiset(retry.fact(0)) == expected and multiset(retry.fact(1)) == expected
    retry.run(staging, until="2030-01-01 00:00:00")
    assert multiset(retry.fact(1)) == multiset(curate(staging))
