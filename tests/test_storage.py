"""Stored tables under repeated and broken runs.  The failures are injected by the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordertide.operators.curate import curate
from ordertide.operators.order_view import build_order_view
from ordertide.plans import flow, storage
from ordertide.sinks.versions import VersionedTable
from ordertide.sources.tables import read_table


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return curate(read_table(spark, f"{data_root}/odd", "order_staging")).select(F.to_date("timestamp").alias("load_date"), "*").persist()


def test_append_completes_a_broken_batch_and_adds_nothing_twice(spark, fact, work_dir):
    day, other = [r.load_date for r in fact.select("load_date").distinct().orderBy("load_date").limit(2).collect()]
    batch = fact.where(F.col("load_date") == day)
    batch = batch.unionAll(batch.limit(3)).persist()
    table = storage.AppendOnlyTable(spark, f"{work_dir}/warehouse", fact.schema)
    before = fact.where(F.col("load_date") == other)
    assert storage.append_batch(table, before, str(other)) == before.count()
    table.append(batch.limit(batch.count() // 2))  # the append breaks off here
    files = set(table.read().select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert storage.append_batch(table, batch, str(day)) == batch.count() - batch.count() // 2
    assert rows(table.read()) == rows(batch.unionAll(before))
    assert files < set(table.read().select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert storage.append_batch(table, batch, str(day)) == 0
    assert storage.append_batch(table, batch.limit(0), str(day)) == 0
    assert rows(table.read()) == rows(batch.unionAll(before))


def test_warehouse_table_holds_the_whole_fact(spark, data_root, fact, work_dir):
    for _ in range(2):
        assert rows(storage.append_fact_to_warehouse(spark, f"{data_root}/odd", work_dir)) == rows(fact)


@pytest.fixture()
def sources(spark, data_root):
    return [read_table(spark, f"{data_root}/odd", t) for t in ("order_headers", "order_lines", "order_payments")]


def test_refresh_rewrites_changed_months_only(spark, sources, work_dir, monkeypatch):
    headers, lines, payments = sources
    now = build_order_view(*sources).persist()
    months = now.groupBy(storage.view_month().alias("m")).agg(F.min("order_id").alias("id")).orderBy("m").limit(3).collect()
    late, gone, moved = (r.id for r in months)
    old = headers.where(F.col("order_id") != late).withColumns(
        {
            "order_status": F.when(F.col("order_id") == gone, "packed").otherwise(F.col("order_status")),
            "order_purchase_timestamp": F.when(F.col("order_id") == moved, F.lit("2019-01-01").cast("timestamp_ntz")).otherwise(
                F.col("order_purchase_timestamp")
            ),
        }
    )
    vanished = headers.where(F.col("order_id") == late).withColumn("order_id", F.lit("vanished"))
    named = [df.where(F.col("order_id") == late).withColumn("order_id", F.lit("vanished")) for df in (lines, payments)]
    before = build_order_view(old.unionByName(vanished), lines.unionByName(named[0]), payments.unionByName(named[1]))
    table = VersionedTable(spark, f"{work_dir}/view", now.schema)
    storage.store_order_view(table, before)
    parts, stored = set(table.parts()), rows(table.read())

    commit = VersionedTable.commit
    monkeypatch.setattr(VersionedTable, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        storage.refresh_order_view(table, *sources)
    assert rows(table.read()) == stored
    monkeypatch.setattr(VersionedTable, "commit", commit)

    changes = {(r.order_id, r.change) for r in storage.refresh_order_view(table, *sources).collect()}
    assert changes == {(late, "insert"), (gone, "update"), (moved, "update"), ("vanished", "delete")}
    assert rows(table.read()) == rows(now)
    assert {p.name for p in parts - set(table.parts())} == {r.m for r in months} | {"2019-01"}
    assert storage.refresh_order_view(table, *sources).count() == 0


def test_compaction_keeps_every_row(spark, fact, work_dir, monkeypatch):
    fact = fact.drop("load_date")
    fact = fact.unionAll(fact.limit(5)).persist()
    table = VersionedTable(spark, f"{work_dir}/fact", fact.schema)
    for half in (0, 1):
        run = fact.where(F.pmod(F.xxhash64("ack_id"), F.lit(2)) == half)
        table.commit(table.parts() + table.write_parts(run, F.date_format("timestamp", storage.DAY), F.hour("timestamp"), merged=False))

    write = VersionedTable.write_parts
    monkeypatch.setattr(VersionedTable, "write_parts", lambda self, df, *a: write(self, df.limit(7), *a))  # rows get lost
    with pytest.raises(RuntimeError):
        storage.merge_small_files(table)
    monkeypatch.setattr(VersionedTable, "write_parts", write)
    assert rows(table.read()) == rows(fact)

    done = storage.compact_fact_storage(table).collect()
    assert all(r.files_after == 1 <= r.files_before for r in done) and any(r.files_before > 2 for r in done)
    assert sum(r.fact_rows for r in done) == fact.count()
    assert rows(table.read()) == rows(fact)
    parts = table.parts()
    assert all(r.files_after == r.files_before for r in storage.compact_fact_storage(table).collect()) and table.parts() == parts


def test_large_days_become_several_files(spark, fact, work_dir):
    fact = fact.drop("load_date")
    table = VersionedTable(spark, f"{work_dir}/fact", fact.schema)
    table.commit(table.write_parts(fact, F.date_format("timestamp", storage.DAY), F.hour("timestamp"), merged=False))
    largest = storage.files_by_day(table).agg(F.max("bytes")).first()[0]
    assert storage.merge_small_files(table, largest // 3) and not storage.merge_small_files(table, largest // 3)
    assert storage.files_by_day(table).agg(F.max("files")).first()[0] >= 3
    assert rows(table.read()) == rows(fact)


def test_sinks_are_repaired(spark, fact, work_dir, monkeypatch):
    fact = fact.drop("load_date")
    due = fact.unionAll(fact.limit(4)).persist()
    first_day = due.agg(F.min(F.to_date("timestamp"))).first()[0]
    late = due.where(F.to_date("timestamp") != first_day)
    stray = fact.limit(2).withColumn("timestamp", F.lit("2031-01-01 00:00:00").cast("timestamp_ntz"))
    held = {"doubled": late.unionAll(late), "short": late.unionAll(stray), "empty": None, "right": due}
    sinks = {name: VersionedTable(spark, f"{work_dir}/{name}", fact.schema) for name in held}
    for name, stored in held.items():
        if stored is not None:
            sinks[name].commit(sinks[name].write_parts(stored, F.date_format("timestamp", storage.DAY)))
    parts = sinks["right"].parts()

    commit = VersionedTable.commit
    monkeypatch.setattr(VersionedTable, "commit", lambda *_: 1 / 0)  # the repair breaks off
    with pytest.raises(ZeroDivisionError):
        storage.reconcile_fact_sinks(due, sinks)
    assert rows(sinks["doubled"].read()) == rows(late.unionAll(late))
    monkeypatch.setattr(VersionedTable, "commit", commit)

    found = storage.reconcile_fact_sinks(due, sinks).groupBy("sink").sum("due_rows", "missing", "surplus").collect()
    total, rest = due.count(), late.count()
    assert {tuple(r) for r in found} == {
        ("doubled", total, total - rest, rest),
        ("short", total, total - rest, 2),
        ("empty", total, total, 0),
        ("right", total, 0, 0),
    }
    assert all(rows(sink.read()) == rows(due) for sink in sinks.values()) and sinks["right"].parts() == parts
    assert storage.reconcile_fact_sinks(due, sinks).where("missing + surplus > 0").isEmpty()


def test_a_repeated_load_changes_no_table(spark, data_root, work_dir, monkeypatch):
    tables = ["order_log", "quarantine", "messages", "order_staging", "warehouse/order_fact", "parquet/orders", "regional_dashboard"]

    def stored():
        return [rows(spark.read.parquet(f"{work_dir}/{table}")) for table in tables]

    with monkeypatch.context() as broken:
        broken.setattr(flow, "write_fanout", lambda *_: 1 / 0)  # the run breaks off before the fact is stored
        with pytest.raises(ZeroDivisionError):
            flow.marketplace_to_dashboard(spark, f"{data_root}/odd", work_dir=work_dir)
    flow.marketplace_to_dashboard(spark, f"{data_root}/odd", work_dir=work_dir)
    once = stored()
    assert once[0].total() == once[1].total() + once[2].total() and once[4] == once[5] and once[6]
    flow.marketplace_to_dashboard(spark, f"{data_root}/odd", work_dir=work_dir)
    assert stored() == once
