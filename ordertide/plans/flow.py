"""The whole order flow in one run, from the marketplace's own tables to the regional dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.collect import decode_envelopes, rows_to_add, staging_rows
from ordertide.operators.cursor import ts_literal
from ordertide.operators.curate import curate
from ordertide.operators.order_view import build_order_view
from ordertide.operators.records import validate_orders
from ordertide.operators.regions import order_region_basis
from ordertide.operators.reports import regional_dashboard
from ordertide.plans.incremental import materialise
from ordertide.plans.ingest import DEFAULT_LOAD_TIME
from ordertide.plans.regional import seller_regions
from ordertide.schemas import RECORD_FIELDS
from ordertide.sinks.facts import fact_sinks, write_fanout
from ordertide.sinks.messages import message_envelopes, order_messages
from ordertide.sources.tables import read_table
from ordertide.workspace import new_run_dir


def marketplace_to_dashboard(
    spark: SparkSession, data_dir: str, load_time: datetime = DEFAULT_LOAD_TIME, work_dir: str | None = None
) -> DataFrame:
    """Order view, order log, messages, staging, fact and dashboard, each stored under ``work_dir`` before the next reads it.

    Every table keeps the rows of a load in a folder of its own, named by the
    load time.  So a repeated load replaces its rows, and completes a run that
    broke off.  The dashboard covers all loads stored so far.  Records that
    break a rule go to ``quarantine``, with the rules they break.
    """
    root = work_dir or new_run_dir(spark, "marketplace")
    load_time = load_time.replace(microsecond=0)
    load_id = int((load_time - datetime(1970, 1, 1)).total_seconds())

    def store(rows: DataFrame, table: str) -> DataFrame:
        return materialise(spark, rows, f"{root}/{table}/load_id={load_id}")

    view = build_order_view(*(read_table(spark, data_dir, t) for t in ("order_headers", "order_lines", "order_payments")))
    log = store(view.withColumn("log_time", ts_literal(load_time)).select(*RECORD_FIELDS), "order_log")
    valid, rejects = validate_orders(log)
    store(rejects, "quarantine")
    messages = store(message_envelopes(order_messages(valid), publish_time=load_time), "messages")
    # Log times are part of a record's key, so only rows of this load can repeat each other.
    staged = store(rows_to_add(staging_rows(decode_envelopes(messages), load_time), None), "order_staging")
    sinks = fact_sinks(root)
    write_fanout(curate(staged), sinks, load_id)
    fact = sinks[1].read(spark)

    sellers = seller_regions(spark, data_dir)
    basis = order_region_basis(fact, sellers, read_table(spark, data_dir, "order_reviews"))
    return materialise(spark, regional_dashboard(basis, sellers), f"{root}/regional_dashboard")
