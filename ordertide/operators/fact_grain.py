"""The curated fact reduced to one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fact_order_grain(fact: DataFrame) -> DataFrame:
    """One row per order: payments, exact payment total over distinct payments, greatest measures.

    Two aggregation levels, each combined partially before its shuffle: the
    distinct (order, payment, value) level, then the order level.  Amounts
    are summed as decimals (they hold two decimals) so the total is exact,
    then returned as double.
    """
    slim = fact.select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "delivery_time",
        "payment_sequential",
        F.col("payment_value").cast("decimal(20,2)").alias("payment_value"),
        "price",
        "freight_value",
    )
    per_payment = slim.groupBy("order_id", "payment_sequential", "payment_value").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.min("order_delivered_customer_date").alias("order_delivered_customer_date"),
        F.max("delivery_time").alias("delivery_time"),
        F.max("price").alias("price"),
        F.max("freight_value").alias("freight_value"),
    )
    return per_payment.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.min("order_delivered_customer_date").alias("order_delivered_customer_date"),
        F.max("delivery_time").alias("delivery_time"),
        F.count_distinct("payment_sequential").alias("payments"),
        F.sum("payment_value").cast("double").alias("payment_total"),
        F.max("price").alias("price"),
        F.max("freight_value").alias("freight_value"),
    )
