"""The wide order record, one row per order and payment, from the marketplace source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.schemas import EXTRACT_FIELDS, MONEY


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Lines reduced to order grain: count, sorted distinct products and sellers, sums, latest limit date.

    Sums are taken in a wide decimal so they are exact, then cast to
    ``decimal(10,2)``.  Product and seller lists are distinct values of one
    order, combined partially before the shuffle.
    """
    return lines.groupBy("order_id").agg(
        F.count("*").cast("int").alias("order_item_id"),
        F.array_sort(F.collect_set("product_id")).alias("product_id"),
        F.array_sort(F.collect_set("seller_id")).alias("seller_ids"),
        F.max("shipping_limit_date").alias("shipping_limit_date"),
        F.sum(F.col("price").cast("decimal(20,2)")).cast(MONEY).alias("price"),
        F.sum(F.col("freight_value").cast("decimal(20,2)")).cast(MONEY).alias("freight_value"),
    )


def build_order_view(headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join of headers, order-grain lines and payments on ``order_id``.

    Orders without lines or payments, and lines of unknown orders, drop out.
    All three inputs are keyed by ``order_id``, so the joins share one
    partitioning.
    """
    view = headers.join(lines_by_order(lines), "order_id").join(payments, "order_id")
    return view.select(*EXTRACT_FIELDS)
