"""Seller regions and review scores attached to curated orders.

The regional reports count an order once per distinct seller region.  The
basis built here holds one row per (order, region) with the order's delivery
hours (the greatest ``delivery_time`` of its fact rows) and its review score
(the mean over its distinct review rows).

All per-order work runs after one aggregation on ``order_id``; the seller
lookup, the region de-duplication and the join to review scores reuse that
partitioning instead of shuffling again.  Order ids
are high-cardinality; the skewed keys of this data (one customer, one seller)
don't drive one while the seller lookup is small enough for Spark to broadcast.
Beyond that, adaptive execution splits the partition of a hot seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.digests import row_digest
from ordertide.functions.lists import json_text_to_array
from ordertide.functions.text import normalise_code


def seller_region_dimension(sellers: DataFrame, states: DataFrame) -> DataFrame:
    """One row per seller with its normalised state code, state name and macro region.

    ``seller_state`` is trimmed and upper-cased; a code that is not in
    ``states`` gives NULL region, state name and macro region.
    """
    st = states.select(
        normalise_code(F.col("state_code")).alias("region"),
        F.col("state_name"),
        F.col("macro_region"),
    )
    dim = sellers.select("seller_id", normalise_code(F.col("seller_state")).alias("region"))
    joined = dim.join(st, "region", "left")
    matched = F.col("state_name").isNotNull()
    return joined.select(
        "seller_id",
        F.when(matched, F.col("region")).alias("region"),
        "state_name",
        "macro_region",
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: ``reviews`` distinct review rows, ``score`` their mean.

    Identical review rows count once.  Only the order id, score and a row
    digest cross the shuffles.  Both levels aggregate partially before
    shuffling, and the first is keyed by (order, row digest), so even an
    order with a huge number of reviews is spread over many tasks.
    """
    slim = reviews.select("order_id", "review_score", row_digest(reviews.columns).alias("_row"))
    distinct_rows = slim.groupBy("order_id", "_row").agg(F.first("review_score").alias("review_score"))
    return distinct_rows.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        (F.sum("review_score") / F.count("*")).alias("score"),
    )


def order_regions_basis_rows(fact: DataFrame, seller_dim: DataFrame, include_unmatched: bool) -> DataFrame:
    """Per order: ``hours`` and one row per distinct seller region.

    One aggregation on ``order_id`` (partially combined before the shuffle)
    gives the greatest ``delivery_time`` and the set of distinct seller-list
    texts.  The lists are parsed (``null`` or an unparseable list gives no
    sellers), exploded, looked up in the seller dimension, and the regions
    are collected per order again on the same partitioning, so no second
    shuffle is needed.  With ``include_unmatched`` an order without any region
    keeps one row with a NULL region.
    """
    per_order = fact.groupBy("order_id").agg(
        F.max("delivery_time").alias("hours"),
        F.collect_set("seller_ids").alias("_lists"),
    )
    sellers = F.array_distinct(
        F.flatten(F.transform("_lists", lambda t: F.coalesce(json_text_to_array(t), F.array().cast("array<string>"))))
    )
    exploded = per_order.select("order_id", "hours", F.explode_outer(sellers).alias("seller_id"))
    dim = seller_dim.where(F.col("region").isNotNull()).select("seller_id", "region", "macro_region")
    located = exploded.join(dim, "seller_id", "left")
    region = F.when(F.col("region").isNotNull(), F.struct("region", "macro_region"))
    regrouped = located.groupBy("order_id").agg(
        F.max("hours").alias("hours"), F.collect_set(region).alias("_regions")
    )
    explode = F.explode_outer if include_unmatched else F.explode
    return regrouped.select("order_id", "hours", explode("_regions").alias("_r")).select(
        "order_id", F.col("_r.region").alias("region"), F.col("_r.macro_region").alias("macro_region"), "hours"
    )


def order_region_basis(
    fact: DataFrame,
    seller_dim: DataFrame,
    reviews: DataFrame | None = None,
    include_unmatched: bool = False,
) -> DataFrame:
    """One row per (order_id, region): ``macro_region``, ``hours`` and ``score``.

    ``score`` is NULL for unreviewed orders (or when ``reviews`` is None).
    With ``include_unmatched``, orders that have no seller region get one row
    with a NULL region.  Negative hours are kept here; reports filter them.
    """
    basis = order_regions_basis_rows(fact, seller_dim, include_unmatched)
    if reviews is not None:
        scores = order_review_scores(reviews).select("order_id", "score")
        basis = basis.join(scores, "order_id", "left")
    else:
        basis = basis.withColumn("score", F.lit(None).cast("double"))
    return basis.select("order_id", "region", "macro_region", "hours", "score")
