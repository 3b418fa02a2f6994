"""Regional delivery and review reports over the order-region basis.

Unless stated otherwise, orders with negative delivery hours are left out of
the measures, an order counts once per distinct region (and once per macro
region or overall), and unreviewed orders count for delivery only.  Means are
exact sums divided by counts.  Every report ends in an aggregate whose group
count is bounded by the number of states, so the per-region tables are tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.lists import json_text_to_array

DEFAULT_MIN_SCORE = 4.2
BENCHMARK = "benchmark"
NEEDS_IMPROVEMENT = "needs improvement"


def counted(basis: DataFrame, keep_negative: bool = False) -> DataFrame:
    return basis if keep_negative else basis.where(F.col("hours") >= 0)


def _measures() -> list:
    return [
        F.count("*").alias("orders"),
        (F.sum("hours") / F.count("*") / F.lit(24)).alias("mean_days"),
        F.count("score").alias("reviewed_orders"),
        (F.sum("score") / F.count("score")).alias("mean_score"),
    ]


def region_measures(basis: DataFrame) -> DataFrame:
    """Per region: orders, mean_days, reviewed_orders, mean_score (NULL without reviews)."""
    return counted(basis).where(F.col("region").isNotNull()).groupBy("region").agg(*_measures())


def delivery_by_region(basis: DataFrame) -> DataFrame:
    return region_measures(basis).select("region", "orders", "mean_days")


def reviews_by_region(basis: DataFrame) -> DataFrame:
    return (
        region_measures(basis)
        .where(F.col("reviewed_orders") > 0)
        .select("region", "reviewed_orders", "mean_score")
    )


def region_measures_with_overall_days(basis: DataFrame) -> DataFrame:
    """Per-region measures plus ``max_days``: mean days over all counted orders, each once.

    Every counted row is emitted for its region and for the overall level,
    de-duplicated per (level, region, order) on the existing ``order_id``
    partitioning, and aggregated once.  The overall value is then spread over
    the per-region rows by a window over that small table (one row per region
    plus one).
    """
    rows = counted(basis).where(F.col("region").isNotNull())
    levels = F.array(
        F.struct(F.lit(0).alias("level"), F.col("region").alias("r")),
        F.struct(F.lit(1).alias("level"), F.lit(None).cast("string").alias("r")),
    )
    once = (
        rows.select("order_id", "hours", "score", F.explode(levels).alias("g"))
        .groupBy("g.level", F.col("g.r").alias("region"), "order_id")
        .agg(F.first("hours").alias("hours"), F.first("score", ignorenulls=True).alias("score"))
    )
    table = once.groupBy("level", "region").agg(*_measures())
    overall = F.max(F.when(F.col("level") == 1, F.col("mean_days"))).over(Window.partitionBy())
    return table.withColumn("max_days", overall).where(F.col("level") == 0).drop("level")


def with_labels(basis: DataFrame, min_score: float, max_days: float | None) -> DataFrame:
    """Region measures with ``label``: benchmark when score >= min_score and days <= max_days.

    ``max_days`` defaults to the overall mean days.  The label is NULL for a
    region without reviews.
    """
    if max_days is None:
        measures = region_measures_with_overall_days(basis)
    else:
        measures = region_measures(basis).withColumn("max_days", F.lit(float(max_days)))
    good = (F.col("mean_score") >= F.lit(min_score)) & (F.col("mean_days") <= F.col("max_days"))
    label = (
        F.when(F.col("mean_score").isNull(), F.lit(None).cast("string"))
        .when(good, F.lit(BENCHMARK))
        .otherwise(F.lit(NEEDS_IMPROVEMENT))
    )
    return measures.withColumn("label", label).drop("max_days")


def classify_regions(basis: DataFrame, min_score: float = DEFAULT_MIN_SCORE, max_days: float | None = None) -> DataFrame:
    labelled = with_labels(basis, min_score, max_days)
    return labelled.where(F.col("mean_score").isNotNull()).select("region", "mean_days", "mean_score", "label")


def regional_dashboard(
    basis: DataFrame,
    seller_states: DataFrame,
    min_score: float = DEFAULT_MIN_SCORE,
    max_days: float | None = None,
) -> DataFrame:
    """The dashboard table: names, orders, mean days, reviewed orders, mean score, label."""
    labelled = with_labels(basis, min_score, max_days)
    names = seller_states.select("region", "state_name", "macro_region").dropDuplicates(["region"])
    return labelled.join(F.broadcast(names), "region", "left").select(
        "region",
        "state_name",
        "macro_region",
        "orders",
        "mean_days",
        "reviewed_orders",
        "mean_score",
        "label",
    )


def delivery_vs_reviews(basis: DataFrame) -> DataFrame:
    """Least-squares slope of mean score on mean days, and their Pearson correlation.

    Points are regions with both measures.  Both statistics are NULL with
    fewer than two points or when a measure is constant.
    """
    points = region_measures(basis).where(F.col("mean_score").isNotNull())
    x, y = F.col("mean_days"), F.col("mean_score")
    varied = (F.var_samp(x) > 0) & (F.var_samp(y) > 0)
    return points.agg(
        F.count("*").alias("regions"),
        F.when(varied, F.try_divide(F.covar_samp(y, x), F.var_samp(x))).alias("slope"),
        F.when(varied, F.try_divide(F.covar_samp(y, x), F.stddev_samp(x) * F.stddev_samp(y))).alias("correlation"),
    )


def macro_region_summary(basis: DataFrame) -> DataFrame:
    """Measures per (macro_region, region) (level 0), macro_region (1) and overall (2).

    Each order counts once per group at every level: the three levels are
    produced by one explode, de-duplicated per (level, group, order), then
    aggregated.  No measure is a mean of means.
    """
    rows = counted(basis).where(F.col("region").isNotNull())
    levels = F.array(
        F.struct(F.lit(0).alias("level"), F.col("macro_region").alias("m"), F.col("region").alias("r")),
        F.struct(F.lit(1).alias("level"), F.col("macro_region").alias("m"), F.lit(None).cast("string").alias("r")),
        F.struct(F.lit(2).alias("level"), F.lit(None).cast("string").alias("m"), F.lit(None).cast("string").alias("r")),
    )
    exploded = rows.select("order_id", "hours", "score", F.explode(levels).alias("g")).select(
        "order_id", "hours", "score", "g.level", F.col("g.m").alias("macro_region"), F.col("g.r").alias("region")
    )
    once = exploded.groupBy("level", "macro_region", "region", "order_id").agg(
        F.first("hours").alias("hours"), F.first("score", ignorenulls=True).alias("score")
    )
    return once.groupBy("macro_region", "region", "level").agg(*_measures()).select(
        "macro_region",
        "region",
        F.col("level").cast("int").alias("level"),
        "orders",
        "mean_days",
        "reviewed_orders",
        "mean_score",
    )


def rank_regions(measures: DataFrame, metric: str, k: int, ascending: bool = True) -> DataFrame:
    """``rank`` 1..k of regions by ``metric`` over the per-region table; ties go to the smaller region."""
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    w = Window.partitionBy(F.lit(metric)).orderBy(order, F.col("region").asc())
    ranked = measures.where(F.col(metric).isNotNull()).select(
        F.row_number().over(w).cast("int").alias("rank"), "region", F.col(metric).alias("value")
    )
    return ranked.where(F.col("rank") <= k)


def region_rankings(basis: DataFrame, k: int = 3) -> DataFrame:
    """Three fastest, three best reviewed, the slowest and the worst reviewed regions.

    Ties go to the smaller region code.  The ranking windows run over the
    per-region table, one row per region.
    """
    m = region_measures(basis)
    lists = [
        ("fastest", "mean_days", True, k),
        ("best_reviewed", "mean_score", False, k),
        ("slowest", "mean_days", False, 1),
        ("worst_reviewed", "mean_score", True, 1),
    ]
    parts = [
        rank_regions(m, metric, limit, ascending).select(F.lit(name).alias("list"), "rank", "region", "value")
        for name, metric, ascending, limit in lists
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_score_distribution(basis: DataFrame) -> DataFrame:
    """Per (region, rounded score): orders and their share of the region's reviewed orders."""
    rows = counted(basis).where(F.col("region").isNotNull() & F.col("score").isNotNull())
    per_score = rows.groupBy("region", F.round("score", 0).cast("int").alias("score")).agg(F.count("*").alias("orders"))
    w = Window.partitionBy("region")
    return per_score.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def negative_delivery_orders(basis_with_unmatched: DataFrame) -> DataFrame:
    """Per region (NULL for orders without one): orders with negative hours and the most negative."""
    neg = basis_with_unmatched.where(F.col("hours") < 0)
    return neg.groupBy("region").agg(F.count("*").alias("orders"), F.min("hours").alias("min_hours"))


def order_kpis(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Total distinct curated orders, and the mean order score over reviewed fact orders."""
    orders = fact.select("order_id").distinct()
    joined = orders.join(scores.select("order_id", "score"), "order_id", "left")
    return joined.agg(
        F.count("*").alias("orders"),
        (F.sum("score") / F.count("score")).alias("mean_score"),
    )


def approx_distinct_orders_by_region(basis: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per region, a mergeable HLL sketch estimate of distinct order ids.

    Partial sketches are built map-side and merged, so a hot region costs no
    more than any other.  For small counts the sketch is exact.
    """
    rows = counted(basis).where(F.col("region").isNotNull())
    return rows.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders")
    )


def approx_median_delivery_by_region(basis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region, an approximate median of order delivery hours (rank error about n / accuracy)."""
    rows = counted(basis).where(F.col("region").isNotNull())
    return rows.groupBy("region").agg(F.percentile_approx("hours", 0.5, accuracy).cast("bigint").alias("median_hours"))


def order_lateness(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """Per curated order: ``late`` when delivered after the estimated delivery date.

    Delivery is the greatest delivered date of the order's fact rows; the
    estimate (dropped by curation) is the greatest estimate among the order's
    staging rows.  Orders without an estimate have NULL ``late``.  Both sides
    are aggregated per order before the join.
    """
    delivered = fact.groupBy("order_id").agg(F.max("order_delivered_customer_date").alias("delivered"))
    estimated = staging.groupBy("order_id").agg(F.max("order_estimated_delivery_date").alias("estimated"))
    joined = delivered.join(estimated, "order_id", "left")
    return joined.select("order_id", (F.col("delivered") > F.col("estimated")).alias("late"))


def late_delivery_by_region(basis: DataFrame, lateness: DataFrame) -> DataFrame:
    """Per region: counted orders with an estimate, late ones, their share, and mean scores late vs on time."""
    rows = counted(basis).where(F.col("region").isNotNull()).join(lateness, "order_id").where(F.col("late").isNotNull())
    late, on_time = F.col("late"), ~F.col("late")
    score = F.col("score")
    return rows.groupBy("region").agg(
        F.count("*").alias("orders"),
        F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count("*")).alias("late_share"),
        (F.sum(F.when(late, score)) / F.count(F.when(late, score))).alias("mean_score_late"),
        (F.sum(F.when(on_time, score)) / F.count(F.when(on_time, score))).alias("mean_score_on_time"),
    )


def delivery_by_category(fact: DataFrame, translated_products: DataFrame, scores: DataFrame) -> DataFrame:
    """Per English product category: orders, mean delivery days, reviewed orders and mean score.

    An order counts once per distinct category of its products; products
    without a category fall under a NULL category.  As in the regional
    reports, orders with negative delivery hours are left out.  One
    aggregation on ``order_id`` gives the hours and the distinct product
    lists; the category lookup and the per-order de-duplication reuse that
    partitioning.
    """
    per_order = fact.groupBy("order_id").agg(
        F.max("delivery_time").alias("hours"), F.collect_set("product_id").alias("_lists")
    )
    products = F.array_distinct(F.flatten("_lists"))
    exploded = per_order.where(F.col("hours") >= 0).select(
        "order_id", "hours", F.explode(products).alias("product_id")
    ).where(F.col("product_id").isNotNull())
    located = exploded.join(translated_products.select("product_id", "category_en"), "product_id", "left")
    once = located.groupBy("order_id", "category_en").agg(F.max("hours").alias("hours"))
    rows = once.join(scores.select("order_id", "score"), "order_id", "left")
    return rows.groupBy("category_en").agg(*_measures())


def seller_delivery_delays(fact: DataFrame, lateness: DataFrame) -> DataFrame:
    """Per seller: orders with an estimate, late orders, their share and mean delivery days.

    An order counts once per distinct seller in its lists.  The per-order
    reduction happens before the explode, and the final aggregation by
    seller is combined partially in every task, so a seller holding a third
    of all orders costs one partial row per task.  Negative delivery hours
    are left out, as in the regional reports.
    """
    per_order = fact.groupBy("order_id").agg(
        F.max("delivery_time").alias("hours"), F.collect_set("seller_ids").alias("_lists")
    )
    sellers = F.array_distinct(F.flatten(F.transform("_lists", lambda t: F.coalesce(json_text_to_array(t), F.array().cast("array<string>")))))
    pairs = (
        per_order.where(F.col("hours") >= 0)
        .select("order_id", "hours", F.explode(sellers).alias("seller_id"))
        .where(F.col("seller_id").isNotNull())
        .join(lateness.where(F.col("late").isNotNull()), "order_id")
    )
    late = F.col("late")
    return pairs.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.count_if(late).alias("late_orders"),
        (F.count_if(late) / F.count("*")).alias("late_share"),
        (F.sum("hours") / F.count("*") / F.lit(24)).alias("mean_days"),
    )


def review_response_times(basis: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per region: distinct reviews of counted orders and the mean floored hours until they were answered.

    Identical review rows count once (found by a row digest, so review texts
    never cross a shuffle); an order's reviews count for each of its regions.
    """
    from ordertide.functions.timestamps import hours_between
    from ordertide.functions.digests import row_digest

    rows = reviews.select(
        "order_id",
        row_digest(reviews.columns).alias("_row"),
        hours_between(F.col("review_creation_date"), F.col("review_answer_timestamp")).alias("answer_hours"),
    )
    distinct_reviews = rows.groupBy("order_id", "_row").agg(F.first("answer_hours").alias("answer_hours"))
    orders = counted(basis).where(F.col("region").isNotNull()).select("order_id", "region")
    joined = orders.join(distinct_reviews, "order_id")
    return joined.groupBy("region").agg(
        F.count("*").alias("reviews"),
        (F.sum("answer_hours") / F.count("answer_hours")).alias("mean_answer_hours"),
    )


def fulfilment_by_region(headers: DataFrame, order_regions: DataFrame) -> DataFrame:
    """Orders per region that were approved, handed over and delivered, and the mean days of each step.

    A mean covers the orders that have both times, the second not before the first.
    """
    steps = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    reached = [F.count(c).alias(name) for c, name in zip(steps[1:], ("approved", "handed_over", "delivered"), strict=True)]

    def mean_days(start: str, end: str) -> Column:
        micros = F.unix_micros(F.col(end).cast("timestamp")) - F.unix_micros(F.col(start).cast("timestamp"))
        return F.avg(F.when(micros >= 0, micros / 86_400_000_000))

    names = ("approval_days", "handover_days", "transit_days")
    means = [mean_days(a, b).alias(name) for a, b, name in zip(steps, steps[1:], names, strict=False)]
    return headers.join(order_regions, "order_id").groupBy("region").agg(F.count("*").alias("orders"), *reached, *means)


def region_month_trend(basis: DataFrame, months: DataFrame) -> DataFrame:
    """Orders, mean days and mean score per region and the ``month`` that ``months`` gives for each order."""
    counted = basis.where(F.col("region").isNotNull() & (F.col("hours") >= 0)).join(months, "order_id")
    return counted.groupBy("region", "month").agg(
        F.count("*").alias("orders"),
        (F.sum("hours") / F.count("*") / 24).alias("mean_days"),
        F.count("score").alias("reviewed_orders"),
        F.avg("score").alias("mean_score"),
    )
