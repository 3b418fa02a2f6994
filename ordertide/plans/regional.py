"""The regional delivery and review reports, read from a data folder.

Each job curates all of staging, reduces it to one row per (order, seller
region) and aggregates.  The basis partitions the curated fact by order id
once and reuses that partitioning for the per-order reductions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import reports as ops
from ordertide.operators.complaints import complaint_words, regions_of_orders
from ordertide.operators.curate import curate
from ordertide.operators.expected_scores import order_overruns, region_scores_given_delivery as scores_given_delivery, reviewed_deliveries
from ordertide.operators.regions import order_region_basis, order_review_scores, seller_region_dimension
from ordertide.sources.tables import read_table
from ordertide.workspace import new_run_dir


def curated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(read_table(spark, data_dir, "order_staging"))


def seller_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_region_dimension(read_table(spark, data_dir, "sellers"), read_table(spark, data_dir, "states"))


def region_basis(
    spark: SparkSession, data_dir: str, with_reviews: bool = True, include_unmatched: bool = False
) -> DataFrame:
    reviews = read_table(spark, data_dir, "order_reviews") if with_reviews else None
    return order_region_basis(
        curated_fact(spark, data_dir), seller_regions(spark, data_dir), reviews, include_unmatched=include_unmatched
    )


def seller_region_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seller: normalised region code, state name and macro region."""
    return seller_regions(spark, data_dir)


def order_review_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per reviewed order: the mean over its distinct review rows."""
    return order_review_scores(read_table(spark, data_dir, "order_reviews"))


def order_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated orders with seller region, macro region, hours (negatives kept) and score."""
    return region_basis(spark, data_dir).select("order_id", "region", "macro_region", "hours", "score")


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline: distinct curated orders and the mean order review score."""
    scores = order_review_scores(read_table(spark, data_dir, "order_reviews"))
    return ops.order_kpis(curated_fact(spark, data_dir), scores)


def delivery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days per seller region."""
    return ops.delivery_by_region(region_basis(spark, data_dir, with_reviews=False))


def reviews_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order review score per seller region."""
    return ops.reviews_by_region(region_basis(spark, data_dir))


def delivery_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and correlation of regional mean score against regional mean days."""
    return ops.delivery_vs_reviews(region_basis(spark, data_dir))


def macro_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per (macro region, region), per macro region and overall."""
    return ops.macro_region_summary(region_basis(spark, data_dir))


def classify_regions(
    spark: SparkSession, data_dir: str, min_score: float = ops.DEFAULT_MIN_SCORE, max_days: float | None = None
) -> DataFrame:
    """Benchmark or needs-improvement label per region."""
    return ops.classify_regions(region_basis(spark, data_dir), min_score, max_days)


def rank_regions(
    spark: SparkSession, data_dir: str, metric: str = "mean_days", k: int = 3, ascending: bool = True
) -> DataFrame:
    """The top ``k`` regions by one regional measure (ties go to the smaller region code)."""
    return ops.rank_regions(ops.region_measures(region_basis(spark, data_dir)), metric, k, ascending)


def region_rankings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Fastest, best reviewed, slowest and worst reviewed regions."""
    return ops.region_rankings(region_basis(spark, data_dir), k)


def regional_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    min_score: float = ops.DEFAULT_MIN_SCORE,
    max_days: float | None = None,
) -> DataFrame:
    """The per-region dashboard table, written where the dashboard reads it and returned from there.

    ``output_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    table = ops.regional_dashboard(region_basis(spark, data_dir), seller_regions(spark, data_dir), min_score, max_days)
    path = output_path or f"{new_run_dir(spark, 'dashboard')}/regional_dashboard"
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_score_distribution_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per rounded review score and region, with their share of the region."""
    return ops.review_score_distribution(region_basis(spark, data_dir))


def negative_delivery_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered before purchase, per region (NULL region for orders without one)."""
    return ops.negative_delivery_orders(region_basis(spark, data_dir, with_reviews=False, include_unmatched=True))


def approx_distinct_orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct order count per region."""
    return ops.approx_distinct_orders_by_region(region_basis(spark, data_dir, with_reviews=False))


def approx_median_delivery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median delivery hours per region."""
    return ops.approx_median_delivery_by_region(region_basis(spark, data_dir, with_reviews=False))


def late_delivery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders delivered after their estimate per region, and mean scores of late vs on-time orders."""
    staging = read_table(spark, data_dir, "order_staging")
    lateness = ops.order_lateness(curate(staging), staging.select("order_id", "order_estimated_delivery_date"))
    return ops.late_delivery_by_region(region_basis(spark, data_dir), lateness)


def delivery_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean delivery days and mean review score per English product category."""
    from ordertide.operators.categories import translate_categories

    translated = translate_categories(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_names"))
    scores = order_review_scores(read_table(spark, data_dir, "order_reviews"))
    return ops.delivery_by_category(curated_fact(spark, data_dir), translated, scores)


def seller_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders delivered after their estimate, their share, and mean delivery days."""
    staging = read_table(spark, data_dir, "order_staging")
    fact = curate(staging)
    lateness = ops.order_lateness(fact, staging.select("order_id", "order_estimated_delivery_date"))
    return ops.seller_delivery_delays(fact, lateness)


def review_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller region: reviews of curated orders and mean hours from review creation to answer."""
    return ops.review_response_times(region_basis(spark, data_dir, with_reviews=False), read_table(spark, data_dir, "order_reviews"))


def order_line_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the marketplace source with each different region of their sellers."""
    return regions_of_orders(read_table(spark, data_dir, "order_lines"), seller_regions(spark, data_dir))


def complaint_words_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words per seller region that set its bad reviews apart from the others."""
    return complaint_words(read_table(spark, data_dir, "order_reviews"), order_line_regions(spark, data_dir))


def fulfilment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller region, how many orders reach each step of fulfilment, and the mean days between steps."""
    return ops.fulfilment_by_region(read_table(spark, data_dir, "order_headers"), order_line_regions(spark, data_dir))


def region_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean delivery days and mean review score per seller region and month of purchase."""
    fact = curated_fact(spark, data_dir)
    months = fact.groupBy("order_id").agg(F.trunc(F.min("order_purchase_timestamp"), "month").alias("month"))
    return ops.region_month_trend(region_basis(spark, data_dir), months)


def region_scores_given_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score per seller region beside the score that its delivery times and delays would explain."""
    basis = region_basis(spark, data_dir, include_unmatched=True)
    path = f"{new_run_dir(spark, 'expected-scores')}/deliveries"
    # Written once, as the fit and the report both read it.
    reviewed_deliveries(basis, order_overruns(read_table(spark, data_dir, "order_staging"))).write.parquet(path)
    return scores_given_delivery(spark.read.parquet(path))
