"""Dimension loading, category translation, fact audits, ad-hoc SQL and the review-risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.categories import clean_category_names, translate_categories as translate
from ordertide.operators.categories import untranslated_categories as untranslated
from ordertide.operators.curate import curate, null_counts_by_column
from ordertide.operators.fact_grain import fact_order_grain as order_grain
from ordertide.operators.forecast import forecast_delivery, orders_at_purchase
from ordertide.operators.regions import order_review_scores, seller_region_dimension
from ordertide.operators.risk_model import fit_and_score, order_timing_features
from ordertide.sources.tables import read_table
from ordertide.workspace import new_run_dir

# Ad-hoc query run by default over the stored fact (registered as ``order_fact``).
DEFAULT_FACT_SQL = """
SELECT order_status,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders,
       sum(delivery_time) AS total_delivery_hours,
       CAST(sum(CAST(payment_value AS DECIMAL(20, 2))) AS DOUBLE) AS payment_total
FROM order_fact
GROUP BY order_status
"""


def load_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category translation with byte-order mark and surrounding white space removed."""
    return clean_category_names(read_table(spark, data_dir, "category_names"))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its English category, or its original category without a translation."""
    return translate(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_names"))


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories without a translation, with product counts."""
    return untranslated(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_names"))


def refresh_dimension(spark: SparkSession, current: DataFrame, stored_path: str) -> tuple[DataFrame, bool]:
    """Replace the CSV at ``stored_path`` with ``current`` when their contents differ.

    Change is detected with ``exceptAll`` both ways (so repeated rows count).
    Returns the stored table as read back and whether it was replaced.
    """
    reader = spark.read.schema(current.schema).option("header", True)
    try:
        stored = reader.csv(stored_path)
        changed = not current.exceptAll(stored).isEmpty() or not stored.exceptAll(current).isEmpty()
    except Exception as exc:  # no stored copy yet
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        changed = True
    if changed:
        current.write.mode("overwrite").option("header", True).csv(stored_path)
    return reader.csv(stored_path), changed


def refresh_category_names(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Store the clean category translation as CSV, replacing it only when the content changed."""
    path = stored_path or f"{new_run_dir(spark, 'categories')}/category_names"
    stored, _ = refresh_dimension(spark, load_category_names(spark, data_dir), path)
    return stored


def query_fact(spark: SparkSession, data_dir: str, sql: str = DEFAULT_FACT_SQL, fact_path: str | None = None) -> DataFrame:
    """Run SQL over the stored order fact, registered as the view ``order_fact``.

    A fact stored at ``fact_path`` is only read.  If there is none, it is
    curated from staging and stored there, or in a new folder without a path.
    """
    fact_path = fact_path or f"{new_run_dir(spark, 'fact')}/order_fact"
    curate(read_table(spark, data_dir, "order_staging")).write.mode("ignore").parquet(fact_path)
    spark.read.parquet(fact_path).createOrReplaceTempView("order_fact")
    return spark.sql(sql)


def fact_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated fact at one row per order."""
    return order_grain(curate(read_table(spark, data_dir, "order_staging")))


def incomplete_row_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each kept fact column, how many staging rows hold NULL there before the final drop."""
    return null_counts_by_column(read_table(spark, data_dir, "order_staging"))


def low_review_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a low review (score <= 2) for held-out delivered orders, from delivery timing.

    Examples are curated orders with reviews.  Orders whose id starts with a
    hex digit 0-b train the model; the others (c-f) are scored.
    """
    staging = read_table(spark, data_dir, "order_staging")
    orders = order_grain(curate(staging)).select("order_id")
    scores = order_review_scores(read_table(spark, data_dir, "order_reviews"))
    examples = (
        orders.join(scores, "order_id")
        .join(order_timing_features(staging), "order_id")
        .withColumn("label", (F.col("score") <= 2).cast("double"))
        .withColumn("_train", F.lower(F.substring("order_id", 1, 1)).isin(*list("0123456789ab")))
    )
    return fit_and_score(examples, "_train")


def delivery_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast delivery hours of held-out orders from what is known at purchase.

    Orders whose id starts with a hex digit 0-b train the model; the others are scored.
    """
    train = F.substring("order_id", 1, 1).isin(*list("0123456789abAB"))
    orders = orders_at_purchase(curate(read_table(spark, data_dir, "order_staging"))).withColumn("in_training", train)
    path = f"{new_run_dir(spark, 'forecast')}/orders"
    orders.write.parquet(path)
    sellers = seller_region_dimension(read_table(spark, data_dir, "sellers"), read_table(spark, data_dir, "states"))
    return forecast_delivery(spark.read.parquet(path), "in_training", sellers, read_table(spark, data_dir, "products"))
