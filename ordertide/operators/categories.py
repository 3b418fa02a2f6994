"""Product category translation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.text import clean_label, match_key


def clean_category_names(names: DataFrame) -> DataFrame:
    """Both names with a leading byte-order mark removed and surrounding white space trimmed."""
    return names.select(
        clean_label(F.col("product_category_name")).alias("product_category_name"),
        clean_label(F.col("product_category_name_english")).alias("product_category_name_english"),
    )


def _translation_lookup(names: DataFrame) -> DataFrame:
    return names.select(
        match_key(F.col("product_category_name")).alias("_key"),
        match_key(F.col("product_category_name_english")).alias("category_en"),
    ).dropDuplicates(["_key"])


def translate_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Every product with ``category_en``: the English name, else the original (NULL stays NULL)."""
    keyed = products.select("product_id", "product_category_name", match_key(F.col("product_category_name")).alias("_key"))
    joined = keyed.join(_translation_lookup(names), "_key", "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("category_en"), F.col("product_category_name")).alias("category_en"),
    )


def untranslated_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Non-NULL product categories without a translation, with product counts."""
    keyed = products.where(F.col("product_category_name").isNotNull()).select(
        "product_category_name", match_key(F.col("product_category_name")).alias("_key")
    )
    counts = keyed.groupBy("product_category_name", "_key").agg(F.count("*").alias("products"))
    missing = counts.join(_translation_lookup(names), "_key", "left_anti")
    return missing.select("product_category_name", "products")
