"""Words that set bad reviews apart, for each seller region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.digests import row_digest

LOW_SCORE = 2
TOP_WORDS = 10

#: A letter with all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def distinct_words(*texts: Column) -> Column:
    """The different words of some texts, lower-cased; none of null texts."""
    words = F.regexp_extract_all(F.lower(F.concat_ws("\n", *texts)), F.lit(WORD), F.lit(0))
    return F.array_distinct(words)


def regions_of_orders(lines: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """One row for each order and different region of the sellers in its lines."""
    sellers = seller_dim.where(F.col("region").isNotNull()).select("seller_id", "region")
    return lines.select("order_id", "seller_id").distinct().join(sellers, "seller_id").select("order_id", "region").distinct()


def reviews_with_words(reviews: DataFrame) -> DataFrame:
    """Order, ``low`` and ``words`` of every review that has words; equal review rows count once."""
    words = distinct_words(F.col("review_comment_title"), F.col("review_comment_message"))
    low = (F.col("review_score") <= LOW_SCORE).alias("low")
    slim = reviews.select("order_id", low, words.alias("words"), row_digest(reviews.columns).alias("_row"))
    return slim.where(F.size("words") > 0).dropDuplicates(["order_id", "_row"]).drop("_row")


def complaint_words(reviews: DataFrame, order_regions: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """Per region, the words that are most over-represented in low reviews.

    ``excess`` is a word's share of the region's low reviews less its share
    of the others.  Words rank by it exactly, as fractions with the region's
    common denominator; equal ones by code points.
    """
    located = reviews_with_words(reviews).join(order_regions, "order_id")
    lows, others = F.count_if("low"), F.count_if(~F.col("low"))
    totals = located.groupBy("region").agg(lows.alias("all_low"), others.alias("all_other"))
    counts = located.select("region", "low", F.explode("words").alias("word")).groupBy("region", "word")
    counts = counts.agg(lows.alias("low_reviews"), others.alias("other_reviews"))

    def wide(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    rated = counts.join(totals.where("all_low > 0 and all_other > 0"), "region")
    rated = rated.withColumn("_excess", wide("low_reviews") * wide("all_other") - wide("other_reviews") * wide("all_low")).where("_excess > 0")
    order = Window.partitionBy("region").orderBy(F.desc("_excess"), "word")
    excess = F.col("low_reviews") / F.col("all_low") - F.col("other_reviews") / F.col("all_other")
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("region", "rank", "word", "low_reviews", "other_reviews", excess.alias("excess"))
