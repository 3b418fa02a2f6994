"""Forecast how many hours an order takes to arrive, from what is known when it is placed.

Sellers and their regions differ most, so each seller's typical hours, drawn
towards those of its region, are the main feature.  They come from training
orders alone.  A linear model then adds amounts, items, payment and season.
It is fitted for the least absolute error: least squares, repeated with
weights that take the far-off orders back.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.lists import json_text_to_array

FEATURES = ["typical_hours", "weight", "price", "freight_value", "payment_value", "instalments", "items", "year_sin", "year_cos", "weekend"]
#: Orders of a seller that count as much as its region's median.
SHRINKAGE = 20
FITS = 5


def orders_at_purchase(fact: DataFrame) -> DataFrame:
    """One row per curated order: ``hours``, ``sellers``, ``products`` and the features known at purchase."""
    lists = F.coalesce(json_text_to_array(F.col("seller_ids")), F.array().cast("array<string>"))
    amounts = {c: F.max(c).alias(c) for c in ("price", "freight_value", "payment_value")}
    orders = fact.withColumn("_sellers", lists).groupBy("order_id").agg(
        F.max("delivery_time").alias("hours"),
        F.min("order_purchase_timestamp").alias("bought"),
        F.array_distinct(F.flatten(F.collect_set("_sellers"))).alias("sellers"),
        F.array_distinct(F.flatten(F.collect_set("product_id"))).alias("products"),
        F.max("payment_installments").alias("instalments"),
        F.max("order_item_id").alias("items"),
        *amounts.values(),
    )
    season = F.dayofyear("bought") * (6.283185307179586 / 365.25)
    weekend = F.weekday("bought") >= 5
    orders = orders.withColumns({"year_sin": F.sin(season), "year_cos": F.cos(season), "weekend": weekend.cast("double")})
    return orders.where(F.col("hours") >= 0).drop("bought")


def _typical_hours(orders: DataFrame, train: DataFrame, seller_dim: DataFrame, overall: float) -> DataFrame:
    """Per order, the greatest typical hours of its sellers; unknown ones take those of their region, or of all."""
    regions = seller_dim.select("seller_id", "region")
    sold = train.select("hours", F.explode("sellers").alias("seller_id")).join(regions, "seller_id", "left")
    median = F.percentile_approx("hours", 0.5)
    by_region = sold.where("region is not null").groupBy("region").agg(median.alias("of_region"))
    by_seller = sold.groupBy("seller_id").agg(median.alias("of_seller"), F.count("*").alias("n"))
    known = regions.join(by_region, "region", "left").select("seller_id", "of_region").join(by_seller, "seller_id", "full")
    usual = F.coalesce("of_region", F.lit(overall))
    n = F.coalesce("n", F.lit(0))
    typical = (n * F.coalesce("of_seller", F.lit(0)) + SHRINKAGE * usual) / (n + SHRINKAGE)
    sellers = orders.select("order_id", F.explode("sellers").alias("seller_id")).join(known.select("seller_id", typical.alias("typical")), "seller_id", "left")
    return sellers.groupBy("order_id").agg(F.max(F.coalesce("typical", F.lit(overall))).alias("typical_hours"))


def _weights(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the weight of its different products in grams."""
    items = orders.select("order_id", F.explode("products").alias("product_id"))
    return items.join(products.select("product_id", "product_weight_g"), "product_id").groupBy("order_id").agg(F.sum("product_weight_g").alias("weight"))


def forecast_delivery(orders: DataFrame, in_training: str, seller_dim: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id``, ``hours`` and ``predicted_hours`` of the orders where the column ``in_training`` is false.

    ``orders`` come from :func:`orders_at_purchase` and are read several
    times, so pass a stored table.  Without training orders all forecasts are 0.
    """
    train = orders.where(F.col(in_training))
    overall = train.agg(F.percentile_approx("hours", 0.5)).first()[0]
    if overall is None:
        return orders.select("order_id", "hours", F.lit(0.0).alias("predicted_hours"))
    featured = orders.join(_typical_hours(orders, train, seller_dim, float(overall)), "order_id", "left").join(_weights(orders, products), "order_id", "left")
    featured = featured.fillna({"typical_hours": float(overall)}).select("order_id", F.col("hours").cast("double"), in_training, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    featured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    train = featured.where(F.col(in_training)).select("hours", "features").persist()
    weighted = train.withColumn("w", 1 / F.greatest(F.abs(F.col("hours") - overall), F.lit(1.0)))
    for _ in range(FITS):
        model = LinearRegression(labelCol="hours", weightCol="w", regParam=1e-3, solver="normal").fit(weighted)
        off = F.abs(F.col("hours") - F.col("prediction"))
        weighted = model.transform(train).withColumn("w", 1 / F.greatest(off, F.lit(1.0))).drop("prediction")
    train.unpersist()
    scored = model.transform(featured.where(~F.col(in_training)))
    return scored.select("order_id", F.col("hours").cast("long").alias("hours"), F.greatest("prediction", F.lit(0.0)).alias("predicted_hours"))
