"""Review scores that delivery explains, by least squares, to find regions reviewed better or worse than that."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.curate import is_complete, prepare_fact_columns
from ordertide.schemas import FACT_COLUMNS

_DAY_MICROS = 24 * 3600 * 1_000_000


def order_overruns(staging: DataFrame) -> DataFrame:
    """Days by which each curated order came after its estimated date, 0 if it didn't; orders without an estimate are left out.

    Both dates are the greatest of the order's staging rows that survive curation.
    """
    # Curation drops the estimate under its own name.
    prepared = prepare_fact_columns(staging.withColumn("_estimated", F.col("order_estimated_delivery_date")), keep=("_estimated",))
    kept = prepared.where(is_complete(prepared.select(*FACT_COLUMNS)))
    dates = kept.groupBy("order_id").agg(F.max("order_delivered_customer_date").alias("delivered"), F.max("_estimated").alias("estimated"))
    late = F.timestamp_diff("MICROSECOND", F.col("estimated"), F.col("delivered")) / F.lit(_DAY_MICROS)
    return dates.where(F.col("estimated").isNotNull()).select("order_id", F.greatest(late, F.lit(0.0)).alias("overrun"))


def fit_scores(orders: DataFrame, features: list[str], target: str) -> Column:
    """The least-squares estimate of ``target`` as an expression of ``features``.

    One aggregate gives means and covariances; only these reach the driver.
    Constant features, and those that others determine, change nothing.
    """
    columns = [*features, target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    found = orders.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in columns], *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}~{b}") for a, b in pairs]
    ).first()
    if found[f"mean_{target}"] is None:
        return F.lit(None).cast("double")
    spread = np.array([found[f"{c}~{c}"] ** 0.5 for c in features])
    scale = np.where(spread > 0, spread, 1.0)
    together = np.array([[found[f"{min(a, b, key=columns.index)}~{max(a, b, key=columns.index)}"] for a in features] for b in features])
    with_target = np.array([found[f"{c}~{target}"] for c in features])
    weights = np.linalg.pinv(together / np.outer(scale, scale), rcond=1e-12, hermitian=True) @ (with_target / scale) / scale
    estimate = F.lit(float(found[f"mean_{target}"]))
    for feature, weight in zip(features, weights, strict=True):
        estimate = estimate + F.lit(float(weight)) * (F.col(feature) - F.lit(float(found[f"mean_{feature}"])))
    return estimate


def reviewed_deliveries(basis: DataFrame, overruns: DataFrame) -> DataFrame:
    """Orders with a score, an estimate and no negative hours: one row for each region, ``once`` true on one of them."""
    rows = basis.where((F.col("hours") >= 0) & F.col("score").isNotNull()).join(overruns, "order_id")
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("region")) == 1
    return rows.select("order_id", "region", (F.col("hours") / 24).alias("days"), "overrun", "score", first.alias("once"))


def region_scores_given_delivery(deliveries: DataFrame) -> DataFrame:
    """Per region: orders, mean days, overrun and score, and the mean score expected from days and overrun.

    Takes the rows of :func:`reviewed_deliveries`, including those without a region.
    """
    expected = fit_scores(deliveries.where("once"), ["days", "overrun"], "score")
    means = [(F.sum(c) / F.count("*")).alias(name) for c, name in [("days", "mean_days"), ("overrun", "mean_overrun"), ("score", "mean_score")]]
    return (
        deliveries.where(F.col("region").isNotNull())
        .withColumn("expected", expected)
        .groupBy("region")
        .agg(F.count("*").alias("orders"), *means, (F.sum("expected") / F.count("*")).alias("expected_score"))
    )
