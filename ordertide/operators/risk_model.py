"""A model of the chance that a delivered order gets a low review (score at most 2).

Features come only from the order's staging times and amounts: delivery
hours, hours late against the estimate, approval and carrier hand-over
delays, amounts and instalments.  The model is a logistic regression trained
with Spark ML, so fitting is distributed over the examples.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.timestamps import hours_between

FEATURES = [
    "delivery_hours",
    "late_hours",
    "is_late",
    "approval_hours",
    "carrier_hours",
    "last_mile_hours",
    "payment_value",
    "price",
    "freight_value",
    "freight_share",
]


def order_timing_features(staging: DataFrame) -> DataFrame:
    """Per order id, timing and amount features from its staging rows (greatest value of each)."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    rows = staging.select(
        "order_id",
        hours_between(purchase, delivered).cast("double").alias("delivery_hours"),
        hours_between(F.col("order_estimated_delivery_date"), delivered).cast("double").alias("late_hours"),
        hours_between(purchase, F.col("order_approved_at")).cast("double").alias("approval_hours"),
        hours_between(purchase, F.col("order_delivered_carrier_date")).cast("double").alias("carrier_hours"),
        hours_between(F.col("order_delivered_carrier_date"), delivered).cast("double").alias("last_mile_hours"),
        F.col("payment_value").cast("double").alias("payment_value"),
        F.col("price").cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
    )
    agg = rows.groupBy("order_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "order_id"])
    return agg.withColumns(
        {
            "is_late": (F.coalesce(F.col("late_hours"), F.lit(0.0)) > 0).cast("double"),
            "freight_share": F.try_divide(F.col("freight_value"), F.col("price") + F.col("freight_value")),
        }
    ).fillna(0.0, subset=FEATURES)


def fit_and_score(examples: DataFrame, train_flag: str, label: str = "label") -> DataFrame:
    """Fit on rows where ``train_flag`` is true; return ``order_id, p_low`` for the other rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01)
    train = examples.where(F.col(train_flag))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(examples.where(~F.col(train_flag)))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_low"))


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "p_low") -> float:
    """Area under the ROC curve of ``score`` against ``label`` (Spark ML's distributed evaluator)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))
