"""Churn propensity: the likelihood that a buyer makes no further purchase.

Features are recency, frequency, monetary value, tenure and activity span,
computed from completed orders as of a date. The label is "no completed order
in the following ``horizon_days``". A logistic regression (Spark ML) is
trained on the state at ``as_of - horizon_days``, whose outcome is known, and
then scores every buyer's state at ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.plans.models import DEFAULT_AS_OF, Models

FEATURES = [
    "recency_days",
    "frequency",
    "monetary",
    "tenure_days",
    "active_months",
    "avg_order_value",
    "orders_per_90_days",
    "log_recency",
    "log_frequency",
]


def rfm_features(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with a dated completed order on or before ``as_of``: the features."""
    asof = F.lit(as_of)
    past = orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= asof)
    )
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("double")
    per = past.groupBy("customer_id").agg(
        F.max("order_date").alias("last"),
        F.min("order_date").alias("first"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.sum(amount).alias("monetary"),
        F.count_distinct(month_start("order_date")).cast("double").alias("active_months"),
    )
    recency = F.datediff(asof, "last").cast("double")
    tenure = F.datediff(asof, "first").cast("double")
    return per.select(
        "customer_id",
        recency.alias("recency_days"),
        "frequency",
        "monetary",
        tenure.alias("tenure_days"),
        "active_months",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        (F.col("frequency") * 90.0 / (tenure + 90.0)).alias("orders_per_90_days"),
        F.log1p(F.greatest(recency, F.lit(0.0))).alias("log_recency"),
        F.log1p(F.col("frequency")).alias("log_frequency"),
    )


def churn_labels(orders: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """customer_id, churned (1.0 when no completed order in (cutoff, cutoff + horizon])."""
    end = cutoff + dt.timedelta(days=horizon_days)
    later = (
        orders.filter((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end)))
        .select("customer_id")
        .distinct()
        .withColumn("bought", F.lit(1))
    )
    base = rfm_features(orders, cutoff)
    return base.join(later, "customer_id", "left").withColumn(
        "churned", F.when(F.col("bought").isNull(), 1.0).otherwise(0.0)
    ).drop("bought")


def churn_model() -> Pipeline:
    """Feature scaling plus logistic regression."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def score_churn(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Train on the known outcome at ``as_of - horizon_days`` and score every buyer at ``as_of``."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    # Iterative training scans its input many times: keep the per-customer rows cached.
    training = churn_labels(orders, cutoff, horizon_days).persist()
    model = churn_model().fit(training)
    training.unpersist()
    current = rfm_features(orders, as_of)
    scored = model.transform(current)
    p = vector_to_array("probability")[1]
    return scored.select(
        "customer_id",
        *[F.col(c) for c in FEATURES],
        p.alias("churn_probability"),
        F.when(p >= 0.7, F.lit("high")).when(p >= 0.4, F.lit("medium")).otherwise(F.lit("low")).alias("churn_risk"),
    )


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability per buying customer over completed orders."""
    return score_churn(Models.from_feeds(spark, tables_dir).stg_orders)
