"""Compare the prices that order lines were sold at with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.history import product_price_history
from shoplake.plans.models import Models


def price_deviations(items: DataFrame, orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Per product: lines sold below, at and above the list price of their order date, and what that gained or lost.

    ``prices`` has the periods of each product's price. Lines are counted per
    product, day and price before they meet it, so a product that sells very
    often costs one row for each of its days and prices.
    """
    sold = items.filter("product_id is not null").join(orders.select("order_id", "order_date"), "order_id")
    lines = sold.groupBy("product_id", "order_date", "unit_price").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    periods = prices.select(F.col("product_id").alias("listed"), F.col("price").alias("list_price"), "valid_from", "valid_to")
    valid = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to")))
    priced = lines.join(periods, (F.col("product_id") == F.col("listed")) & valid, "left")
    gap = F.col("unit_price") - F.col("list_price")

    def count(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0)).cast("long")

    return priced.groupBy("product_id").agg(
        count(gap < 0).alias("lines_below"),
        count(gap == 0).alias("lines_at"),
        count(gap > 0).alias("lines_above"),
        count(gap.isNull()).alias("lines_unpriced"),
        F.coalesce(F.sum(F.col("units") * gap), F.lit(0)).cast("decimal(38,2)").alias("revenue_gap"),
    )


def list_price_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: completed order lines sold below, at and above the catalogue price valid on the order date."""
    models = Models.from_feeds(spark, tables_dir)
    return price_deviations(models.stg_order_items, models.stg_orders, product_price_history(spark, tables_dir))
