"""Forecast how many units of each product customers will order next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.loading import base_table
from shoplake.plans.models import stg_order_items, stg_orders
from shoplake.schemas import ORDER_ITEMS, ORDERS, PRODUCTS

#: Numbers of latest months that a forecast may rest on.
SPANS = (1, 2, 3, 6, 12)
#: Past months that every way of forecasting is tried on.
TRIALS = 3


def monthly_units(items: DataFrame, orders: DataFrame, month: dt.date, count: int) -> DataFrame:
    """Units of each product in ``month`` (``ago_0``) and in the ``count`` - 1 months before it (``ago_1`` and so on)."""
    ago = F.lit(month.year * 12 + month.month) - (F.year("order_date") * 12 + F.month("order_date"))
    dated = orders.select("order_id", ago.alias("ago")).filter(F.col("ago").between(0, count - 1))
    sold = items.filter("product_id is not null").join(dated, "order_id")
    return sold.groupBy("product_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("quantity"))), F.lit(0)).alias(f"ago_{i}") for i in range(count)]
    )


def _ways(first: int) -> dict[str, Column]:
    """Every way to forecast the month before which ``ago_<first>`` is the latest one known.

    Each is a mean that leaves out the highest and lowest quarter of its months (at
    least one of each from three months on), as single bulk orders don't repeat.
    """
    ways = {}
    for n in SPANS:
        ordered = F.array_sort(F.array(*[F.col(f"ago_{i}") for i in range(first, first + n)]))
        cut = 0 if n < 3 else max(1, n // 4)
        kept = [F.get(ordered, F.lit(i)) for i in range(cut, n - cut)]
        ways[f"mean_{n}"] = F.greatest((sum(kept[1:], kept[0]) / F.lit(len(kept))).cast("double"), F.lit(0.0))
    return ways


def forecast_units(history: DataFrame) -> DataFrame:
    """``history`` with ``forecast_units``: the units expected in the month after ``ago_0``.

    Means of the latest months are tried on the last known months, and
    the way that would have missed the fewest units over all products is taken.
    """
    tried = {name: F.lit(0.0) for name in _ways(0)}
    for t in range(TRIALS):
        for name, way in _ways(t + 1).items():
            tried[name] += F.abs(way - F.col(f"ago_{t}"))
    missed = history.agg(F.array(*[F.coalesce(F.sum(error), F.lit(0.0)) for error in tried.values()]).alias("missed"))
    # One row, joined in the same query, so that the history is worked out once for both.
    best = missed.select(F.array_position("missed", F.array_min("missed")).cast("int").alias("best"))
    forecast = F.element_at(F.array(*_ways(0).values()), F.col("best"))
    return history.crossJoin(F.broadcast(best)).withColumn("forecast_units", forecast).drop("best")


def demand_forecast(spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Units of each catalogue product expected in ``month``, from what was known on its first day, for restocking.

    ``last_month_units`` are those of the month before as known then, and
    ``actual_units`` those that ``month`` has after all drops.
    """
    eve = month - dt.timedelta(days=1)

    def known(entity) -> DataFrame:
        return base_table(spark, tables_dir, entity, through=eve.isoformat())

    history = monthly_units(stg_order_items(known(ORDER_ITEMS)), stg_orders(known(ORDERS)), eve, max(SPANS) + TRIALS)
    products = known(PRODUCTS).filter("product_id is not null").select("product_id")
    all_products = products.join(history, "product_id", "left").na.fill(0)
    actual = monthly_units(stg_order_items(base_table(spark, tables_dir, ORDER_ITEMS)), stg_orders(base_table(spark, tables_dir, ORDERS)), month, 1)
    return forecast_units(all_products).join(actual.withColumnRenamed("ago_0", "actual"), "product_id", "left").select(
        "product_id",
        F.col("ago_0").alias("last_month_units"),
        "forecast_units",
        F.coalesce("actual", F.lit(0)).alias("actual_units"),
    )
