"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.ranking import top_k_per_group
from shoplake.plans.models import Models

#: Products of one basket that meet in one task.
CELL = 256


def pair_counts(baskets: DataFrame, cell: int = CELL) -> DataFrame:
    """Baskets that hold both of two products: (product_id, companion_id, orders_together), product_id < companion_id.

    ``baskets`` has distinct (order_id, product_id). A large basket is cut into
    cells that meet each other in tasks of their own. Pairs are counted before
    they are shuffled, so a product that most baskets hold costs no more there.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("n")).filter("n > 1")
    rows = baskets.join(sizes.select("order_id", F.ceil(F.col("n") / cell).cast("int").alias("cells")), "order_id")
    own = F.pmod(F.xxhash64("product_id"), "cells").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    one = rows.select("order_id", own.alias("i"), every.alias("j"), "product_id")
    other = rows.select("order_id", every.alias("i"), own.alias("j"), F.col("product_id").alias("companion_id"))
    pairs = one.join(other, ["order_id", "i", "j"]).filter(F.col("product_id") < F.col("companion_id"))
    return pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("orders_together"))


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others most often in the same completed order, with confidence and lift.

    A product counts once per order, however many lines name it. Confidence is
    the share of the product's orders that hold the companion as well; lift
    compares it with the companion's share of all orders.
    """
    models = Models.from_feeds(spark, tables_dir)
    items = models.stg_order_items.filter("product_id is not null").select("order_id", "product_id").distinct()
    baskets = items.join(models.stg_orders.select("order_id"), "order_id", "left_semi")
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.select("order_id").distinct().count()
    counts = pair_counts(baskets)
    turned = counts.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together")
    best = top_k_per_group(counts.unionByName(turned), "product_id", [F.desc("orders_together"), F.asc("companion_id")], k)
    best = best.join(per_product.withColumnRenamed("n", "product_orders"), "product_id")
    best = best.join(per_product.select(F.col("product_id").alias("companion_id"), F.col("n").alias("companion_orders")), "companion_id")
    return best.select(
        "product_id",
        "rank",
        "companion_id",
        "orders_together",
        "product_orders",
        (F.col("orders_together") / F.col("product_orders")).alias("confidence"),
        (F.col("orders_together") * F.lit(float(total)) / (F.col("product_orders") * F.col("companion_orders"))).alias("lift"),
    )
