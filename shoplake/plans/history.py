"""Reports on how the base tables change from drop to drop, and quarantines.

They reuse the set-based drop replay: every write of every drop, and the
record it replaced, come from one window per key over that key's writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators import upsert
from shoplake.operators.upsert import DROP
from shoplake.plans.loading import base_table, feed_records
from shoplake.plans.models import DEFAULT_AS_OF
from shoplake.plans.quality_suite import EARLIEST_ORDER, PAYMENT_METHODS
from shoplake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_feed


def _versions(spark: SparkSession, tables_dir: str, entity) -> DataFrame:
    records = feed_records(spark, tables_dir, entity)
    return upsert.write_versions(upsert.writes(upsert.drop_outcomes(records, entity), entity), entity)


def drop_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order drop: rows received, NULL-key rows, quarantined, new, modified and unchanged keys."""
    return upsert.change_counts(feed_records(spark, tables_dir, ORDERS), ORDERS)


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between a loaded order and its later corrections, per (from, to)."""
    v = _versions(spark, tables_dir, ORDERS).filter(F.col("prev_row").isNotNull())
    old, new = F.col("prev_row.order_status"), F.col("row.order_status")
    moves = v.filter(~old.eqNullSafe(new)).select("order_id", old.alias("from_status"), new.alias("to_status"))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def customer_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer record with its validity dates."""
    v = _versions(spark, tables_dir, CUSTOMERS).filter(F.col("changed"))
    w = Window.partitionBy("customer_id").orderBy(DROP)
    valid_to = F.lead(DROP).over(w)
    cols = [F.col(f"row.{c}").alias(c) for c in CUSTOMERS.columns if c != "customer_id"]
    return v.select(
        "customer_id", *cols, F.col(DROP).alias("valid_from"), valid_to.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods of each product: a period starts when a drop writes a new price."""
    v = _versions(spark, tables_dir, PRODUCTS)
    starts = v.filter(F.col("prev_row").isNull() | ~F.col("row.price").eqNullSafe(F.col("prev_row.price")))
    w = Window.partitionBy("product_id").orderBy(DROP)
    return starts.select(
        "product_id",
        F.col("row.price").alias("price"),
        F.col("row.currency").alias("currency"),
        F.col(DROP).alias("valid_from"),
        F.lead(DROP).over(w).alias("valid_to"),
    )


def batch_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch id: rows of each base table last written by that batch."""
    tagged = None
    for entity in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS):
        part = base_table(spark, tables_dir, entity).select("batch_id", F.lit(entity.name).alias("t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per = tagged.groupBy("batch_id").agg(
        *[F.count_if(F.col("t") == n).alias(f"{n}_rows") for n in ("orders", "order_items", "customers", "products")]
    )
    total = F.col("orders_rows") + F.col("order_items_rows") + F.col("customers_rows") + F.col("products_rows")
    return per.select(
        "batch_id", "orders_rows", "order_items_rows", "customers_rows", "products_rows", total.alias("total_rows")
    )


def late_arrivals_by_drop(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per order drop: records, records landing over ``late_after_days`` after their order date, worst lateness."""
    feed = upsert.with_drop_date(read_feed(spark, tables_dir, ORDERS))
    lateness = F.datediff(DROP, "order_date")
    return feed.groupBy(DROP).agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(F.col("order_date").isNull()).alias("null_date_rows"),
        F.count_if(lateness > late_after_days).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
    )


def _reasons(*pairs) -> F.Column:
    """Sorted distinct labels of the conditions that hold."""
    labels = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for cond, label in pairs])
    return F.array_sort(F.array_distinct(F.filter(labels, lambda x: x.isNotNull())))


def invalid_orders(orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Base orders breaking key, reference, date, amount or payment rules, with every reason."""
    known = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = known.withColumn("known", F.lit(True))
    o = orders.join(known, "customer_id", "left")
    d, amt, pm = F.col("order_date"), F.col("total_amount"), F.col("payment_method")
    reasons = _reasons(
        (F.col("order_id").isNull(), "null_order_id"),
        (F.col("customer_id").isNull(), "null_customer_id"),
        (F.col("customer_id").isNotNull() & F.col("known").isNull(), "unknown_customer"),
        (d.isNull() | (d < F.lit(EARLIEST_ORDER).cast("date")) | (d > F.lit(as_of)), "bad_date"),
        (amt.isNull() | (amt < F.lit("0.01").cast("decimal(18,2)")) | (amt > F.lit(1000000)), "bad_amount"),
        (pm.isNull() | ~pm.isin(list(PAYMENT_METHODS)), "bad_payment_method"),
    )
    return o.select("order_id", "batch_id", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def invalid_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Base order lines naming a missing order or product, or with impossible quantity or price."""
    o = orders.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("has_order", F.lit(True))
    p = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    p = p.withColumn("has_product", F.lit(True))
    i = items.join(o, "order_id", "left").join(p, "product_id", "left")
    q, price = F.col("quantity"), F.col("unit_price")
    reasons = _reasons(
        (F.col("order_item_id").isNull(), "null_item_id"),
        (F.col("order_id").isNull() | F.col("has_order").isNull(), "unknown_order"),
        (F.col("product_id").isNull() | F.col("has_product").isNull(), "unknown_product"),
        (q.isNull() | (q < 0) | (q > 1000), "bad_quantity"),
        (price.isNull() | (price <= 0), "bad_price"),
    )
    return i.select("order_item_id", "batch_id", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def _write_quarantine(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = f"{new_run_dir(spark, label)}/quarantine"
    df.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_invalid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the invalid base orders, with their reasons, to their own table."""
    orders = base_table(spark, tables_dir, ORDERS)
    customers = base_table(spark, tables_dir, CUSTOMERS)
    return _write_quarantine(spark, invalid_orders(orders, customers), "quarantine-orders")


def quarantine_orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orphaned or impossible base order lines, with their reasons, to their own table."""
    items = base_table(spark, tables_dir, ORDER_ITEMS)
    orders = base_table(spark, tables_dir, ORDERS)
    products = base_table(spark, tables_dir, PRODUCTS)
    return _write_quarantine(spark, invalid_order_items(items, orders, products), "quarantine-items")


FEEDS = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)


def feed_drop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and daily drop: records received and keys new, modified, unchanged or quarantined."""
    parts = [
        upsert.change_counts(feed_records(spark, tables_dir, e), e).select(F.lit(e.feed).alias("feed"), "*")
        for e in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_freshness(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, trailing_drops: int = 28) -> DataFrame:
    """Per feed: last drop, its size against the trailing mean, and days since it landed.

    A feed is 'stale' when its last drop is more than a day before ``as_of``,
    and 'short' when the last drop holds under half the trailing mean.
    """
    parts = []
    for e in FEEDS:
        feed = upsert.with_drop_date(read_feed(spark, tables_dir, e))
        parts.append(
            feed.groupBy(DROP)
            .agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))
            .withColumn("feed", F.lit(e.feed))
        )
    drops = parts[0]
    for p in parts[1:]:
        drops = drops.unionByName(p)
    w = Window.partitionBy("feed").orderBy(F.desc(DROP))
    recent = drops.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= trailing_drops + 1)
    per = recent.groupBy("feed").agg(
        F.max(DROP).alias("last_drop"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.max(F.when(F.col("rn") == 1, F.col("rows"))).cast("long").alias("rows_last_drop"),
        F.avg(F.when(F.col("rn") > 1, F.col("rows"))).alias("trailing_mean_rows"),
    )
    days = F.datediff(F.lit(as_of), F.col("last_drop")).cast("int")
    status = (
        F.when(days > 1, F.lit("stale"))
        .when(F.col("rows_last_drop") < F.col("trailing_mean_rows") / 2, F.lit("short"))
        .otherwise(F.lit("fresh"))
    )
    return per.select(
        "feed", "last_drop", "last_loaded_at", "rows_last_drop", "trailing_mean_rows",
        days.alias("days_since_last_drop"), status.alias("status"),
    )
