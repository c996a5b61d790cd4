"""How figures already reported move as later drops arrive.

Every order version that a drop writes takes its old share out of a figure and
puts its new share in. Both reports sum these shares per group and drop first,
so that a month or customer with very many orders is never gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.operators import upsert
from shoplake.operators.upsert import DROP
from shoplake.plans.loading import drops_between, feed_records
from shoplake.plans.models import COMPLETED
from shoplake.plans.store import TableStore
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir


def _is_sale(order: str) -> Column:
    """Whether an order version is one that the staged orders keep; False for no version."""
    return F.coalesce(F.col(f"{order}.order_status").isin(list(COMPLETED)), F.lit(False))


def _order_writes(records: DataFrame) -> DataFrame:
    return upsert.writes(upsert.drop_outcomes(records, ORDERS), ORDERS)


def revenue_restatements(records: DataFrame) -> DataFrame:
    """Changes of each month's revenue between the reports at the ends of calendar months.

    One row per sales month and report in which any order's share changed, also
    if the changes cancel out. Orders without a date belong to no month.
    """
    at_report = _order_writes(records).groupBy("order_id", month_start(DROP).alias("report_month")).agg(F.max(F.struct(DROP, "row")).alias("w"))
    before = F.lag("w.row").over(Window.partitionBy("order_id").orderBy("report_month"))
    orders = at_report.select("report_month", F.col("w.row").alias("new"), before.alias("old"))

    def share(order: str) -> Column:
        counts = _is_sale(order) & F.col(f"{order}.order_date").isNotNull()
        return F.when(counts, F.coalesce(F.col(f"{order}.total_amount"), F.lit(0))).otherwise(F.lit(0)).cast("decimal(20,2)")

    def part(month: Column, amount: Column) -> Column:
        return F.struct(month.alias("sales_month"), amount.cast("decimal(20,2)").alias("amount"))

    new_month, old_month = month_start("new.order_date"), month_start("old.order_date")
    moved = F.when(new_month.eqNullSafe(old_month), F.array(part(new_month, share("new") - share("old")))).otherwise(
        F.array(part(old_month, -share("old")), part(new_month, share("new")))
    )
    kind = F.when(F.col("old").isNull(), "new").when(_is_sale("old") & ~_is_sale("new"), "reversed").otherwise("changed")
    changes = orders.select("report_month", kind.alias("kind"), F.inline(moved)).filter("sales_month is not null and amount <> 0")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias(f"{name}_revenue")

    sums = changes.groupBy("sales_month", "report_month").agg(total("new"), total("reversed"), total("changed"), F.sum("amount").alias("moved"))
    so_far = Window.partitionBy("sales_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select(
        "sales_month", "report_month", "new_revenue", "reversed_revenue", "changed_revenue",
        F.sum("moved").over(so_far).cast("decimal(38,2)").alias("revenue"),
    )


def monthly_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's reported revenue moved later, split into late orders, reversed orders and corrections."""
    return revenue_restatements(feed_records(spark, tables_dir, ORDERS))


def _date_bounds(moves: DataFrame, touched: DataFrame) -> DataFrame:
    """First and last order date of each customer after each drop that touched them.

    ``moves`` has one row per order version put in (+1) or taken out (-1). A date
    counts from the drop that brings the customer's first order of that day to
    the drop that takes away the last. Hardly any date is ever taken away, so
    running bounds serve for those that stay, and only the others are matched
    with the customer's drops between their two ends.
    """
    per_date = moves.filter("order_date is not null").groupBy("customer_id", "order_date", DROP).agg(F.sum("n").alias("n"))
    by_date = Window.partitionBy("customer_id", "order_date").orderBy(DROP)
    counted = per_date.withColumn("alive", F.sum("n").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 0)
    turns = counted.withColumn("was", F.coalesce(F.lag("alive").over(by_date), F.lit(False))).filter("alive <> was")
    spans = turns.withColumn("until", F.lead(DROP).over(by_date)).filter("alive").select("customer_id", "order_date", F.col(DROP).alias("since"), "until")

    lasting = spans.filter("until is null").groupBy("customer_id", F.col("since").alias(DROP)).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    ended = spans.filter("until is not null").withColumnRenamed("customer_id", "of")
    during = (F.col("customer_id").eqNullSafe(F.col("of"))) & (F.col(DROP) >= F.col("since")) & (F.col(DROP) < F.col("until"))
    passing = touched.join(ended, during).groupBy("customer_id", DROP).agg(F.min("order_date").alias("p_lo"), F.max("order_date").alias("p_hi"))

    none = F.lit(None).cast("date")
    stacked = (
        touched.select("customer_id", DROP, *[none.alias(c) for c in ("lo", "hi", "p_lo", "p_hi")])
        .unionByName(lasting.withColumns({"p_lo": none, "p_hi": none}))
        .unionByName(passing.withColumns({"lo": none, "hi": none}))
    )
    per_drop = stacked.groupBy("customer_id", DROP).agg(*[f(c).alias(c) for c, f in (("lo", F.min), ("hi", F.max), ("p_lo", F.min), ("p_hi", F.max))])
    so_far = Window.partitionBy("customer_id").orderBy(DROP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_drop.select(
        "customer_id", DROP,
        F.least(F.min("lo").over(so_far), "p_lo").alias("first_order_date"),
        F.greatest(F.max("hi").over(so_far), "p_hi").alias("last_order_date"),
    )


def summary_changes(records: DataFrame) -> DataFrame:
    """Customers whose order summary a drop changed, with their figures after it.

    ``change`` is 'added', 'changed' or 'removed'; a removed customer has no
    orders and no other figures. NULL counts as one customer.
    """
    versions = upsert.write_versions(_order_writes(records), ORDERS).filter("changed")

    def side(order: str, sign: int) -> DataFrame:
        cols = [F.col(f"{order}.{c}").alias(c) for c in ("customer_id", "order_date", "total_amount")]
        return versions.filter(_is_sale(order)).select(DROP, *cols, F.lit(sign).alias("n"))

    moves = side("row", 1).unionByName(side("prev_row", -1))
    per_drop = moves.groupBy("customer_id", DROP).agg(
        F.sum("n").alias("orders"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("n")).otherwise(0)).alias("priced"),
        F.sum(F.coalesce(F.col("total_amount") * F.col("n"), F.lit(0))).alias("spent"),
    )
    bounds = _date_bounds(moves, per_drop.select("customer_id", DROP))
    same = per_drop["customer_id"].eqNullSafe(bounds["customer_id"]) & (per_drop[DROP] == bounds[DROP])
    drops = per_drop.join(bounds, same).select(per_drop["*"], "first_order_date", "last_order_date")

    by_drop = Window.partitionBy("customer_id").orderBy(DROP)
    so_far = by_drop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.when(F.sum("priced").over(so_far) > 0, F.sum("spent").over(so_far)).cast("decimal(38,2)")
    states = drops.select(DROP, "customer_id", F.sum("orders").over(so_far).alias("total_orders"), spent.alias("total_spent"), "first_order_date", "last_order_date")
    figures = F.struct("total_orders", "total_spent", "first_order_date", "last_order_date")
    compared = states.withColumn("now", figures).withColumn("before", F.lag("now").over(by_drop))
    had, has = F.coalesce(F.col("before.total_orders"), F.lit(0)) > 0, F.col("total_orders") > 0
    change = F.when(has & ~had, "added").when(had & ~has, "removed").when(has & ~F.col("now").eqNullSafe(F.col("before")), "changed")
    return compared.withColumn("change", change).filter("change is not null").select(
        DROP, "customer_id", "change", "total_orders", "total_spent", "first_order_date", "last_order_date"
    )


FEED = "customer_summary_changes"


def deliver_summary_changes(store: TableStore, records: DataFrame) -> DataFrame:
    """Write the changes of all drops after the last delivered one; returns every delivered change.

    A delivery becomes visible with its commit, so a job that stops before it
    writes the same drops again on its next run, and a committed drop is never
    written twice.
    """
    last = store.last_commit(FEED)
    span = drops_between(records, after=last.last_drop if last else None).agg(F.min(DROP), F.max(DROP), F.count(F.lit(1))).first()
    if span[2] or last is None:
        changes = summary_changes(records)
        if last is not None:
            changes = changes.filter(F.col(DROP) > F.lit(last.last_drop))
        store.commit(FEED, store.stage(FEED, {"data": changes}), *span)
    return store.spark.read.parquet(*[f"{version}/data" for version in store.commits(FEED)])


def customer_summary_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Daily change feed of the customer order summary, so that others receive only customers whose figures changed.

    Pass the ``root`` of an earlier run to deliver only what has landed since.
    """
    store = TableStore(spark, root or new_run_dir(spark, "summary-changes"))
    return deliver_summary_changes(store, feed_records(spark, tables_dir, ORDERS))
