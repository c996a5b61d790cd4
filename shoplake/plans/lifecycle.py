"""How customers move between lifecycle stages from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.models import DEFAULT_AS_OF, Models

#: Days since the latest order up to which a customer has each stage; beyond the last one they are lost.
STAGE_DAYS = (("Active", 30), ("At_Risk", 90), ("Inactive", 365))
LOST, NEVER = "Lost", "Never_Purchased"
#: Month ends after an order's own by which a customer without another order is lost.
MONTHS_TO_LOST = 13


def _month_end(month: Column) -> Column:
    """Last day of a month that is counted from year 0."""
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def stage_at(month: Column, last_order: Column) -> Column:
    """A customer's stage at the end of ``month``, given their latest order by then."""
    days = F.datediff(_month_end(month), last_order)
    stage = F.lit(LOST)
    for name, most in reversed(STAGE_DAYS):
        stage = F.when(days <= most, F.lit(name)).otherwise(stage)
    return stage


def stage_transitions(orders: DataFrame, last_month_end: dt.date) -> DataFrame:
    """Customers per month end and move between stages, up to ``last_month_end``.

    ``orders`` has customer_id and order_date, neither null. Only the last order of
    a customer's month counts. It sets the stages until the customer's next
    month with an order: month by month until they are lost, and from then on as
    one stretch of months, so that long-lost customers take no row per month.
    """
    final = last_month_end.year * 12 + last_month_end.month - 1
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    buys = orders.filter(F.col("order_date") <= F.lit(last_month_end)).groupBy("customer_id", month.alias("month")).agg(F.max("order_date").alias("day"))
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    buys = buys.withColumn("earlier", F.lag("day").over(of_customer)).withColumn("until", F.coalesce(F.lead("month").over(of_customer) - 1, F.lit(final)))

    told = F.explode(F.sequence("month", F.least("until", F.col("month") + MONTHS_TO_LOST)))
    rows = buys.withColumn("at", told)
    before = F.when(F.col("at") > F.col("month"), stage_at(F.col("at") - 1, F.col("day")))
    first = F.when(F.col("earlier").isNull(), F.lit(NEVER)).otherwise(stage_at(F.col("at") - 1, F.col("earlier")))
    moves = rows.groupBy("at", F.coalesce(before, first).alias("from_stage"), stage_at(F.col("at"), F.col("day")).alias("to_stage")).agg(F.count("*").alias("customers"))

    stretches = buys.withColumn("start", F.col("month") + MONTHS_TO_LOST + 1).filter("start <= until")
    edges = stretches.select(F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct((F.col("until") + 1).alias("at"), F.lit(-1).alias("n")))).alias("e"))
    edges = edges.groupBy("e.at").agg(F.sum("e.n").alias("n"))
    # One row per month from here on, so a window over all of them is small.
    in_order = Window.orderBy("at")
    lost = edges.select("at", F.sum("n").over(in_order).alias("customers"), F.lead("at").over(in_order).alias("next")).filter("customers > 0")
    lost = lost.select(F.explode(F.sequence("at", F.least(F.coalesce("next", F.lit(final + 1)) - 1, F.lit(final)))).alias("at"), F.lit(LOST).alias("from_stage"), F.lit(LOST).alias("to_stage"), "customers")

    found = moves.unionByName(lost).groupBy("at", "from_stage", "to_stage").agg(F.sum("customers").alias("customers"))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("at", "from_stage"))
    return found.select(_month_end(F.col("at")).alias("month_end"), "from_stage", "to_stage", "customers", share.alias("share"))


def lifecycle_transitions(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Moves between lifecycle stages from each month end to the next, first purchases and win-backs included.

    The last month end is that of the last whole month before ``as_of``.
    """
    models = Models.from_feeds(spark, tables_dir, as_of=as_of)
    orders = models.stg_orders.filter("order_date is not null").select("customer_id", "order_date")
    known = orders.join(models.stg_customers.select("customer_id").distinct(), "customer_id", "left_semi")
    return stage_transitions(known, as_of.replace(day=1) - dt.timedelta(days=1))
