"""Business reports built on the staged models and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.aggregates import money_sum
from shoplake.functions.columns import exact_ratio_round, month_start, strip_whitespace
from shoplake.operators.ranking import top_k_per_group
from shoplake.plans.models import Models, stg_orders

AGE_BANDS = [(18, "under_18"), (25, "18_24"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def _total(df: DataFrame, col: str = "n") -> int:
    """A grand total as one number: one row comes back to the driver."""
    return df.agg(F.sum(col)).collect()[0][0] or 0


def top_customers_by_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending buying customers in each country."""
    m = Models.from_feeds(spark, tables_dir).customer_metrics
    ranked = top_k_per_group(m, "country", [F.desc_nulls_last("total_spent"), F.asc("customer_id")], k)
    return ranked.select("country", "rank", "customer_id", "total_spent", "total_orders")


def top_products_per_category(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest net revenue in each category."""
    pp = Models.from_feeds(spark, tables_dir).products_performance.filter(F.col("product_id").isNotNull())
    ranked = top_k_per_group(pp, "category", [F.desc_nulls_last("net_revenue"), F.asc("product_id")], k)
    return ranked.select("category", "rank", "product_id", "product_name", "net_revenue", "total_units_sold")


def _dated_orders(models: Models) -> DataFrame:
    return models.stg_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeat buyer: median, mean and maximum days between successive order days."""
    from pyspark.sql import Window

    orders = _dated_orders(Models.from_feeds(spark, tables_dir))
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    days = orders.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.percentile(F.col("gap"), F.lit(0.5)).alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )
    return (
        per.filter(F.col("order_days") >= 2)
        .join(counts, "customer_id")
        .select(
            "customer_id",
            F.col("orders").cast("long"),
            F.col("order_days").cast("long"),
            F.col("median_gap_days").cast("double"),
            F.col("mean_gap_days").cast("double"),
            "max_gap_days",
        )
    )


def customer_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying customers, spend and mean orders per value segment and lifecycle stage."""
    m = Models.from_feeds(spark, tables_dir).customer_metrics
    return m.groupBy("customer_segment", "lifecycle_stage").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.col("total_spent")).alias("total_spent"),
        F.avg("total_orders").cast("double").alias("avg_orders"),
    )


def payment_method_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment method in each month's completed orders."""
    orders = Models.from_feeds(spark, tables_dir).stg_orders.withColumn("month", month_start("order_date"))
    counts = orders.groupBy("month", "payment_method").agg(F.count(F.lit(1)).alias("orders"))
    totals = counts.groupBy("month").agg(F.sum("orders").alias("month_orders"))
    joined = counts.join(totals, counts["month"].eqNullSafe(totals["month"])).drop(totals["month"])
    return joined.select(
        "month", "payment_method", "orders", (F.col("orders") / F.col("month_orders")).cast("double").alias("share")
    )


def age_band(age) -> F.Column:
    """Age band label: unknown, under_18, 18_24 ... 55_64, 65_plus."""
    out = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("65_plus"))


def customer_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by cleaned gender and age band."""
    cs = Models.from_feeds(spark, tables_dir).customers_summary
    return cs.groupBy("gender_cleaned", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders by their number of item lines."""
    models = Models.from_feeds(spark, tables_dir)
    lines = models.stg_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    per_order = models.stg_orders.select("order_id").join(lines, "order_id", "left")
    dist = per_order.groupBy(F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = _total(dist, "orders")
    return dist.select("lines", "orders", (F.col("orders") / F.lit(total)).cast("double").alias("share"))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per email domain, ignoring case and surrounding whitespace."""
    cs = Models.from_feeds(spark, tables_dir).customers_summary
    used = cs.filter(F.col("email_domain").isNotNull() & (F.col("email_domain") != ""))
    domain = F.lower(strip_whitespace("email_domain"))
    counts = used.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))
    total = _total(counts, "customers")
    return counts.select("domain", "customers", (F.col("customers") / F.lit(total)).cast("double").alias("share"))


def customer_return_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed, returned and cancelled orders and the return rate per staged customer."""
    models = Models.from_feeds(spark, tables_dir)
    wide = stg_orders(models.base["orders"], statuses=("completed", "returned", "cancelled"))
    cat = F.col("order_category")
    amount = F.coalesce(F.col("total_amount"), F.lit(0))
    per = wide.groupBy("customer_id").agg(
        F.count_if(cat == "successful").alias("total_orders"),
        F.count_if(cat == "returned").alias("returned_orders"),
        F.count_if(cat == "failed").alias("cancelled_orders"),
        F.count_distinct("order_id").alias("total_order_attempts"),
        money_sum(F.when(cat == "successful", amount).otherwise(F.lit(0))).alias("total_spent"),
        money_sum(F.when(cat == "returned", amount).otherwise(F.lit(0))).alias("returned_amount"),
    )
    staged = per.join(models.stg_customers.select("customer_id"), "customer_id", "left_semi")
    return staged.select(
        "customer_id",
        "total_orders",
        "returned_orders",
        "cancelled_orders",
        "total_order_attempts",
        "total_spent",
        "returned_amount",
        exact_ratio_round(F.col("returned_orders"), F.col("total_order_attempts"), 3).alias("return_rate"),
    )


def first_order_month(orders: DataFrame) -> DataFrame:
    """Per customer: the month of the earliest order."""
    return orders.groupBy("customer_id").agg(F.min(month_start("order_date")).alias("first_month"))


def new_vs_returning_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly completed-order revenue of first-month buyers versus returning ones."""
    orders = _dated_orders(Models.from_feeds(spark, tables_dir)).withColumn("month", month_start("order_date"))
    tagged = orders.join(first_order_month(orders), "customer_id").withColumn(
        "is_new", F.col("month") == F.col("first_month")
    )
    amt = F.col("total_amount")
    per = tagged.groupBy("month").agg(
        F.count_if(F.col("is_new")).alias("new_orders"),
        F.sum(F.when(F.col("is_new"), amt)).alias("new_revenue"),
        F.count_if(~F.col("is_new")).alias("returning_orders"),
        F.sum(F.when(~F.col("is_new"), amt)).alias("returning_revenue"),
    )
    return per.select(
        "month",
        F.col("new_orders").cast("long"),
        F.coalesce(F.col("new_revenue"), F.lit(0)).cast("decimal(38,2)").alias("new_revenue"),
        F.col("returning_orders").cast("long"),
        F.coalesce(F.col("returning_revenue"), F.lit(0)).cast("decimal(38,2)").alias("returning_revenue"),
    )


def customer_first_purchase_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registration month: registered customers, buyers and the median days to first order."""
    models = Models.from_feeds(spark, tables_dir)
    first = (
        models.stg_orders.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    cust = models.stg_customers.select("customer_id", "registration_date").join(first, "customer_id", "left")
    lag = F.datediff("first_order_date", "registration_date")
    return cust.groupBy(month_start("registration_date").alias("registration_month")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count("first_order_date").alias("buyers"),
        F.percentile(lag, F.lit(0.5)).cast("double").alias("median_lag_days"),
    )


def cohort_retention_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per first-order cohort month and whole months since it."""
    orders = _dated_orders(Models.from_feeds(spark, tables_dir))
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("active_customers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, gross revenue and orders of completed orders per month and product category."""
    models = Models.from_feeds(spark, tables_dir)
    lines = models.stg_order_items.join(models.stg_orders.select("order_id", "order_date"), "order_id")
    prods = models.stg_products.filter(F.col("product_id").isNotNull()).select("product_id", "category")
    with_cat = lines.join(prods, "product_id", "left")
    return with_cat.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.sum("quantity").cast("long").alias("units"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("gross_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: units in completed and in returned orders, and the share returned."""
    models = Models.from_feeds(spark, tables_dir)
    statuses = models.base["orders"].filter(F.col("order_status").isin("completed", "returned"))
    lines = models.base["order_items"].filter(F.col("product_id").isNotNull())
    joined = lines.join(statuses.select("order_id", "order_status"), "order_id")
    q = F.col("quantity")
    per = joined.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("order_status") == "completed", q)), F.lit(0)).cast("long").alias("units_completed"),
        F.coalesce(F.sum(F.when(F.col("order_status") == "returned", q)), F.lit(0)).cast("long").alias("units_returned"),
    )
    both = F.col("units_completed") + F.col("units_returned")
    return per.filter(both > 0).select(
        "product_id", "units_completed", "units_returned", (F.col("units_returned") / both).cast("double").alias("return_rate")
    )


def order_total_reconciliation(spark: SparkSession, tables_dir: str, tolerance: str = "0.01") -> DataFrame:
    """Each completed order's header total against the net sum of its lines."""
    models = Models.from_feeds(spark, tables_dir)
    per = models.stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("net_amount").cast("decimal(38,6)").alias("items_net")
    )
    joined = models.stg_orders.select("order_id", "total_amount").join(per, "order_id", "left")
    lines = F.coalesce(F.col("item_lines"), F.lit(0)).cast("long")
    diff = (F.col("total_amount") - F.col("items_net")).cast("decimal(38,6)")
    status = (
        F.when(lines == 0, F.lit("no_items"))
        .when(F.col("total_amount").isNull() | F.col("items_net").isNull(), F.lit("no_amount"))
        .when(F.abs(diff) <= F.lit(tolerance).cast("decimal(10,2)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("order_id", "total_amount", lines.alias("item_lines"), "items_net", diff.alias("difference"), status.alias("status"))


def approx_monthly_unique_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++), with exact order counts."""
    orders = Models.from_feeds(spark, tables_dir).stg_orders
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_unique_customers"),
    )


def approx_order_value_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per month.

    ``percentile_approx`` keeps a bounded summary per group, so the rank error
    is at most n / accuracy whatever the month's size.
    """
    orders = Models.from_feeds(spark, tables_dir).stg_orders.filter(F.col("total_amount").isNotNull())
    per = orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return per.select(
        "month",
        "n",
        *[F.col("p")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.045) -> DataFrame:
    """Best-selling products by units in completed orders, above ``share`` of all units.

    Units per product come from a hash aggregate with map-side combining,
    whose memory per task is bounded by the products it sees. Counts are
    exact, well within the allowed error.
    """
    models = Models.from_feeds(spark, tables_dir)
    lines = models.stg_order_items.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    sold = lines.join(models.stg_orders.select("order_id"), "order_id", "left_semi")
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_units"))
    total = _total(units, "est_units")
    return units.filter(F.col("est_units") > F.lit(share * total))


def monthly_churn(spark: SparkSession, tables_dir: str, churn_after_months: int = 3) -> DataFrame:
    """Per calendar month: active buyers, retention of last month's buyers and churned buyers.

    A buyer churns in month m when they were active in m - 3 and in none of
    the months since. Each customer's active months are read in order once
    (a window over at most one row per month per customer). Every month then
    gets the retained and churned counts it is owed, and a month spine fills
    the gaps.
    """
    from pyspark.sql import Window

    orders = _dated_orders(Models.from_feeds(spark, tables_dir))
    active = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    w = Window.partitionBy("customer_id").orderBy("month")
    nxt = active.withColumn("next", F.lead("month").over(w))
    k = churn_after_months
    retained = (
        nxt.filter(F.col("next") == F.add_months("month", 1))
        .groupBy(F.add_months("month", 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )
    churned = (
        nxt.filter(F.col("next").isNull() | (F.col("next") > F.add_months("month", k)))
        .groupBy(F.add_months("month", k).alias("month"))
        .agg(F.count(F.lit(1)).alias("churned_customers"))
    )
    counts = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    bounds = active.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    prev = counts.select(F.add_months("month", 1).alias("month"), F.col("active_customers").alias("previous_month_active"))
    out = spine.join(counts, "month", "left").join(prev, "month", "left").join(retained, "month", "left")
    out = out.join(churned, "month", "left")
    zero = F.lit(0)
    return out.select(
        "month",
        F.coalesce("active_customers", zero).cast("long").alias("active_customers"),
        F.coalesce("previous_month_active", zero).cast("long").alias("previous_month_active"),
        F.coalesce("retained_customers", zero).cast("long").alias("retained_customers"),
        F.when(
            F.coalesce("previous_month_active", zero) > 0,
            F.coalesce("retained_customers", zero) / F.col("previous_month_active"),
        )
        .cast("double")
        .alias("retention_rate"),
        F.coalesce("churned_customers", zero).cast("long").alias("churned_customers"),
    ).orderBy("month")
