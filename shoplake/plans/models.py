"""Staging models, the intermediate customer-order model and the marts.

Each model is a plain function from DataFrames to a DataFrame. ``Models``
wires them together over one set of base tables, building each model once.
Clocks are arguments: ``as_of`` replaces the current date and ``now`` the
current timestamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.aggregates import mean_double, money_sum
from shoplake.functions.columns import as_of_date, email_domain, exact_ratio_round, month_start, title_case
from shoplake.operators.joins import left_join_many
from shoplake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

# Reporting date of the shipped feeds (their last drop) and the matching run time.
DEFAULT_AS_OF = dt.date(2025, 8, 1)
DEFAULT_NOW = dt.datetime(2025, 8, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Order status kept by the order staging model, and the category of each status.
COMPLETED = ("completed",)
ORDER_CATEGORIES = {"completed": "successful", "returned": "returned", "cancelled": "failed"}

CUSTOMER_KEYS = ["customer_id", "full_name", "email_clean", "registration_date", "country", "city", "age"]


# --------------------------------------------------------------------------- staging


def stg_customers(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, unique: bool = False) -> DataFrame:
    """Registered customers with full name, lower-cased email, quality flags and age.

    Keeps non-null ids registered strictly after 1995-01-01, then removes rows
    equal in every output column. ``unique`` tells that no id repeats, as in a
    loaded base table: no two rows can be equal then, and none are shuffled to
    find out.
    """
    asof = as_of_date(as_of)
    kept = customers.filter(
        F.col("customer_id").isNotNull() & (F.col("registration_date") > F.lit("1995-01-01").cast("date"))
    )
    staged = kept.select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        F.lower("email").alias("email_clean"),
        "gender",
        "date_of_birth",
        "registration_date",
        "country",
        "city",
        F.coalesce(F.col("email").isNotNull() & (F.col("email") != ""), F.lit(False)).alias("has_valid_email"),
        F.col("date_of_birth").isNotNull().alias("has_birth_date"),
        (F.year(asof) - F.year("date_of_birth")).cast("int").alias("age"),
        F.datediff(asof, F.col("registration_date")).cast("int").alias("days_since_registration"),
    )
    return staged if unique else staged.distinct()


def order_category(status):
    """Category of an order status: successful, returned, failed or other."""
    out = F.lit("other")
    for raw, category in reversed(list(ORDER_CATEGORIES.items())):
        out = F.when(status == raw, F.lit(category)).otherwise(out)
    return out


def stg_orders(orders: DataFrame, statuses: Sequence[str] = COMPLETED) -> DataFrame:
    """Orders with a kept status (exactly 'completed' by default), flags and date parts."""
    kept = orders.filter(F.col("order_id").isNotNull() & F.col("order_status").isin(list(statuses)))
    return kept.select(
        *ORDERS.columns,
        F.coalesce(F.col("total_amount") < 0, F.lit(False)).alias("is_negative_amount"),
        order_category(F.col("order_status")).alias("order_category"),
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        F.dayofmonth("order_date").cast("int").alias("order_day"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Order lines with amounts before and after discount and validity flags."""
    gross = (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
    return items.filter(F.col("order_item_id").isNotNull()).select(
        *ORDER_ITEMS.columns,
        gross.alias("gross_amount"),
        (gross * F.col("discount")).cast("decimal(38,6)").alias("discount_amount"),
        (gross * (F.lit(1) - F.col("discount"))).cast("decimal(38,6)").alias("net_amount"),
        F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("has_invalid_quantity"),
        F.coalesce(F.col("unit_price") <= 0, F.lit(False)).alias("has_invalid_price"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Every base product, with price renamed to unit_price."""
    return products.select(
        "product_id", "product_name", "category", "brand", F.col("price").alias("unit_price"), "currency", "is_active"
    )


# --------------------------------------------------------------------------- intermediate


def lines_by_order(items: DataFrame) -> DataFrame:
    """The lines that name an order, those of one order in one task.

    An order has few lines, seldom in the same file. Totals per order worked out
    before the shuffle would be nearly as many as the lines, and a task would hold
    those of all the files it reads in memory.
    """
    return items.filter(F.col("order_id").isNotNull()).repartition("order_id")


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item rows, units, net value and mean discount of the staged lines."""
    return lines_by_order(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("quantity").alias("item_quantity"),
        F.sum("net_amount").cast("decimal(38,6)").alias("item_net"),
        mean_double(F.col("discount")).alias("item_discount"),
    )


def int_customer_order_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per staged customer and completed order, with that order's item totals.

    A customer without orders keeps one row with NULL order columns. Lines are
    totalled per order and joined to the orders first: customers without orders
    would all meet in one task of a join on ``order_id``.
    """
    cust = customers.select(*CUSTOMER_KEYS)
    ords = orders.select(
        "customer_id", "order_id", "order_date", "order_status", "payment_method", "total_amount", "order_category"
    )
    with_items = left_join_many(cust, ords.join(order_item_totals(items), "order_id", "left"), "customer_id")
    return with_items.select(
        *CUSTOMER_KEYS,
        "order_id",
        "order_date",
        "order_status",
        "payment_method",
        "total_amount",
        "order_category",
        F.when(F.col("order_id").isNull(), F.lit(0))
        .otherwise(F.coalesce(F.col("item_rows"), F.lit(1)))
        .cast("long")
        .alias("items_count"),
        F.coalesce(F.col("item_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.col("item_net"), F.lit(0)).cast("decimal(38,6)").alias("calculated_order_value"),
        F.coalesce(F.col("item_discount"), F.lit(0.0)).cast("double").alias("avg_discount_rate"),
    )


# --------------------------------------------------------------------------- marts


def preferred_payment_method(summary: DataFrame) -> DataFrame:
    """Each customer's most used non-null payment method; ties go to the smallest name."""
    counts = (
        summary.filter(F.col("payment_method").isNotNull())
        .groupBy("customer_id", "payment_method")
        .agg(F.count(F.lit(1)).alias("payment_count"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("payment_count"), F.asc("payment_method"))
    return (
        counts.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") == 1)
        .select("customer_id", F.col("payment_method").alias("preferred_payment_method"), "payment_count")
    )


def customers_summary(customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer profile: title-cased name, email domain, cleaned gender, age and tenure."""
    asof = as_of_date(as_of)
    g = F.lower(F.col("gender"))
    return customers.select(
        "customer_id",
        F.concat(title_case("first_name"), F.lit(" "), title_case("last_name")).alias("full_name"),
        "email",
        email_domain("email").alias("email_domain"),
        F.when(g.isin("male", "m"), F.lit("Male"))
        .when(g.isin("female", "f"), F.lit("Female"))
        .otherwise(F.lit("Other"))
        .alias("gender_cleaned"),
        "date_of_birth",
        F.floor(F.datediff(asof, F.col("date_of_birth")) / 365).cast("long").alias("age"),
        "registration_date",
        F.datediff(asof, F.col("registration_date")).cast("int").alias("customer_lifetime_days"),
        "country",
        "city",
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: completed orders, total and mean spend, first and last order date."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("total_amount")).alias("total_spent"),
        mean_double(F.col("total_amount")).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_segment(spent, orders):
    """Value tier from spend and order count; the first matching tier wins."""
    return (
        F.when((spent >= 5000) & (orders >= 10), F.lit("VIP"))
        .when((spent >= 1000) & (orders >= 5), F.lit("High_Value"))
        .when((spent >= 500) & (orders >= 3), F.lit("Regular"))
        .when(orders >= 1, F.lit("Low_Value"))
        .otherwise(F.lit("No_Purchase"))
    )


def lifecycle_stage(recency):
    """Stage from days since the last order."""
    return (
        F.when(recency <= 30, F.lit("Active"))
        .when(recency <= 90, F.lit("At_Risk"))
        .when(recency <= 365, F.lit("Inactive"))
        .when(recency > 365, F.lit("Lost"))
        .otherwise(F.lit("Never_Purchased"))
    )


def purchase_cadence(metrics: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Adds recency, lifetime, orders per 30 days and return rate to per-customer totals.

    Recency is 999 without a dated order; lifetime is 0 without one. Both
    ratios are rounded half up from the exact fraction.
    """
    asof = as_of_date(as_of)
    recency = F.coalesce(F.datediff(asof, F.col("last_order_date")), F.lit(999)).cast("int")
    lifetime = F.coalesce(F.datediff(F.col("last_order_date"), F.col("first_order_date")), F.lit(0)).cast("int")
    m = metrics.withColumn("days_since_last_order", recency).withColumn("customer_lifetime_days", lifetime)
    per_month = F.when(
        (F.col("customer_lifetime_days") > 0) & (F.col("total_orders") > 0),
        exact_ratio_round(F.col("total_orders") * 30, F.col("customer_lifetime_days"), 2),
    ).otherwise(F.lit(0.0))
    rate = F.when(
        F.col("total_order_attempts") > 0,
        exact_ratio_round(F.col("returned_orders"), F.col("total_order_attempts"), 3),
    ).otherwise(F.lit(0.0))
    return m.withColumn("orders_per_month", per_month.cast("double")).withColumn("return_rate", rate.cast("double"))


def data_quality_score(email, age, orders):
    """One point each for an email, an age of 18 to 100, and at least one order."""
    score = (
        F.when(email.isNotNull(), 1).otherwise(0)
        + F.when(age.between(18, 100), 1).otherwise(0)
        + F.when(orders > 0, 1).otherwise(0)
    )
    return score.cast("int")


def customer_metrics(
    summary: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    now: dt.datetime = DEFAULT_NOW,
) -> DataFrame:
    """Purchase metrics, cadence, segment, lifecycle stage and quality score per buying customer.

    ``summary`` has each order of a customer once, so its rows count the orders.
    """
    ok = F.col("order_category") == "successful"
    ret = F.col("order_category") == "returned"
    amount = F.col("total_amount")
    agg = summary.groupBy(*CUSTOMER_KEYS).agg(
        F.count_if(ok).alias("total_orders"),
        F.count_if(ret).alias("returned_orders"),
        F.count("order_id").alias("total_order_attempts"),
        money_sum(F.when(ok, amount).otherwise(F.lit(0))).alias("total_spent"),
        money_sum(F.when(ret, amount).otherwise(F.lit(0))).alias("returned_amount"),
        mean_double(F.when(ok, amount)).alias("avg_order_value"),
        F.sum(F.when(ok, F.col("total_quantity")).otherwise(F.lit(0))).cast("long").alias("total_items_purchased"),
        F.avg(F.when(ok, F.col("avg_discount_rate"))).cast("double").alias("avg_discount_rate"),
        F.min(F.when(ok, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(ok, F.col("order_date"))).alias("last_order_date"),
    )
    pref = preferred_payment_method(summary).select("customer_id", "preferred_payment_method")
    m = purchase_cadence(agg.filter(F.col("total_orders") > 0).join(pref, "customer_id", "left"), as_of)
    return m.select(
        *CUSTOMER_KEYS,
        "total_orders",
        "returned_orders",
        "total_order_attempts",
        "total_spent",
        "returned_amount",
        "avg_order_value",
        "total_items_purchased",
        "avg_discount_rate",
        "first_order_date",
        "last_order_date",
        "preferred_payment_method",
        "days_since_last_order",
        "customer_lifetime_days",
        "orders_per_month",
        "return_rate",
        customer_segment(F.col("total_spent"), F.col("total_orders")).alias("customer_segment"),
        lifecycle_stage(F.col("days_since_last_order")).alias("lifecycle_stage"),
        F.lit(now).cast("timestamp").alias("last_updated"),
        data_quality_score(F.col("email_clean"), F.col("age"), F.col("total_orders")).alias("data_quality_score"),
    )


def monthly_sales_summary(orders: DataFrame) -> DataFrame:
    """Monthly KPIs: orders, total spend, mean order value and distinct buyers."""
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum(F.col("total_amount")).alias("total_spent"),
            mean_double(F.col("total_amount")).alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def order_items_summary(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily totals of the lines of completed orders.

    Lines are totalled per order before the join; order_item_id is unique in
    the staged lines, so per-order line counts add up to distinct line ids.
    """
    per_order = lines_by_order(items).groupBy("order_id").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("rev"),
        F.sum("discount").alias("disc"),
        F.count("order_item_id").alias("n"),
    )
    joined = per_order.join(orders.select("order_id", "order_date"), "order_id", "inner")
    return joined.groupBy(F.col("order_date").alias("order_day")).agg(
        F.sum("q").cast("long").alias("total_quantity"),
        money_sum(F.col("rev")).alias("total_revenue"),
        money_sum(F.col("disc"), 4).alias("total_discount"),
        F.sum("n").cast("long").alias("total_order_items"),
    )


def payment_method_analysis(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per payment method, exactly as written."""
    return orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum(F.col("total_amount")).alias("total_revenue")
    )


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product_id of the lines of completed orders: units, revenue, discount, orders."""
    sold = lines_by_order(items).join(orders.select("order_id"), "order_id", "left_semi")
    line = F.col("unit_price") * F.col("quantity")
    return sold.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_units_sold"),
        money_sum(line).alias("gross_revenue"),
        money_sum(line - F.col("discount"), 4).alias("net_revenue"),
        money_sum(F.col("discount"), 4).alias("total_discount_given"),
        F.count_distinct("order_id").alias("total_orders_containing_product"),
    )


def products_performance(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product, best net revenue first.

    The discount counts as an amount here. Product columns come from the
    product side of a left join, so an unknown product gives a NULL id.
    """
    sales = product_sales(items, orders).filter(F.col("total_units_sold") > 0).withColumnRenamed("product_id", "sold_id")
    prods = products.select("product_id", "product_name", "category", "brand")
    joined = sales.join(prods, sales["sold_id"] == prods["product_id"], "left")
    gross = F.col("gross_revenue")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "total_units_sold",
        "gross_revenue",
        "net_revenue",
        "total_discount_given",
        "total_orders_containing_product",
        (gross.cast("double") / F.col("total_units_sold")).alias("average_unit_price"),
        F.when(gross > 0, F.col("total_discount_given").cast("double") / gross.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("average_discount_rate_on_product"),
    ).orderBy(F.desc_nulls_first("net_revenue"))


def geographical_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders, revenue, mean order value and buyers per country and city.

    Orders are totalled per customer before joining the customer table, so
    a very busy account costs one row in the join.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amt"),
        F.count("total_amount").alias("n_amt"),
    )
    joined = per_customer.join(customers.select("customer_id", "country", "city"), "customer_id", "inner")
    n_amt = F.sum("n_amt")
    return (
        joined.groupBy("country", "city")
        .agg(
            F.sum("n").cast("long").alias("total_orders"),
            money_sum(F.col("amt")).alias("total_revenue"),
            F.when(n_amt > 0, F.sum("amt").cast("double") / n_amt).alias("average_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.desc_nulls_first("total_orders"))
    )


def customer_retention_churn(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per activity month: new and returning active staged customers and the previous row's total.

    The previous row is the previous month present, NULL month last.
    """
    pairs = orders.select(month_start("order_date").alias("activity_month"), "customer_id").distinct()
    first = orders.filter(F.col("order_category") == "successful").groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    first = customers.select("customer_id").join(first, "customer_id")
    tagged = pairs.join(first, "customer_id", "inner").withColumn(
        "is_new", F.coalesce(month_start("first_order_date") == F.col("activity_month"), F.lit(False))
    )
    per_month = tagged.groupBy("activity_month").agg(
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("retained_customers"),
    )
    total = F.col("new_customers") + F.col("retained_customers")
    # A window over the whole result is fine here: it holds one row per month.
    w = Window.orderBy(F.asc_nulls_last("activity_month"))
    return (
        per_month.withColumn("total_active_customers_this_month", total.cast("long"))
        .withColumn(
            "total_active_customers_last_month",
            F.lag("total_active_customers_this_month", 1, 0).over(w).cast("long"),
        )
        .select(
            "activity_month",
            F.col("new_customers").cast("long"),
            F.col("retained_customers").cast("long"),
            "total_active_customers_this_month",
            "total_active_customers_last_month",
        )
        .orderBy(F.asc_nulls_last("activity_month"))
    )


# --------------------------------------------------------------------------- wiring


class Models:
    """All models over one set of base tables, each built once and reused.

    No key but NULL repeats in a base table: loads see to that.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: dict[str, DataFrame],
        as_of: dt.date = DEFAULT_AS_OF,
        now: dt.datetime = DEFAULT_NOW,
    ):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.now = now

    @classmethod
    def from_feeds(cls, spark: SparkSession, tables_dir: str, **clocks) -> Models:
        """Models over base tables replayed from the landing feeds of a data folder."""
        from shoplake.plans.loading import base_table

        base = {e.name: base_table(spark, tables_dir, e) for e in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)}
        return cls(spark, base, **clocks)

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, **clocks) -> Models:
        """Models over the committed base tables of a daily run rooted at ``root``.

        This is the production path: reports read the base tables the loads
        wrote and committed, instead of replaying the feeds.
        """
        from shoplake.plans.store import TableStore

        store = TableStore(spark, f"{root.rstrip('/')}/base")
        base = {}
        for e in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS):
            df = store.read(e.name)
            base[e.name] = df if df is not None else spark.createDataFrame([], e.base_schema)
        return cls(spark, base, **clocks)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return stg_customers(self.base["customers"], self.as_of, unique=True)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stg_orders(self.base["orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return stg_order_items(self.base["order_items"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return stg_products(self.base["products"])

    @cached_property
    def int_customer_order_summary(self) -> DataFrame:
        return int_customer_order_summary(self.stg_customers, self.stg_orders, self.stg_order_items)

    @cached_property
    def preferred_payment_method(self) -> DataFrame:
        return preferred_payment_method(self.int_customer_order_summary)

    @cached_property
    def customers_summary(self) -> DataFrame:
        return customers_summary(self.stg_customers, self.as_of)

    @cached_property
    def customer_order_summary(self) -> DataFrame:
        return customer_order_summary(self.stg_orders)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return customer_metrics(self.int_customer_order_summary, self.as_of, self.now)

    @cached_property
    def monthly_sales_summary(self) -> DataFrame:
        return monthly_sales_summary(self.stg_orders)

    @cached_property
    def order_items_summary(self) -> DataFrame:
        return order_items_summary(self.stg_order_items, self.stg_orders)

    @cached_property
    def payment_method_analysis(self) -> DataFrame:
        return payment_method_analysis(self.stg_orders)

    @cached_property
    def products_performance(self) -> DataFrame:
        return products_performance(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def geographical_performance(self) -> DataFrame:
        return geographical_performance(self.stg_orders, self.stg_customers)

    @cached_property
    def customer_retention_churn(self) -> DataFrame:
        return customer_retention_churn(self.stg_orders, self.stg_customers)

    STAGING = ("stg_customers", "stg_orders", "stg_order_items", "stg_products")
    MARTS = (
        "int_customer_order_summary",
        "customers_summary",
        "customer_order_summary",
        "customer_metrics",
        "monthly_sales_summary",
        "order_items_summary",
        "payment_method_analysis",
        "products_performance",
        "geographical_performance",
        "customer_retention_churn",
    )

    def publish_views(self) -> None:
        """Expose the staging models as temporary views; they are never stored."""
        for name in self.STAGING:
            getattr(self, name).createOrReplaceTempView(name)
