"""Jobs that build one model from a data folder of landing feeds.

Each job takes ``(spark, tables_dir)``, replays the feeds into base tables
and returns one model as a DataFrame. Staging models are exposed as temporary
views rather than stored; marts are returned for the caller to write in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.models import Models


def _view(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    models = Models.from_feeds(spark, tables_dir)
    getattr(models, name).createOrReplaceTempView(name)
    return spark.table(name)


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, registered customers (temporary view ``stg_customers``)."""
    return _view(spark, tables_dir, "stg_customers")


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders with flags and date parts (temporary view ``stg_orders``)."""
    return _view(spark, tables_dir, "stg_orders")


def stg_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with amounts and validity flags (temporary view ``stg_order_items``)."""
    return _view(spark, tables_dir, "stg_order_items")


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every base product with its price as unit_price (temporary view ``stg_products``)."""
    return _view(spark, tables_dir, "stg_products")


def int_customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per staged customer and completed order with item totals."""
    return Models.from_feeds(spark, tables_dir).int_customer_order_summary


def preferred_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged customer's most used payment method."""
    return Models.from_feeds(spark, tables_dir).preferred_payment_method


def customers_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer profile mart."""
    return Models.from_feeds(spark, tables_dir).customers_summary


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, spend and order dates per customer."""
    return Models.from_feeds(spark, tables_dir).customer_order_summary


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase metrics, segment and lifecycle stage per buying customer."""
    return Models.from_feeds(spark, tables_dir).customer_metrics


def monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales KPIs over completed orders."""
    return Models.from_feeds(spark, tables_dir).monthly_sales_summary


def order_items_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily item totals of completed orders."""
    return Models.from_feeds(spark, tables_dir).order_items_summary


def payment_method_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders and revenue per payment method."""
    return Models.from_feeds(spark, tables_dir).payment_method_analysis


def products_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per product over completed orders, best net revenue first."""
    return Models.from_feeds(spark, tables_dir).products_performance


def geographical_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, revenue and buyers per country and city."""
    return Models.from_feeds(spark, tables_dir).geographical_performance


def customer_retention_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning active customers per month."""
    return Models.from_feeds(spark, tables_dir).customer_retention_churn
