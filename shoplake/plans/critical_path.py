"""Find the chain of dependent models that a run spent most of its time on."""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.runlog import run_log

#: The models that each model reads.
MODEL_READS = {
    "stg_customers": (),
    "stg_orders": (),
    "stg_order_items": (),
    "stg_products": (),
    "int_customer_order_summary": ("stg_customers", "stg_orders", "stg_order_items"),
    "customers_summary": ("stg_customers",),
    "customer_order_summary": ("stg_orders",),
    "monthly_sales_summary": ("stg_orders",),
    "payment_method_analysis": ("stg_orders",),
    "order_items_summary": ("stg_order_items", "stg_orders"),
    "products_performance": ("stg_order_items", "stg_orders", "stg_products"),
    "geographical_performance": ("stg_orders", "stg_customers"),
    "customer_metrics": ("int_customer_order_summary",),
    "customer_retention_churn": ("stg_orders", "customer_metrics"),
}

# Seconds are compared to this many places, so that the order of a sum can't decide a tie.
PLACES = 9


def critical_paths(log: DataFrame, reads: dict[str, tuple[str, ...]] = MODEL_READS) -> DataFrame:
    """Per run of the log: its slowest chain of models, each read by the next, and the seconds of all models.

    Skipped entries and times that are missing or negative count as nothing, and
    runs without any time have no row. Ties go to fewer models, then to the names
    that sort first. The best chain that ends in a model extends the best one
    that ends in a model it reads, so each run takes one step for each dependency.
    """
    took = F.col("execution_time")
    usable = log.filter(F.col("unique_id").startswith("model.") & ~F.col("status").eqNullSafe("skipped") & ~F.isnan(took) & (took >= 0))
    order = list(TopologicalSorter(reads).static_order())
    seconds = [F.coalesce(F.sum(F.when(F.col("model_name") == m, took)), F.lit(0.0)).alias(f"s_{m}") for m in order]
    runs = usable.groupBy("run_id").agg(*seconds)

    def chain(length: Column, path: Column, total: Column) -> Column:
        """Sorts the better chain first."""
        return F.struct((-F.round(total, PLACES)).alias("rank"), length.alias("length"), path.alias("path"), total.alias("seconds"))

    for m in order:
        own = F.col(f"s_{m}")
        ends = [chain(F.lit(1), F.array(F.lit(m)), own)]
        for before in reads[m]:
            c = F.col(f"c_{before}")
            ends.append(chain(c["length"] + 1, F.concat(c["path"], F.array(F.lit(m))), c["seconds"] + own))
        runs = runs.withColumn(f"c_{m}", F.array_min(F.array(*ends)))
    best = runs.withColumn("best", F.array_min(F.array(*[F.col(f"c_{m}") for m in order])))
    total = sum((F.col(f"s_{m}") for m in order), F.lit(0.0))
    return best.select(
        "run_id", F.col("best.path").alias("path"), F.col("best.seconds").alias("path_seconds"), total.alias("total_seconds")
    ).filter("total_seconds > 0")


def run_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run, the chain of dependent models that took longest: what to speed up to shorten the nightly run."""
    return critical_paths(run_log(spark, tables_dir))
