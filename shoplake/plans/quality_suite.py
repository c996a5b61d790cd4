"""The data-quality suite over the staged models and marts.

Rules are data: each names a model, a column and a check. A model's
row-level rules (not-null, range, accepted values, pattern) are counted in
one aggregate pass over that model. Uniqueness and relationship rules need
their own aggregate or anti join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from shoplake.operators import quality
from shoplake.plans.models import DEFAULT_AS_OF, Models
from shoplake.schemas import CUSTOMERS
from shoplake.sources.tables import table_path

# Accepted address pattern; \z anchors at the very end, so a trailing line break fails.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Accepted values of the categorical mart columns.
PAYMENT_METHODS = ("bank_transfer", "paypal", "Cash on Delivery", "credit_card")
SEGMENTS = ("VIP", "High_Value", "Regular", "Low_Value", "No_Purchase")
STAGES = ("Active", "At_Risk", "Inactive", "Lost", "Never_Purchased")

EARLIEST_ORDER = "2015-01-01"
EARLIEST_REGISTRATION = "1995-01-01"


@dataclass(frozen=True)
class Rule:
    """One check on one column of one model."""

    model: str
    column: str
    kind: str  # not_null | unique | range | accepted_values | regex | relationship | type
    params: dict = field(default_factory=dict, hash=False, compare=False)
    severity: str = "error"  # a violated "warn" rule reports warn instead of fail


def _nn(model: str, *cols: str, severity: str = "error") -> list[Rule]:
    return [Rule(model, c, "not_null", severity=severity) for c in cols]


def default_rules(as_of: dt.date = DEFAULT_AS_OF) -> list[Rule]:
    """The suite's rules, model by model."""
    today = as_of.isoformat()
    dates = {"lo": EARLIEST_ORDER, "hi": today}
    r: list[Rule] = []
    # staging
    r += _nn("stg_customers", "customer_id") + [Rule("stg_customers", "customer_id", "unique")]
    r += _nn("stg_customers", "email") + [Rule("stg_customers", "email", "regex", {"pattern": EMAIL_PATTERN})]
    r += _nn("stg_customers", "registration_date") + [Rule("stg_customers", "registration_date", "type")]
    r += [Rule("stg_orders", "total_amount", "range", {"lo": "0.01", "hi": "1000000"})]
    r += _nn("stg_order_items", "quantity") + [Rule("stg_order_items", "quantity", "range", {"lo": "0", "hi": "1000"})]
    r += _nn("stg_products", "product_id")
    r += _nn("int_customer_order_summary", "customer_id")
    # customers_summary
    r += _nn("customers_summary", "customer_id") + [
        Rule("customers_summary", "customer_id", "unique"),
        Rule("customers_summary", "customer_id", "relationship", {"parent": "stg_customers", "field": "customer_id"}),
    ]
    r += _nn("customers_summary", "full_name", "email") + [Rule("customers_summary", "email", "unique")]
    r += _nn("customers_summary", "email_domain", "age")
    r += [Rule("customers_summary", "age", "range", {"lo": "18", "hi": "100"})]
    r += _nn("customers_summary", "registration_date") + [
        Rule("customers_summary", "registration_date", "range", {"lo": EARLIEST_REGISTRATION, "hi": today})
    ]
    r += _nn("customers_summary", "country")
    # customer_order_summary
    r += _nn("customer_order_summary", "customer_id", "total_spent")
    r += [Rule("customer_order_summary", "total_spent", "range", {"lo": "0", "hi": "1000000"})]
    r += _nn("customer_order_summary", "avg_order_value")
    r += [Rule("customer_order_summary", "avg_order_value", "range", {"lo": "0", "hi": "5000"})]
    for c in ("first_order_date", "last_order_date"):
        r += _nn("customer_order_summary", c) + [Rule("customer_order_summary", c, "range", dates)]
    # customer_metrics
    m = "customer_metrics"
    r += [
        Rule(m, "customer_id", "unique"),
        Rule(m, "customer_id", "relationship", {"parent": "stg_customers", "field": "customer_id"}),
    ]
    for c, lo, hi in (
        ("total_orders", "0", "1000"),
        ("returned_orders", "0", "500"),
        ("total_spent", "0", "10000000"),
    ):
        r += _nn(m, c) + [Rule(m, c, "range", {"lo": lo, "hi": hi})]
    r += _nn(m, "avg_order_value", severity="warn") + [Rule(m, "avg_order_value", "range", {"lo": "0", "hi": "10000"})]
    r += _nn(m, "total_items_purchased") + [Rule(m, "total_items_purchased", "range", {"lo": "0", "hi": "10000"})]
    for c in ("first_order_date", "last_order_date"):
        r += _nn(m, c) + [Rule(m, c, "range", dates)]
    r += _nn(m, "days_since_last_order") + [Rule(m, "days_since_last_order", "range", {"lo": "0", "hi": "5000"})]
    r += _nn(m, "customer_segment") + [Rule(m, "customer_segment", "accepted_values", {"values": SEGMENTS})]
    r += _nn(m, "lifecycle_stage") + [Rule(m, "lifecycle_stage", "accepted_values", {"values": STAGES})]
    # monthly_sales_summary
    s = "monthly_sales_summary"
    r += _nn(s, "month") + [Rule(s, "month", "unique"), Rule(s, "month", "range", dates)]
    for c, hi in (("total_orders", "100000"), ("total_spent", "50000000"), ("avg_order_value", "10000"), ("unique_customers", "100000")):
        r += _nn(s, c) + [Rule(s, c, "range", {"lo": "0", "hi": hi})]
    # order_items_summary
    o = "order_items_summary"
    r += _nn(o, "order_day") + [Rule(o, "order_day", "unique"), Rule(o, "order_day", "range", dates)]
    for c, lo, hi in (
        ("total_quantity", "0", "1000000"),
        ("total_revenue", "0", "5000000"),
        ("total_discount", "0", "1000000"),
        ("total_order_items", "1", "100000"),
    ):
        r += _nn(o, c) + [Rule(o, c, "range", {"lo": lo, "hi": hi})]
    # payment_method_analysis
    p = "payment_method_analysis"
    r += _nn(p, "payment_method") + [
        Rule(p, "payment_method", "unique"),
        Rule(p, "payment_method", "accepted_values", {"values": PAYMENT_METHODS}),
    ]
    r += _nn(p, "total_orders") + [Rule(p, "total_orders", "range", {"lo": "0", "hi": "1000000"})]
    r += _nn(p, "total_revenue") + [Rule(p, "total_revenue", "range", {"lo": "0", "hi": "100000000"})]
    # products_performance
    pp = "products_performance"
    r += _nn(pp, "product_id") + [Rule(pp, "product_id", "unique")]
    for c in ("total_units_sold", "gross_revenue", "net_revenue"):
        r += _nn(pp, c) + [Rule(pp, c, "range", {"lo": "0"})]
    r += _nn(pp, "average_discount_rate_on_product") + [
        Rule(pp, "average_discount_rate_on_product", "range", {"lo": "0", "hi": "1"})
    ]
    # geography and retention
    r += _nn("geographical_performance", "country")
    c = "customer_retention_churn"
    r += _nn(
        c,
        "activity_month",
        "new_customers",
        "retained_customers",
        "total_active_customers_this_month",
        "total_active_customers_last_month",
    ) + [Rule(c, "activity_month", "unique")]
    return r


RESULT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
        StructField("violations", LongType()),
        StructField("status", StringType()),
    ]
)


def _status(violations, severity):
    return F.when(violations == 0, F.lit("pass")).when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail"))


def _row_level(model: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count violations of a model's row-level rules in a single aggregate."""
    conds = []
    for r in rules:
        if r.kind == "not_null":
            conds.append(quality.not_null_violation(r.column))
        elif r.kind == "range":
            conds.append(quality.range_violation(r.column, _bound(model, r, "lo"), _bound(model, r, "hi")))
        elif r.kind == "accepted_values":
            conds.append(quality.in_set_violation(r.column, r.params["values"]))
        elif r.kind == "regex":
            conds.append(quality.regex_violation(r.column, r.params["pattern"]))
    counts = model.agg(*[F.count_if(c).alias(f"r{i}") for i, c in enumerate(conds)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.kind).alias("rule"),
                        F.col(f"r{i}").cast("long").alias("violations"),
                        F.lit(r.severity).alias("severity"),
                    )
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("v")
    ).select("v.*")


def _bound(model: DataFrame, rule: Rule, which: str):
    """A bound literal typed like the column: a date for date columns, else a number."""
    value = rule.params.get(which)
    if value is None:
        return None
    dtype = model.schema[rule.column].dataType
    if isinstance(dtype, DateType):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, DecimalType):
        return Decimal(value)
    return float(value) if "." in value else int(value)


def run_rules(models: dict[str, DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """One row per rule: model, column_name, rule, violations, status (pass, warn or fail)."""
    rules = list(rules)
    spark = next(iter(models.values())).sparkSession
    parts: list[DataFrame] = []
    row_kinds = {"not_null", "range", "accepted_values", "regex"}
    for name in dict.fromkeys(r.model for r in rules):
        mine = [r for r in rules if r.model == name and r.kind in row_kinds]
        if mine:
            parts.append(_row_level(models[name], mine).withColumn("model", F.lit(name)))
    for r in rules:
        if r.kind == "unique":
            dup = quality.check_unique(models[r.model], r.column).agg(F.count(F.lit(1)).alias("violations"))
        elif r.kind == "relationship":
            parent = models[r.params["parent"]]
            orphans = quality.check_relationship(models[r.model].select(r.column), r.column, parent, r.params["field"])
            dup = orphans.agg(F.count(F.lit(1)).alias("violations"))
        elif r.kind == "type":
            ok = quality.check_type(models[r.model], r.column)
            dup = spark.range(1).select(F.lit(0 if ok else 1).cast("long").alias("violations"))
        else:
            continue
        parts.append(
            dup.select(
                F.lit(r.model).alias("model"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.kind).alias("rule"),
                F.col("violations").cast("long"),
                F.lit(r.severity).alias("severity"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "model", "column_name", "rule", "violations", _status(F.col("violations"), F.col("severity")).alias("status")
    )


def _models(models: Models, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: getattr(models, n) for n in names}


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole suite over the staged models and marts: one row per rule."""
    models = Models.from_feeds(spark, tables_dir)
    rules = default_rules(models.as_of)
    return run_rules(_models(models, {r.model for r in rules} | {"stg_customers"}), rules)


def _pass_fail(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.lit("fail")))


NOT_NULL_RULES = [
    ("stg_customers", ["customer_id", "email", "registration_date"]),
    ("stg_order_items", ["quantity"]),
    ("stg_products", ["product_id"]),
    ("int_customer_order_summary", ["customer_id"]),
    ("customers_summary", ["customer_id", "full_name", "email", "email_domain", "age", "registration_date", "country"]),
    ("customer_order_summary", ["customer_id", "total_spent", "avg_order_value", "first_order_date", "last_order_date"]),
]


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts for the not-null rules on staged and customer models."""
    models = Models.from_feeds(spark, tables_dir)
    rules = [Rule(m, c, "not_null") for m, cols in NOT_NULL_RULES for c in cols]
    out = run_rules(_models(models, {r.model for r in rules}), rules)
    return _pass_fail(out.select("model", "column_name", "violations"))


UNIQUE_RULES = [
    ("stg_customers", "customer_id"),
    ("customers_summary", "customer_id"),
    ("customers_summary", "email"),
    ("customer_metrics", "customer_id"),
    ("monthly_sales_summary", "month"),
    ("order_items_summary", "order_day"),
    ("payment_method_analysis", "payment_method"),
    ("products_performance", "product_id"),
    ("customer_retention_churn", "activity_month"),
]


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values occurring more than once, per uniqueness rule."""
    models = Models.from_feeds(spark, tables_dir)
    rules = [Rule(m, c, "unique") for m, c in UNIQUE_RULES]
    out = run_rules(_models(models, {r.model for r in rules}), rules)
    return _pass_fail(out.select("model", "column_name", "violations"))


RANGE_RULES = [
    ("stg_orders", "total_amount", "0.01", "1000000"),
    ("stg_order_items", "quantity", "0", "1000"),
    ("customers_summary", "age", "18", "100"),
    ("customers_summary", "registration_date", EARLIEST_REGISTRATION, None),
    ("customer_order_summary", "total_spent", "0", "1000000"),
    ("customer_order_summary", "avg_order_value", "0", "5000"),
    ("customer_order_summary", "first_order_date", EARLIEST_ORDER, None),
    ("customer_order_summary", "last_order_date", EARLIEST_ORDER, None),
    ("customer_metrics", "total_orders", "0", "1000"),
    ("customer_metrics", "total_spent", "0", "10000000"),
    ("customer_metrics", "days_since_last_order", "0", "5000"),
]


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the inclusive accepted ranges; a missing upper date bound is the reporting date."""
    models = Models.from_feeds(spark, tables_dir)
    today = models.as_of.isoformat()
    specs = [(m, c, lo, hi if hi is not None else today) for m, c, lo, hi in RANGE_RULES]
    rules = [Rule(m, c, "range", {"lo": lo, "hi": hi}) for m, c, lo, hi in specs]
    out = run_rules(_models(models, {r.model for r in rules}), rules)
    bounds = spark.createDataFrame(
        [(m, c, lo, hi) for m, c, lo, hi in specs], "model string, column_name string, lo string, hi string"
    )
    joined = out.join(F.broadcast(bounds), ["model", "column_name"])
    return _pass_fail(joined.select("model", "column_name", "lo", "hi", "violations"))


ACCEPTED_RULES = [
    ("payment_method_analysis", "payment_method", PAYMENT_METHODS),
    ("customer_metrics", "customer_segment", SEGMENTS),
    ("customer_metrics", "lifecycle_stage", STAGES),
]


def accepted_values_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null values outside the accepted lists."""
    models = Models.from_feeds(spark, tables_dir)
    rules = [Rule(m, c, "accepted_values", {"values": v}) for m, c, v in ACCEPTED_RULES]
    out = run_rules(_models(models, {r.model for r in rules}), rules)
    return _pass_fail(out.select("model", "column_name", "violations"))


#: References between base tables, beside those of the models: child, column, parent, its key.
BASE_REFERENCES = [
    ("orders", "customer_id", "customer", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]
MODEL_REFERENCES = [
    ("customers_summary", "customer_id", "stg_customers", "customer_id"),
    ("customer_metrics", "customer_id", "stg_customers", "customer_id"),
]


def base_tables(models: Models) -> dict[str, DataFrame]:
    """The base tables under the names that rules and reports use."""
    return {"orders": models.base["orders"], "order_items": models.base["order_items"], "customer": models.base["customers"], "products": models.base["products"]}


def reference_rules() -> list[Rule]:
    return [Rule(child, col, "relationship", {"parent": parent, "field": key}) for child, col, parent, key in BASE_REFERENCES]


def relationship_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-null reference is missing from the parent."""
    models = Models.from_feeds(spark, tables_dir)
    tables = base_tables(models) | _models(models, ("customers_summary", "customer_metrics", "stg_customers"))
    parts = []
    for child, col, parent, fld in MODEL_REFERENCES + BASE_REFERENCES:
        orphans = quality.check_relationship(tables[child].select(col), col, tables[parent], fld)
        parts.append(
            orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(child).alias("child"), F.lit(col).alias("column_name"), F.lit(parent).alias("parent"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _pass_fail(out)


def mart_rules(as_of: dt.date = DEFAULT_AS_OF) -> list[Rule]:
    """The suite's not-null and range rules that none of the reports above covers."""
    told = {(m, c, "not_null") for m, cols in NOT_NULL_RULES for c in cols} | {(m, c, "range") for m, c, *_ in RANGE_RULES}
    return [r for r in default_rules(as_of) if r.kind in ("not_null", "range") and (r.model, r.column, r.kind) not in told]


def mart_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and out-of-range values of the sales, product, payment, region and retention marts, and of the remaining customer metrics."""
    models = Models.from_feeds(spark, tables_dir)
    rules = mart_rules(models.as_of)
    return run_rules(_models(models, {r.model for r in rules}), rules)


def email_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged customers whose non-null email does not match the accepted pattern."""
    stg = Models.from_feeds(spark, tables_dir).stg_customers
    return quality.check_regex(stg, "email", EMAIL_PATTERN).select("customer_id", "email")


def column_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the staged registration date has a date or timestamp type.

    Staging keeps the column's type, so the type is that of the delivered feed
    file. Only the file's schema is read, no rows.
    """
    delivered = spark.read.parquet(table_path(tables_dir, CUSTOMERS.feed))
    name = quality.column_type_name(delivered, "registration_date")
    status = "pass" if quality.check_type(delivered, "registration_date") else "fail"
    return spark.createDataFrame(
        [("stg_customers", "registration_date", name, status)],
        "model string, column_name string, data_type string, status string",
    )
