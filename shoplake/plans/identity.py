"""Resolve customer ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import strip_whitespace
from shoplake.operators.graph import connected_components, star_edges
from shoplake.plans.loading import base_table
from shoplake.schemas import CUSTOMERS


def identity_links(customers: DataFrame) -> DataFrame:
    """Edges between customer ids sharing an email, or a name and birth date.

    Emails are stripped of surrounding whitespace, lower-cased and must
    contain '@'; names are stripped and lower-cased, and all three name
    fields must be present.
    """
    c = customers.filter(F.col("customer_id").isNotNull())
    email = F.lower(strip_whitespace("email"))
    by_email = c.select("customer_id", F.when(email.contains("@"), email).alias("k"))
    first, last = F.lower(strip_whitespace("first_name")), F.lower(strip_whitespace("last_name"))
    name_key = F.when(
        first.isNotNull() & last.isNotNull() & F.col("date_of_birth").isNotNull(),
        F.to_json(F.struct(first.alias("f"), last.alias("l"), F.col("date_of_birth").alias("d"))),
    )
    by_name = c.select("customer_id", name_key.alias("k"))
    return star_edges(by_email, "customer_id", "k").unionByName(star_edges(by_name, "customer_id", "k"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id of the group), group_size for groups of two or more."""
    labels = connected_components(identity_links(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("group_id"), F.col("group_size").cast("long")
    )


def customer_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of base customer ids linked transitively by email or by name and birth date."""
    return resolve_identities(base_table(spark, tables_dir, CUSTOMERS))
