"""Aggregate expressions with the exact result types the models publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column, scale: int = 2) -> Column:
    """Exact decimal sum, widened to DECIMAL(38, scale)."""
    return F.sum(c).cast(f"decimal(38,{scale})")


def mean_double(c: Column) -> Column:
    """Mean of the non-null values as a double: exact sum over count."""
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n).cast("double")
