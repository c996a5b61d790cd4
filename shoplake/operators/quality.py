"""Data-quality checks: each returns the rows or values that violate a rule.

A check passes when it finds no violation. NULL passes every check except
not-null, and range bounds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType


def not_null_violation(col: str) -> Column:
    """Condition true on rows where ``col`` is NULL."""
    return F.col(col).isNull()


def range_violation(col: str, lo=None, hi=None) -> Column:
    """Condition true on rows outside the inclusive [lo, hi]; NULL passes."""
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def in_set_violation(col: str, values: Sequence[str]) -> Column:
    """Condition true on non-null values outside the accepted list (exact match)."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(list(values))


def regex_violation(col: str, pattern: str) -> Column:
    """Condition true on non-null values that do not match ``pattern`` as a whole."""
    c = F.col(col)
    return c.isNotNull() & ~c.rlike(pattern)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(not_null_violation(col))


def check_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive range."""
    return df.filter(range_violation(col, lo, hi))


def check_in_set(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null ``col`` is not one of ``values``."""
    return df.filter(in_set_violation(col, values))


def check_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose non-null ``col`` does not match ``pattern``."""
    return df.filter(regex_violation(col, pattern))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values that occur in more than one row, with their counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` value of the parent."""
    keys = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def column_type_name(df: DataFrame, col: str) -> str:
    """SQL type name of a column in lower case, read from the schema (no scan)."""
    return df.schema[col].dataType.simpleString().lower()


def check_type(df: DataFrame, col: str, accepted=(DateType, TimestampType)) -> bool:
    """True when the column's type is one of ``accepted``."""
    return isinstance(df.schema[col].dataType, tuple(accepted))
