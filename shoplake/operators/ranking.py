"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, so ties are broken by ``order``).

    ``row_number() <= k`` lets Spark insert a window group limit before the
    shuffle, so even a group holding most of the rows ships only k rows per
    task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
