"""Windows over long series, without one task per series.

A plain window puts all rows of a key into one task. Here the rows of a key are
numbered in order, block by block, and cut into groups of equal size. Each group
also gets the last rows of the one before, so that windows that look back a few
rows see them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 100_000


def numbered(rows: DataFrame, key: str, block: Column, order: list[str]) -> DataFrame:
    """Add ``number``: each row's place, from 0, within its ``key`` in ``order``.

    ``block`` must rise with the first column of ``order``, as the day does with a
    time. Only one row per key and block meets the others of its key.
    """
    rows = rows.withColumn("_block", block)
    sizes = rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_key", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order)) - 1
    joined = rows.withColumn("_place", place).join(starts, F.col(key).eqNullSafe(F.col("_key")) & F.col("_block").eqNullSafe(F.col("_of")))
    return joined.withColumn("number", F.col("_start") + F.col("_place")).drop("_block", "_key", "_of", "_start", "_place")


def grouped(rows: DataFrame, look_back: int, size: int = GROUP_ROWS) -> DataFrame:
    """Numbered rows with their ``group``, the last ``look_back`` of each also in the next one, where ``own`` is false.

    Windows by key and group, ordered by ``number``, then see what windows by key
    alone would, up to ``look_back`` rows back. Keep the rows with ``own`` afterwards.
    """
    group = F.floor(F.col("number") / size)
    near_end = F.col("number") % size >= size - look_back
    copies = F.when(near_end, F.array(group, group + 1)).otherwise(F.array(group))
    return rows.withColumn("group", F.explode(copies)).withColumn("own", F.col("group") == group)


def last_so_far(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't null, up to each row of grouped rows without copies."""
    rows = rows.withColumn("_value", F.when(value.isNotNull(), F.struct("number", value.alias("value"))))
    lasts = rows.groupBy(F.col(key).alias("_key"), F.col("group").alias("_of")).agg(F.max("_value").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select("_key", "_of", F.max("_last").over(before).alias("_earlier"))
    here = Window.partitionBy(key, "group").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_here", F.max("_value").over(here)).join(lasts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("group") == F.col("_of")))
    return joined.withColumn(name, F.coalesce("_here", "_earlier")["value"]).drop("_value", "_key", "_of", "_earlier", "_here")
