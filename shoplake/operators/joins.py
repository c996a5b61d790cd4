"""Join shapes that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_many(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """``parents LEFT JOIN children`` when one parent may own very many children.

    A plain left outer join cannot split a skewed key on its right side. The
    same result is built as an inner join, which adaptive execution can split
    on both sides, plus the parents without children. Those are found against
    the children's distinct keys, which the map-side partial aggregate shrinks
    before the shuffle.
    """
    matched = parents.join(children, key, "inner")
    child_keys = children.select(key).filter(F.col(key).isNotNull()).distinct()
    lonely = parents.join(child_keys, key, "left_anti")
    for name, dtype in children.dtypes:
        if name != key:
            lonely = lonely.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(lonely)
