"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / size of the source`` times.
Summed over the source's documents in order, these expectations form a line;
one random offset is added, and a document is taken once for each whole number
its stretch of the line crosses. Documents are in order of size, so the words
taken differ from the target by about one long document at most. Of a few
random offsets, the one whose words come nearest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import WORD, numbered, packed, stored, uniform, unpacked

#: Random offsets drawn for each source.
OFFSETS = 16


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes. No target is over ``most`` times its source's size;
    the excess goes to the others by weight. Filling the sources from the one
    that reaches its cap first gives all targets in one pass over this small table.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(everything) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filling = Window.orderBy("cap", "source")
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, size: str | None = None, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` with ``size`` (its words), its source's ``source_size`` and ``target``, and ``copies``.

    ``docs`` needs ``doc_id`` and ``source``, and ``text`` or a column named by ``size``.
    ``copies`` runs from 0 to ``most``. A null text has size 0. Null sources
    form one source. Repeated rows and null ids count as rows of their own. The
    same rows and seed give the same copies. No rows in, no rows out.
    """
    words = F.col("row")[size] if size else F.regexp_count(F.col("row.text"), F.lit(WORD))
    sized = packed(docs).select(
        "row",
        F.monotonically_increasing_id().alias("key"),
        F.col("row.source").alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("row.doc_id")).alias("turn"),
    )
    # Copies are worked out without the texts, which are shuffled once, to meet them.
    sized = stored(sized, "mix-rows")
    placed = numbered(sized.select("key", "source", "size", "turn"), "source", ["size", "turn"], "mix")
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias("of_source"), "source_size", "target", rate.alias("rate"))
    from_source = F.col("source").eqNullSafe(F.col("of_source"))

    def copies(offset: Column) -> Column:
        crossed = F.floor(offset + F.col("rate") * (F.col("place") + 1)) - F.floor(offset + F.col("rate") * F.col("place"))
        return F.least(crossed, F.lit(most)).cast("int")

    def offset(draw: int) -> Column:
        return F.floor(uniform(F.lit(seed), F.lit(draw), F.col("of_source")) * 65536) / 65536

    taken = [F.sum(copies(offset(i)) * F.col("size")).alias(f"taken{i}") for i in range(OFFSETS)]
    tries = placed.join(targets, from_source).groupBy("of_source", "source_size", "target", "rate").agg(*taken)
    misses = F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), offset(i).alias("offset")) for i in range(OFFSETS)])
    chosen = tries.select("of_source", "source_size", "target", "rate", F.array_min(misses)["offset"].alias("offset"))
    found = placed.join(chosen, from_source).select("key", "source_size", "target", copies(F.col("offset")).alias("copies"))
    return unpacked(sized.select("key", "row", "size").join(found, "key"), "size", "source_size", "target", "copies")


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says."""
    return mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
