"""Shuffle rows uniformly into shards of exact sizes.

A uniform shuffle sends a hypergeometric number of each partition's rows to
each shard. These counts are drawn first, as one small matrix whose sums are
exactly the partition and shard sizes. Each partition then permutes its rows
and deals them out by its line of the matrix, and each shard permutes what it
gets. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.common import numbered, packed, stored, uniform, unpacked

#: Partitions per line of the first draw; each line then draws for its own partitions.
BRANCH = 256


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def hypergeometric(total: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows, out of ``total``, are among the ``good`` ones; ``chance`` in [0, 1) picks the quantile.

    Outcomes are weighed relative to the likeliest, first upwards and then
    downwards, as far as a weight can matter to a double.
    """

    def scan(v: Column, up: bool, until: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            k = v["mode"] + i if up else v["mode"] - i - 1
            good_, drawn_, rest = v["good"], v["drawn"], v["rest"]
            to_next = (good_ - k) * (drawn_ - k) / ((k + 1) * (rest + k + 1)) if up else k * (rest + k) / ((good_ - k + 1) * (drawn_ - k + 1))
            sum_ = acc["sum"] + acc["weight"]
            return F.struct(
                (acc["weight"] * to_next).alias("weight"),
                sum_.alias("sum"),
                F.when(acc["pick"].isNull() & (sum_ > until), k).otherwise(acc["pick"]).alias("pick"),
            )

        first = F.lit(1.0) if up else v["mode"] * (v["rest"] + v["mode"]) / ((v["good"] - v["mode"] + 1) * (v["drawn"] - v["mode"] + 1))
        start = F.struct(first.alias("weight"), F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("pick"))
        return F.aggregate(F.sequence(F.lit(0), v["reach"]), start, step)

    def pick(v: Column, above: Column, below: Column) -> Column:
        aim = chance * (above + below)
        return F.coalesce(F.when(aim < above, scan(v, True, aim)["pick"]).otherwise(scan(v, False, aim - above)["pick"]), v["mode"]).cast("long")

    share = F.when(total > 0, good / total).otherwise(0.0)
    given = F.struct(
        F.floor((drawn + 1) * ((good + 1) / (total + 2))).cast("double").alias("mode"),
        good.cast("double").alias("good"),
        drawn.cast("double").alias("drawn"),
        (total - good - drawn).cast("double").alias("rest"),
        (F.ceil(10 * F.sqrt(drawn * share * (1 - share))) + 30).cast("int").alias("reach"),
    )
    never = F.lit(float("inf"))
    return _let(given, lambda v: _let(F.struct(scan(v, True, never)["sum"].alias("above"), scan(v, False, never)["sum"].alias("below")), lambda s: pick(v, s["above"], s["below"])))


def _deal(size: Column, room: Column, chance: Callable[[Column], Column]) -> Column:
    """How many of ``size`` rows go to each shard, given the ``room`` left in each."""

    def step(acc: Column, i: Column) -> Column:
        here = F.element_at(room, i + 1)
        return _let(
            hypergeometric(acc["total"], here, acc["left"], chance(i)),
            lambda n: F.struct((acc["left"] - n).alias("left"), (acc["total"] - here).alias("total"), F.concat(acc["got"], F.array(n)).alias("got")),
        )

    total = F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x)
    start = F.struct(size.alias("left"), total.alias("total"), F.array().cast("array<long>").alias("got"))
    return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, step)["got"]


def _deal_all(blocks: Column, room: Column, seed: int) -> Column:
    """For each (id, n) of ``blocks`` in turn, its counts per shard; together they fill ``room``."""

    def step(acc: Column, block: Column) -> Column:
        return _let(
            _deal(block["n"], acc["room"], lambda i: uniform(F.lit(seed), block["id"], i)),
            lambda got: F.struct(
                F.zip_with(acc["room"], got, lambda a, b: a - b).alias("room"),
                F.concat(acc["lines"], F.array(F.struct(block["id"].alias("id"), got.alias("counts")))).alias("lines"),
            ),
        )

    start = F.struct(room.alias("room"), F.array().cast("array<struct<id:int,counts:array<long>>>").alias("lines"))
    return F.aggregate(blocks, start, step)["lines"]


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """(part, counts): rows that each partition of ``sizes`` (part, n) sends to each shard.

    Shard sizes are at most one apart. Partitions are drawn for in groups of
    ``BRANCH``: first each group's counts, then those of its partitions.
    """
    line = F.struct(F.col("part").alias("id"), "n")
    groups = sizes.groupBy(F.floor(F.col("part") / BRANCH).cast("int").alias("id")).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(line)).alias("parts"))
    top = groups.agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("groups"), F.sum("n").alias("rows")).filter("rows > 0")
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("rows") / shards).cast("long") + F.when(s < F.col("rows") % shards, 1).otherwise(0))
    lines = top.select(F.explode(_deal_all(F.col("groups"), room, seed)).alias("line")).select("line.*")
    return groups.join(lines, "id").select(F.explode(_deal_all(F.col("parts"), F.col("counts"), seed + 1)).alias("line")).select(F.col("line.id").alias("part"), "line.counts")


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 11) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and its ``slot`` there, from 0 without gaps.

    Shard sizes differ by one row at most. ``docs`` needs ``doc_id``, which with
    the seed fixes the permutations; rows of equal or null id are dealt out as
    separate rows. No rows in, no rows out.
    """
    rows = packed(docs).select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("key"))
    rows = stored(rows, "shard-rows")
    # Each partition's rows are put in order without their texts.
    turn = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.col("doc_id")))
    mixed = rows.select("part", "key", F.col("row.doc_id").alias("doc_id")).withColumn("at", F.row_number().over(turn).cast("long") - 1)
    matrix = communication_matrix(rows.groupBy("part").agg(F.count("*").alias("n")), shards, seed)
    ends = F.transform(F.sequence(F.lit(1), F.size("counts")), lambda i: F.aggregate(F.slice("counts", F.lit(1), i), F.lit(0).cast("long"), lambda a, x: a + x))
    matrix = matrix.select("part", ends.alias("ends"))
    sent = mixed.join(matrix, "part").select(
        "key", "part", "at", F.size(F.filter("ends", lambda end: end <= F.col("at"))).alias("shard"), F.xxhash64(F.lit(seed + 2), "doc_id", "at").alias("turn")
    )
    slots = numbered(stored(sent, "shard-sent"), "shard", ["turn", "part", "at"], "shard-slots").withColumnRenamed("place", "slot")
    return unpacked(rows.select("row", "key").join(slots.select("key", "shard", "slot"), "key"), "shard", "slot")
