"""Mixing against a plain loop, shards against their exact sizes, and the draw against its distribution."""

import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.common import uniform
from shoplake.llm.mixing import mix_sources, source_targets, take_copies
from shoplake.llm.sharding import communication_matrix, hypergeometric, shard_rows


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


def test_targets_share_the_excess_until_none_is_above(spark):
    sizes = {"a": 1000, "b": 10, "c": 5, "d": 700, "e": 0, None: 40, "B": 300}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (1, 2, 3), 3).collect()}
    assert {s: round(t, 6) for s, t in got.items()} == {s: round(t, 6) for s, t in plain_targets(sizes).items()}


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7)).alias("source"), (F.col("id") * 7919 % 500).alias("words"))
    mixed = mix_sources(docs, size="words")
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    for r in mixed.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r.taken - r.target) < 0.01 * r.target
    again = mix_sources(docs.repartition(5), size="words")
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(again.select("doc_id", "copies").collect())
    assert take_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_mix_shuffles_texts_once(spark, capsys):
    """Whole rows only move to meet their number of copies, also where no table is small enough to send to all tasks."""
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    own = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mix_sources(docs).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\brow#", capsys.readouterr().out)) == 1


def test_odd_and_missing_rows(odd_docs, no_docs):
    assert mix_sources(odd_docs).count() == odd_docs.count() == shard_rows(odd_docs, 4).count()
    assert shard_rows(odd_docs).filter("row = 'r'").count() == odd_docs.filter("row = 'r'").count()
    assert mix_sources(no_docs).count() == shard_rows(no_docs).count() == 0


def test_shards_are_exact_and_without_gaps(spark):
    rows = shard_rows(spark.range(1003).withColumnRenamed("id", "doc_id"), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1003))
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes.values()) == [125] * 5 + [126] * 3
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_matrix_has_exact_sums(spark):
    sizes = spark.range(600).select(F.col("id").cast("int").alias("part"), (F.col("id") % 50).alias("n"))
    lines = {r.part: r.counts for r in communication_matrix(sizes, 7, 3).collect()}
    assert all(sum(lines[i]) == i % 50 and min(lines[i]) >= 0 for i in range(600))
    columns = [sum(c) for c in zip(*lines.values(), strict=True)]
    assert max(columns) - min(columns) <= 1 and sum(columns) == 12 * sum(range(50))


def test_draw_follows_the_hypergeometric_distribution(spark):
    drawn = spark.range(20_000).select(hypergeometric(F.lit(100), F.lit(30), F.lit(10), uniform(F.lit(1), "id")).alias("k"))
    mean, variance = drawn.agg(F.avg("k"), F.variance("k")).first()
    assert abs(mean - 3) < 0.05 and abs(variance - 10 * 0.3 * 0.7 * 90 / 99) < 0.08
    ends = spark.range(1).select(*[hypergeometric(*map(F.lit, x), F.lit(0.7)) for x in ((5, 5, 3), (5, 0, 3), (0, 0, 0), (9, 4, 9))]).first()
    assert list(ends) == [3, 0, 0, 4]
