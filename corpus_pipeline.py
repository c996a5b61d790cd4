"""From raw documents to shuffled shards of training text.

Five stages, each on what the one before kept: texts in no known language go,
one text of each group of near duplicates stays, texts that hold benchmark
items go, the sources are mixed to their weights, and the mix is shuffled into
shards. Each stage is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, language, mixing, near_duplicates, sharding
from shoplake.llm.common import packed, stored

#: Share of its letters that a text must have in one language.
LANGUAGE_SHARE = 0.4
SHARDS = 8


#: Columns that the stages read; any others are only carried along.
_READ = ("doc_id", "text", "lang", "source")


def _set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with other names for the columns no stage reads, and the way back to ``docs``' own columns.

    A stage can then add columns of any name without replacing one of the input.
    """
    names = {c: c if c in _READ else f"_carried_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(new) for c, new in names.items()])
    return renamed, lambda found: found.select(*[F.col(new).alias(c) for c, new in names.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with most of their letters in one of the languages that ``lang`` names."""
    docs, restored = _set_aside(docs)
    found = language.with_language(docs, language.train_on(docs))
    return restored(found.filter((F.col("lang_pred") != "und") & (F.col("score") >= LANGUAGE_SHARE)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id.

    Rows are told apart by a key of their own, since ids can be null or repeated.
    """
    rows = stored(packed(docs).withColumn("key", F.monotonically_increasing_id()), "near-duplicate-rows")
    found = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    members = found.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", F.col("row.doc_id").alias("doc_id")), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs, restored = _set_aside(docs)
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return restored(found.filter(F.size("leaks") == 0))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as their source's weight asks for."""
    docs, restored = _set_aside(docs)
    return restored(mixing.take_copies(mixing.mix_sources(docs)))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and slot."""
    return sharding.shard_rows(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
