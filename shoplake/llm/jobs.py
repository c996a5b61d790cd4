"""The corpus operators applied to whole tables.

Every job takes ``(spark, tables_dir)`` and returns one row per document, page
or result, with ids and figures rather than texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    decontamination,
    extraction,
    filter_audit,
    language,
    lexical_search,
    licenses,
    minhash_dedup,
    mixing,
    near_duplicates,
    personal_data,
    sharding,
    toxicity,
    vector_search,
)

SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, so that the sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", F.regexp_count("text", F.lit(mixing.WORD)).alias("words")), size="words")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of them, ``held_out``, is never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_on(docs.filter(_fold(3) != 1))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "lang_spans")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds: (doc_id, item_id) with its scores."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of each document."""
    found = licenses.with_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector, by integer inner product."""
    vectors = vector_search.integer_vectors(_table(spark, tables_dir, "embeddings"))
    return vector_search.top_k(vectors, "vec_id % 100 = 0", k=10)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them, ``held_out``, is never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter("toxic is not null").select("doc_id", "toxic").filter(_fold(5) != 0)
    model = toxicity.train_on(docs, labels)
    found = toxicity.with_toxicity(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extraction.with_main_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.with_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = sharding.shard_rows(docs, SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    return lexical_search.top_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes from every source, for all orders of the five filters."""
    failures = filter_audit.text_failures(_table(spark, tables_dir, "documents"))
    marks = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return filter_audit.audit_filters(failures.join(marks, "doc_id", "left"), filter_audit.TEXT_FILTERS, ["good", "toxic"])


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of near copies found by MinHash, and whether it is the one to keep."""
    return minhash_dedup.near_copies(_table(spark, tables_dir, "documents"))
