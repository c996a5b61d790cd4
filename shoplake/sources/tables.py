"""Read the landing tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplake import schemas
from shoplake.schemas import Entity


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Scan one Parquet table with an explicit schema (never inferred)."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """All records of an entity's landing feed, one row per record per file."""
    return read_table(spark, tables_dir, entity.feed, entity.feed_schema)


def read_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the transformation tool, one row per run."""
    return read_table(spark, tables_dir, "run_results", schemas.RUN_RESULTS)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the raw landing CSV files."""
    return read_table(spark, tables_dir, "csv_lines", schemas.CSV_LINES)
