"""Read run-result documents written by the transformation tool.

Each file is one JSON document with ``metadata.generated_at`` and a
``results`` array of entries with ``unique_id``, ``status`` and
``execution_time``. Any number of files is read in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from shoplake import schemas

DOCUMENT = StructType(
    [
        StructField("metadata", StructType([StructField("generated_at", TimestampType())])),
        StructField("results", ArrayType(schemas.RUN_RESULT_ENTRY)),
    ]
)


def read_run_results_json(spark: SparkSession, paths) -> DataFrame:
    """Run results in the run_results table shape; run_id is derived from the file path."""
    docs = spark.read.schema(DOCUMENT).option("multiLine", "true").json(paths)
    return docs.select(
        F.xxhash64(F.input_file_name()).alias("run_id"),
        F.col("metadata.generated_at").alias("generated_at"),
        "results",
    )
