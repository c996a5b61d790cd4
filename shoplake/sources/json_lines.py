"""Read order records delivered as JSON lines with the fixed order schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.schemas import ORDERS

CORRUPT = "_corrupt_record"


def parse_json_lines(lines: DataFrame, schema: StructType, line_col: str = "value") -> DataFrame:
    """Parse each line into ``schema``; adds ``rejected`` for lines that do not convert.

    Parsing runs on whole text lines with ``from_json``, so which lines are
    rejected does not depend on the columns a later query selects. A line is
    rejected when it is not a JSON object or a value does not convert.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    parsed = F.from_json(
        F.col(line_col),
        with_corrupt,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "dateFormat": "yyyy-MM-dd"},
    )
    out = lines.select(F.col(line_col).alias("line"), parsed.alias("r"))
    bad = F.col("r").isNull() | F.col(f"r.{CORRUPT}").isNotNull() | ~F.trim(F.col("line")).startswith("{")
    return out.select("line", *[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], bad.alias("rejected"))


def read_json_orders(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(loaded orders, rejected lines) from JSON-lines files at ``path`` (one folder or several)."""
    paths = [path] if isinstance(path, str) else list(path)
    parsed = parse_json_lines(spark.read.text(paths), ORDERS.record_schema)
    good = parsed.filter(~F.col("rejected")).select(*ORDERS.columns)
    bad = parsed.filter(F.col("rejected")).select("line")
    return good, bad
