"""Jobs over the raw landing CSV files: parse, reject and load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.upsert import DROP
from shoplake.plans.daily import ENTITIES, run_records, step_counts
from shoplake.plans.loading import load_entity
from shoplake.plans.store import TableStore, write_counted
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir
from shoplake.sources import landing_csv as csv
from shoplake.sources.tables import read_csv_lines


def read_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records of the raw order CSV files, typed with the fixed order schema."""
    parsed = csv.parse_files(read_csv_lines(spark, tables_dir), csv.ORDER_FILES, csv.ORDER_SCHEMA)
    return csv.kept(parsed, csv.ORDER_SCHEMA)


def read_customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records of the raw customer CSV files, typed with the fixed customer schema."""
    parsed = csv.parse_files(read_csv_lines(spark, tables_dir), csv.CUSTOMER_FILES, csv.CUSTOMER_SCHEMA)
    return csv.kept(parsed, csv.CUSTOMER_SCHEMA)


def all_rejects(lines: DataFrame) -> DataFrame:
    """Malformed records of both order and customer files, with the reason.

    Records are rebuilt from the lines once for all files; only the field
    conversion depends on the kind of file.
    """
    recs = csv.records(lines).filter(~F.col("is_header"))
    parts = []
    for prefix, schema in ((csv.ORDER_FILES, csv.ORDER_SCHEMA), (csv.CUSTOMER_FILES, csv.CUSTOMER_SCHEMA)):
        parts.append(csv.rejected(csv.parse(recs.filter(F.col("file_name").startswith(prefix)), schema)))
    return parts[0].unionByName(parts[1])


def landing_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every malformed landing record, with its reason, to a quarantine table."""
    path = f"{new_run_dir(spark, 'csv-rejects')}/rejects"
    all_rejects(read_csv_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def load_orders_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily file job: parse each day's order files, set rejects aside, upsert the rest.

    A file's drop is the date in its path; all files of one date form one drop.
    """
    root = new_run_dir(spark, "csv-orders")
    lines = read_csv_lines(spark, tables_dir)
    # Parse once: every record with its reject reason (NULL when kept) lands in
    # one table, and both the quarantine and the load read from it.
    csv.parse_files(lines, csv.ORDER_FILES, csv.ORDER_SCHEMA).write.parquet(f"{root}/parsed")
    parsed = spark.read.parquet(f"{root}/parsed")
    csv.rejected(parsed).write.parquet(f"{root}/rejects")
    good = csv.kept(parsed, csv.ORDER_SCHEMA).withColumn(DROP, csv.drop_date_from_path(F.col("file_name")))
    records = good.select(DROP, *ORDERS.columns)
    return load_entity(TableStore(spark, f"{root}/base"), records, ORDERS)


#: The name under which reports show each entity's files.
FILES = {"orders": "orders", "order_items": "order_items", "customers": "customer", "products": "products"}


def run_from_files(spark: SparkSession, lines: DataFrame, root: str, as_of: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The whole daily run from the CSV landing files of all four entities: (phase, step, row_count).

    ``lines`` has the files' physical lines, in folders landing/<entity>/<date>/.
    Records are parsed once with the entity's fixed schema. Malformed ones go to
    the table ``root``/rejects/<entity>, with their reason; the others of one date
    form one drop, which is loaded as if it came from the feeds. The result has
    the rejected records of each entity and the rows of every base table and model.
    """
    records, rejects = {}, []
    for entity in ENTITIES:
        parsed_path = f"{root}/parsed/{entity.name}"
        parsed = csv.parse_files(lines, f"landing/{entity.name}/", entity.record_schema)
        # Only rejects are told with their raw text; the others have their values.
        parsed.withColumn("raw_record", F.when(F.col("reason").isNotNull(), F.col("raw_record"))).write.parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        rejects.append(("reject", FILES[entity.name], write_counted(csv.rejected(parsed), f"{root}/rejects/{entity.name}")))
        good = csv.kept(parsed, entity.record_schema).withColumn(DROP, csv.drop_date_from_path(F.col("file_name")))
        records[entity.name] = good.select(DROP, *entity.columns)
    run_records(spark, records, root, as_of, now)
    counts = step_counts(spark, root, ("load", "model")).select("phase", "step", "row_count")
    return spark.createDataFrame(rejects, "phase string, step string, row_count long").unionByName(counts)
