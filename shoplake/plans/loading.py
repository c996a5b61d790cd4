"""Load jobs: upsert daily feed drops into the base tables with batch lineage.

``load_entity`` is the job a scheduler runs every day. It applies every drop
after the last complete one (one drop in steady state, all of them in a
backfill) as one set-based Spark job. A drop whose files were still landing
when it was committed is applied again, from the version before it. Then it
writes the changed rows and the quarantine of conflicting keys as a new version
and commits it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import upsert
from shoplake.operators.upsert import DROP
from shoplake.plans.store import MOST_CHANGES, Commit, TableStore, merged
from shoplake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_feed


def feed_records(spark: SparkSession, tables_dir: str, entity: Entity) -> DataFrame:
    """An entity's feed records tagged with their drop date (landing time kept for pruning)."""
    return upsert.with_drop_date(read_feed(spark, tables_dir, entity)).select(DROP, *entity.columns, "loaded_at")


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def drops_between(records: DataFrame, after: dt.date | None = None, through: dt.date | None = None) -> DataFrame:
    """Records of the drops after ``after`` and up to ``through`` (both optional).

    When the records still carry their landing time, the same bounds are also
    put on it: a plain comparison on a stored column reaches the Parquet scan
    and skips row groups (or partitions) of older drops, so a daily load does
    not read the whole feed history.
    """
    out = records
    if after is not None:
        out = out.filter(F.col(DROP) > F.lit(after))
        if "loaded_at" in records.columns:
            out = out.filter(F.col("loaded_at") >= F.lit(_utc_midnight(after + dt.timedelta(days=1))))
    if through is not None:
        out = out.filter(F.col(DROP) <= F.lit(through))
        if "loaded_at" in records.columns:
            out = out.filter(F.col("loaded_at") < F.lit(_utc_midnight(through + dt.timedelta(days=1))))
    return out


def base_table(spark: SparkSession, tables_dir: str, entity: Entity, through: str | None = None) -> DataFrame:
    """The base table after every drop (or every drop up to ``through``), as a lazy plan."""
    records = feed_records(spark, tables_dir, entity)
    if through is not None:
        records = drops_between(records, through=dt.date.fromisoformat(str(through)))
    return upsert.replay(records, entity)


def without_drops(records: DataFrame, spans: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Records of the drops outside all ``spans`` of days (first and last included)."""
    for first, last in spans:
        records = records.filter(~F.col(DROP).between(F.lit(first), F.lit(last)))
    return records


def last_complete(store: TableStore, table: str, records: DataFrame) -> Commit | None:
    """The last commit before any drop that has grown since it was loaded."""
    history = store.history(table)
    if not history:
        return None
    landed = {r[DROP]: r["count"] for r in drops_between(records, through=history[-1].last_drop).groupBy(DROP).count().collect()}
    good = None
    for commit in history:
        rows = sum(n for day, n in landed.items() if (good is None or day > good.last_drop) and day <= commit.last_drop)
        if rows > commit.pending_rows:
            break
        good = commit
    return good


def load_entity(
    store: TableStore,
    records: DataFrame,
    entity: Entity,
    through: str | dt.date | None = None,
    changed_only: bool = False,
    commit: bool = True,
    before_commit: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply the drops after the last complete one and commit the result.

    ``records`` holds the entity columns and ``drop_date``. ``through`` stops
    at a drop date (inclusive). ``changed_only`` keeps the batch id of rows
    re-sent unchanged, writes no row for these, and stores how many keys each drop
    added, changed or left as they were (part ``counts``). With ``commit=False`` the version is written but not
    committed, which is what a job stopped before its commit leaves behind.
    ``before_commit`` is called between the two; an error there leaves the table
    as it was. Drops that were withdrawn from the table are never loaded again.
    Returns the base table as it stands after the call.
    """
    table = entity.name
    records = without_drops(records, store.withdrawn(table))
    last = last_complete(store, table, records)
    after = last.last_drop if last is not None else None
    until = dt.date.fromisoformat(str(through)) if through is not None else None
    pending = drops_between(records, after, until)
    stats = pending.agg(F.min(DROP).alias("lo"), F.max(DROP).alias("hi"), F.count(F.lit(1)).alias("n")).collect()[0]
    base = store.open(table, last.version) if last is not None else None
    if stats["n"] == 0:
        return base if base is not None else records.sparkSession.createDataFrame([], entity.base_schema)
    whole = last is None or len(store.lineage(table, last.version)) > MOST_CHANGES
    # The per-(drop, key) outcomes feed both the new rows and the quarantine;
    # keep them (spilling to disk if needed) for the two writes.
    outcomes = upsert.drop_outcomes(pending, entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = upsert.changed_rows(pending, entity, base, outcomes) if changed_only else upsert.replay(pending, entity, outcomes)
        parts = {"quarantine": upsert.quarantined(outcomes, entity)}
        if changed_only:
            parts["counts"] = upsert.change_counts(pending, entity, base)
        if whole:
            parts["data"] = changes if base is None else merged(base, changes, entity.key)
        else:
            parts["changes"] = changes
        version = store.stage(table, parts)
    finally:
        outcomes.unpersist()
    if before_commit is not None:
        before_commit()
    if commit:
        store.commit(table, version, stats["lo"], stats["hi"], stats["n"], None if whole else last.version, None if whole else entity.key)
    written = records.sparkSession.read.parquet(f"{version}/{'data' if whole else 'changes'}")
    return written if whole else merged(base, written, entity.key)


def _load_job(spark: SparkSession, tables_dir: str, entity: Entity, changed_only: bool = False) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, f"load-{entity.name}"))
    return load_entity(store, feed_records(spark, tables_dir, entity), entity, changed_only=changed_only)


def load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every order drop into the base orders table by order_id."""
    return _load_job(spark, tables_dir, ORDERS)


def load_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every order-line drop into the base order items table by order_item_id."""
    return _load_job(spark, tables_dir, ORDER_ITEMS)


def load_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every customer drop into the base customer table by customer_id."""
    return _load_job(spark, tables_dir, CUSTOMERS)


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every product drop into the base product table by product_id."""
    return _load_job(spark, tables_dir, PRODUCTS)


def upsert_changed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order load that rewrites only new or modified rows.

    A re-sent order equal to the base row keeps its earlier batch id.
    """
    return _load_job(spark, tables_dir, ORDERS, changed_only=True)


def middle_drop(records: DataFrame) -> dt.date:
    """The median drop date of a feed: a stop point inside the load."""
    days = F.datediff(F.col(DROP), F.lit("1970-01-01").cast("date"))
    mid = records.agg(F.percentile_approx(days, 0.5).alias("d")).collect()[0]["d"]
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(mid))


def resume_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the order load part way and restart it; the result equals an uninterrupted load.

    The run commits the drops up to the median drop, then writes the next
    version without committing it, as a job stopped during its write does.
    The restart ignores that version, skips the committed drops and applies
    the rest once.
    """
    store = TableStore(spark, new_run_dir(spark, "resume-orders"))
    records = feed_records(spark, tables_dir, ORDERS)
    stop = middle_drop(records)
    load_entity(store, records, ORDERS, through=stop)
    load_entity(store, records, ORDERS, commit=False)
    return load_entity(store, records, ORDERS)


def orders_as_of_drop(spark: SparkSession, tables_dir: str, as_of_drop: str = "2024-12-31") -> DataFrame:
    """The base orders table as it stood right after the drop of ``as_of_drop``."""
    return base_table(spark, tables_dir, ORDERS, through=as_of_drop)
