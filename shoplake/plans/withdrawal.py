"""Take back faulty deliveries from the base tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import upsert
from shoplake.plans.daily import ENTITIES, MART_LEVELS
from shoplake.plans.loading import drops_between, feed_records, load_entity, without_drops
from shoplake.plans.models import Models
from shoplake.plans.store import TableStore
from shoplake.schemas import CUSTOMERS, Entity
from shoplake.session import new_run_dir


def withdraw(store: TableStore, records: DataFrame, entity: Entity, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Return a base table to what its load gives without the drops of ``first_day`` to ``last_day``.

    Only rows that such a drop wrote last can differ. Their keys are replayed from
    the other drops; all other rows are copied. The new version and the withdrawn
    span are committed in one step: a failure before it leaves the table as it
    was, and no later load brings these drops back. This holds for tables whose
    loads stamp every row they receive, not for those that write changes only.

    Returns one row per row that a withdrawn drop had written last: ``entity``,
    ``record_id``, ``old_batch_id``, ``change`` ('restored' or 'removed'),
    ``new_batch_id`` and ``values_changed``. Rows without key are always removed.
    """
    table, key = entity.name, entity.key
    last = store.last_commit(table)
    if last is None:
        raise ValueError(f"{table} has never been loaded")
    # Drops that have grown since their load are loaded anew first, so that the count below is what the table holds.
    base = load_entity(store, records, entity, through=last.last_drop)
    first_drop, last_drop = store.history(table)[0].first_drop, store.last_commit(table).last_drop
    others = without_drops(drops_between(records, through=last_drop), [*store.withdrawn(table), (first_day, last_day)])

    faulty = F.col("batch_id").between(first_day.isoformat(), last_day.isoformat())
    taken = base.filter(faulty).persist(StorageLevel.MEMORY_AND_DISK)
    taken.count()  # once their size is known, few keys go to the other drops' records, which then needn't be shuffled
    keys = taken.filter(F.col(key).isNotNull()).select(key)
    restored = upsert.replay(others.join(keys, key, "left_semi"), entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = F.struct(*entity.columns)
        old = taken.select(F.col(key).alias("record_id"), F.col("batch_id").alias("old_batch_id"), values.alias("old"))
        new = restored.select(F.col(key).alias("record_id"), F.col("batch_id").alias("new_batch_id"), values.alias("new"))
        back = F.col("new_batch_id").isNotNull()
        report = old.join(new, "record_id", "left").select(
            F.lit("customer" if entity is CUSTOMERS else table).alias("entity"),
            "record_id",
            "old_batch_id",
            F.when(back, "restored").otherwise("removed").alias("change"),
            "new_batch_id",
            F.when(back, ~F.col("old").eqNullSafe(F.col("new"))).alias("values_changed"),
        )
        version = store.stage(table, {"data": base.filter(~faulty).unionByName(restored), "withdrawn": report})
    finally:
        restored.unpersist()
        taken.unpersist()
    store.commit(table, version, first_drop, last_drop, others.count(), withdrawn=(first_day, last_day))
    return store.spark.read.parquet(f"{version}/withdrawn")


def rebuild_marts(models: Models, marts: TableStore, parallelism: int = 4) -> None:
    """Write every mart anew from the models' base tables, those of one level side by side."""

    def build(name: str) -> None:
        version = marts.stage(name, {"data": getattr(models, name)})
        marts.commit(name, version, None, None, 0)
        setattr(models, name, marts.spark.read.parquet(f"{version}/data"))

    for level in MART_LEVELS:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(build, level))


def withdraw_drops(
    spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 3, 10), last_day: dt.date = dt.date(2025, 3, 16), root: str | None = None
) -> DataFrame:
    """Take back a week of faulty deliveries from all four base tables, rebuild the marts, and list every row this changes.

    Pass the ``root`` of a daily run to repair its tables; without one, they are loaded first.
    """
    root = root or new_run_dir(spark, "withdraw")
    store = TableStore(spark, f"{root}/base")
    reports = []
    for entity in ENTITIES:
        records = feed_records(spark, tables_dir, entity)
        if store.last_commit(entity.name) is None:
            load_entity(store, records, entity)
        reports.append(withdraw(store, records, entity, first_day, last_day))
    rebuild_marts(Models.from_store(spark, root), TableStore(spark, f"{root}/marts"))
    return reduce(DataFrame.unionByName, reports)
