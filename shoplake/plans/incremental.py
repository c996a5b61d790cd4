"""Keep the monthly sales mart current by recomputing only the months a load touched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import month_start
from shoplake.operators.upsert import DROP
from shoplake.plans.loading import feed_records, load_entity
from shoplake.plans.models import monthly_sales_summary, stg_orders
from shoplake.plans.store import TableStore
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir


def touched_months(store: TableStore, old_version: str | None, new_version: str) -> DataFrame:
    """Months (NULL included) whose orders may differ between two versions of the base orders.

    If the new version builds on the old one, these are the months of the rows
    written since, and of the rows they replaced. After a drop was loaded anew,
    the versions are compared as a whole.
    """
    month = month_start("order_date").alias("month")
    if old_version is None:
        return store.open(ORDERS.name, new_version).select(month).distinct()
    old = store.open(ORDERS.name, old_version)
    written = store.changes_since(ORDERS.name, old_version, new_version)
    if written is not None:
        replaced = old.join(written.select("order_id").filter("order_id is not null"), "order_id", "left_semi")
    else:
        new = store.open(ORDERS.name, new_version).select(ORDERS.columns)
        old = old.select(ORDERS.columns)
        written, replaced = new.exceptAll(old), old.exceptAll(new)
    return written.select(month).unionByName(replaced.select(month)).distinct()


def refresh_monthly_sales(mart: DataFrame | None, new_base: DataFrame, months: DataFrame) -> DataFrame:
    """The mart with the given months recomputed from the new base and the others kept."""
    staged = stg_orders(new_base)
    fresh = monthly_sales_summary(
        staged.join(months, month_start(staged["order_date"]).eqNullSafe(months["month"]), "left_semi")
    )
    if mart is None:
        return fresh
    kept = mart.join(months, mart["month"].eqNullSafe(months["month"]), "left_anti")
    return kept.unionByName(fresh).orderBy(F.asc_nulls_last("month"))


def drop_steps(records: DataFrame, single: int) -> list[dt.date]:
    """Where to stop a replay: once before the last ``single`` drops, then after each of them."""
    last = [r[DROP] for r in records.select(DROP).distinct().orderBy(F.desc(DROP)).limit(single + 1).collect()]
    return last[::-1]


MART = "monthly_sales_summary"


def refresh_mart(store: TableStore) -> None:
    """Bring the monthly mart up to the committed orders, recomputing only touched months.

    The mart's commit names the very version of the orders it was made from, which
    gives the "before" side, also when a drop has been loaded anew since.
    """
    base, mart = store.last_commit(ORDERS.name), store.last_commit(MART)
    if base is None or (mart is not None and mart.source == base.version):
        return
    months = touched_months(store, mart.source if mart else None, base.version)
    fresh = refresh_monthly_sales(store.read(MART), store.open(ORDERS.name, base.version), months)
    version = store.stage(MART, {"data": fresh})
    store.commit(MART, version, base.first_drop, base.last_drop, 0, source=base.version)


def incremental_monthly_sales(spark: SparkSession, tables_dir: str, single_drops: int = 5, root: str | None = None) -> DataFrame:
    """Load order drops one by one, refreshing only the touched months of the mart after each.

    The history before the last ``single_drops`` drops is loaded as one backfill.
    Pass the ``root`` of an earlier run to resume it: committed drops are skipped,
    drops that have grown since are loaded anew, and a mart left behind by a stop
    is caught up first. The result equals the mart rebuilt in full.
    """
    store = TableStore(spark, root or f"{new_run_dir(spark, 'incremental-sales')}/store")
    records = feed_records(spark, tables_dir, ORDERS)
    refresh_mart(store)
    steps = drop_steps(records, single_drops)
    for last in steps:
        done = store.last_commit(ORDERS.name)
        if last != steps[-1] and done is not None and done.last_drop is not None and done.last_drop >= last:
            continue
        load_entity(store, records, ORDERS, through=last)
        refresh_mart(store)
    return store.read(MART).orderBy(F.asc_nulls_last("month"))
