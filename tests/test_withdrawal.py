"""Taking back drops, and delivering changes once, against tables loaded without them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import upsert
from shoplake.plans import withdrawal
from shoplake.plans.loading import load_entity
from shoplake.plans.restatements import deliver_summary_changes, summary_changes
from shoplake.plans.store import TableStore
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir
from tests.test_upsert import brute_force, collect, random_records, to_df

FIRST, LAST = dt.date(2024, 1, 5), dt.date(2024, 1, 8)


@pytest.fixture(scope="module")
def records():
    return random_records(21)


def without(records):
    return [r for r in records if not FIRST <= r[0] <= LAST]


def test_table_equals_a_load_without_the_drops_also_after_later_loads(spark, records):
    store = TableStore(spark, new_run_dir(spark, "test-withdraw"))
    early = dt.date(2024, 1, 10)
    load_entity(store, to_df(spark, records), ORDERS, through=early)
    before = store.read(ORDERS.name).filter(F.col("batch_id").between(FIRST.isoformat(), LAST.isoformat())).count()
    report = withdrawal.withdraw(store, to_df(spark, records), ORDERS, FIRST, LAST)
    assert report.count() == before
    assert collect(store.read(ORDERS.name)) == brute_force([r for r in without(records) if r[0] <= early])
    load_entity(store, to_df(spark, records), ORDERS)
    assert collect(store.read(ORDERS.name)) == brute_force(without(records))


def test_failed_withdrawal_leaves_the_table_unchanged(spark, records, monkeypatch):
    store = TableStore(spark, new_run_dir(spark, "test-withdraw"))
    load_entity(store, to_df(spark, records), ORDERS)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(store, "commit", stopped)
        with pytest.raises(RuntimeError, match="stopped before"):
            withdrawal.withdraw(store, to_df(spark, records), ORDERS, FIRST, LAST)
    load_entity(store, to_df(spark, records), ORDERS)
    assert collect(store.read(ORDERS.name)) == brute_force(records)


def test_table_must_have_been_loaded(spark, records):
    store = TableStore(spark, new_run_dir(spark, "test-withdraw"))
    with pytest.raises(ValueError, match="never been loaded"):
        withdrawal.withdraw(store, to_df(spark, records), ORDERS, FIRST, LAST)


def test_summary_changes_are_delivered_once(spark, records):
    store = TableStore(spark, new_run_dir(spark, "test-feed"))
    rows = to_df(spark, records)
    deliver_summary_changes(store, rows.filter(F.col(upsert.DROP) <= F.lit(FIRST)))
    # A delivery that stops before its commit leaves a version that nobody reads.
    store.stage("customer_summary_changes", {"data": summary_changes(rows)})
    deliver_summary_changes(store, rows)
    delivered = deliver_summary_changes(store, rows)
    assert sorted(delivered.collect(), key=str) == sorted(summary_changes(rows).collect(), key=str)
