"""The set-based drop replay against a drop-by-drop loop written in plain Python."""

import contextlib
import datetime as dt
import io
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shoplake.operators import upsert
from shoplake.plans.loading import feed_records, load_entity, middle_drop
from shoplake.plans.store import TableStore
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir

D = dt.date


def brute_force(records, changed_only=False):
    """Apply drops one at a time: the rules stated plainly."""
    base, nulls, stamp = {}, [], {}
    for drop in sorted({r[0] for r in records}):
        rows = {r[1:] for r in records if r[0] == drop}
        by_key = {}
        for row in rows:
            if row[0] is None:
                nulls.append(row + (drop.isoformat(),))
            else:
                by_key.setdefault(row[0], []).append(row)
        for key, variants in by_key.items():
            if len(variants) > 1:
                continue
            if key not in base or base[key] != variants[0]:
                stamp[key] = drop.isoformat()
            elif not changed_only:
                stamp[key] = drop.isoformat()
            base[key] = variants[0]
    return Counter([row + (stamp[k],) for k, row in base.items()] + nulls)


def random_records(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        drop = D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(12))
        key = rnd.choice([None] + list(range(1, 40)))
        status = rnd.choice(["completed", "returned", None])
        amount = rnd.choice([Decimal("1.00"), Decimal("2.50"), None])
        out.append((drop, key, 7, D(2024, 1, 1), "addr", status, "paypal", amount))
    return out


def to_df(spark, records):
    schema = StructType([StructField("drop_date", DateType()), *ORDERS.fields])
    return spark.createDataFrame(records, schema)


def collect(df):
    return Counter(tuple(r) for r in df.select(*ORDERS.columns, "batch_id").collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_drop_by_drop_loop(spark, seed):
    records = random_records(seed)
    assert collect(upsert.replay(to_df(spark, records), ORDERS)) == brute_force(records)


@pytest.mark.parametrize("seed", [4, 5])
def test_changed_only_keeps_earlier_batch_of_unchanged_rows(spark, seed):
    records = random_records(seed)
    got = collect(upsert.replay_changed_only(to_df(spark, records), ORDERS))
    assert got == brute_force(records, changed_only=True)


def test_conflicting_records_in_one_drop_change_nothing(spark):
    # made-up drops: key 1 is inserted, then gets two differing records in one drop
    a = (D(2024, 1, 1), 1, 7, D(2024, 1, 1), "a", "completed", "paypal", Decimal("5.00"))
    b = (D(2024, 1, 2), 1, 7, D(2024, 1, 1), "a", "returned", "paypal", Decimal("5.00"))
    c = (D(2024, 1, 2), 1, 7, D(2024, 1, 1), "a", "cancelled", "paypal", Decimal("5.00"))
    rows = upsert.replay(to_df(spark, [a, b, c, a]), ORDERS).collect()
    assert len(rows) == 1 and rows[0].order_status == "completed" and rows[0].batch_id == "2024-01-01"
    held = upsert.quarantined(upsert.drop_outcomes(to_df(spark, [a, b, c]), ORDERS), ORDERS).collect()
    assert [(r.drop_date, r.order_id) for r in held] == [(D(2024, 1, 2), 1)]


def test_null_keys_are_inserted_once_per_drop(spark):
    r1 = (D(2024, 1, 1), None, 7, None, "x", None, None, None)
    r2 = (D(2024, 1, 2), None, 7, None, "x", None, None, None)
    rows = upsert.replay(to_df(spark, [r1, r1, r2]), ORDERS).collect()
    assert sorted(r.batch_id for r in rows) == ["2024-01-01", "2024-01-02"]


def test_incremental_loads_and_an_unfinished_write_give_the_full_result(spark):
    records = random_records(9)
    df = to_df(spark, records)
    store = TableStore(spark, new_run_dir(spark, "test-incremental"))
    load_entity(store, df, ORDERS, through=D(2024, 1, 4))
    load_entity(store, df, ORDERS, through=D(2024, 1, 8), commit=False)  # stopped before its commit
    load_entity(store, df, ORDERS, through=D(2024, 1, 8))
    final = load_entity(store, df, ORDERS)
    assert collect(final) == brute_force(records)
    assert collect(load_entity(store, df, ORDERS)) == brute_force(records)  # nothing new: unchanged
    assert store.last_commit(ORDERS.name).seq == 3


def test_files_that_land_late_for_a_committed_drop_are_loaded(spark):
    records = random_records(4)
    late = [r for i, r in enumerate(records) if r[0] in (D(2024, 1, 3), D(2024, 1, 6)) and i % 2]
    early = to_df(spark, [r for r in records if r not in late])
    store = TableStore(spark, new_run_dir(spark, "test-late"))
    load_entity(store, early, ORDERS, through=D(2024, 1, 2))
    load_entity(store, early, ORDERS, through=D(2024, 1, 4))
    load_entity(store, early, ORDERS)
    whole = to_df(spark, records)
    assert collect(load_entity(store, whole, ORDERS)) == brute_force(records)
    seq = store.last_commit(ORDERS.name).seq
    assert collect(load_entity(store, whole, ORDERS)) == brute_force(records)
    assert store.last_commit(ORDERS.name).seq == seq


def test_incremental_changed_only_matches_the_loop(spark):
    records = random_records(11)
    df = to_df(spark, records)
    store = TableStore(spark, new_run_dir(spark, "test-incremental-changed"))
    for stop in (D(2024, 1, 3), D(2024, 1, 7), None):
        final = load_entity(store, df, ORDERS, through=stop, changed_only=True)
    assert collect(final) == brute_force(records, changed_only=True)


def test_change_counts_per_drop(spark):
    records = random_records(13)
    got = {r.drop_date: r for r in upsert.change_counts(to_df(spark, records), ORDERS).collect()}
    base = {}
    for drop in sorted({r[0] for r in records}):
        rows = {r[1:] for r in records if r[0] == drop}
        keyed = {}
        for row in rows:
            if row[0] is not None:
                keyed.setdefault(row[0], []).append(row)
        new = mod = same = 0
        for k, v in keyed.items():
            if len(v) > 1:
                continue
            if k not in base:
                new += 1
            elif base[k] == v[0]:
                same += 1
            else:
                mod += 1
            base[k] = v[0]
        g = got[drop]
        assert (g.new_keys, g.modified_keys, g.unchanged_keys) == (new, mod, same)
        assert g.quarantined_keys == sum(1 for v in keyed.values() if len(v) > 1)
        assert g.rows_received == sum(1 for r in records if r[0] == drop)


def test_loads_on_the_odd_tables_match_the_loop(spark, data_root):
    df = feed_records(spark, f"{data_root}/odd", ORDERS)
    records = [tuple(r) for r in df.select("drop_date", *ORDERS.columns).collect()]
    assert collect(upsert.replay(df, ORDERS)) == brute_force(records)
    stop = middle_drop(df)
    assert D(2023, 1, 1) < stop < D(2025, 8, 2)
    early = df.filter(F.col("drop_date") <= F.lit(stop))
    assert collect(upsert.replay(early, ORDERS)) == brute_force([r for r in records if r[0] <= stop])


def test_records_with_a_key_are_shuffled_once(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        upsert.replay(to_df(spark, random_records(1)), ORDERS).explain()
    # One exchange for records with a key, and one that drops copies of those without.
    assert out.getvalue().count("Exchange hashpartitioning") == 2
