"""Properties that must hold whatever the data."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shoplake.operators import upsert
from shoplake.plans.loading import load_entity
from shoplake.plans.models import Models
from shoplake.plans.store import TableStore
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir

D = dt.date


def test_sales_marts_agree_on_orders_and_revenue(spark, data_root):
    m = Models.from_feeds(spark, f"{data_root}/sf0.01")
    totals = []
    for df, orders, revenue in (
        (m.customer_order_summary, "total_orders", "total_spent"),
        (m.monthly_sales_summary, "total_orders", "total_spent"),
        (m.payment_method_analysis, "total_orders", "total_revenue"),
    ):
        totals.append(tuple(df.agg(F.sum(orders), F.sum(revenue)).first()))
    assert totals[0] == totals[1] == totals[2]
    assert totals[0][0] == m.stg_orders.count()


record = st.tuples(
    st.integers(0, 5),  # drop day
    st.one_of(st.none(), st.integers(1, 6)),  # key
    st.sampled_from(["completed", "returned", None]),
    st.sampled_from([Decimal("1.00"), Decimal("2.00"), None]),
)


def frame(spark, rows):
    schema = StructType([StructField("drop_date", DateType()), *ORDERS.fields])
    data = [(D(2024, 1, 1) + dt.timedelta(days=d), k, 1, D(2024, 1, 1), "a", s, "paypal", a) for d, k, s, a in rows]
    return spark.createDataFrame(data, schema)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25), st.integers(0, 5))
def test_committing_in_two_steps_equals_one(spark, rows, split):
    df = frame(spark, rows)
    one = TableStore(spark, new_run_dir(spark, "prop-one"))
    two = TableStore(spark, new_run_dir(spark, "prop-two"))
    whole = load_entity(one, df, ORDERS)
    load_entity(two, df, ORDERS, through=D(2024, 1, 1) + dt.timedelta(days=split))
    stepped = load_entity(two, df, ORDERS)
    assert rows_of(whole) == rows_of(stepped)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25))
def test_resending_a_drop_changes_only_batch_ids(spark, rows):
    df = frame(spark, rows)
    last = df.agg(F.max("drop_date")).first()[0]
    again = df.filter(F.col("drop_date") == F.lit(last)).withColumn("drop_date", F.date_add(F.col("drop_date"), 1))
    before = upsert.replay(df, ORDERS).filter(F.col("order_id").isNotNull())
    after = upsert.replay(df.unionByName(again), ORDERS).filter(F.col("order_id").isNotNull())
    assert rows_of(before.drop("batch_id")) == rows_of(after.drop("batch_id"))
    # With changed-only writes an identical re-send changes nothing at all, batch ids included.
    kept = upsert.replay_changed_only(df.unionByName(again), ORDERS).filter(F.col("order_id").isNotNull())
    first = upsert.replay_changed_only(df, ORDERS).filter(F.col("order_id").isNotNull())
    assert rows_of(kept) == rows_of(first)
