"""Streaming jobs over a landing folder that receives files in several waves (made-up rows)."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from shoplake.schemas import ORDER_ITEMS, ORDERS
from shoplake.session import checkpoint_root
from shoplake.streaming import jobs

UTC = dt.timezone.utc


def ts(day, hour=22):
    return dt.datetime(2024, 1, day, hour, 0, tzinfo=UTC)


def order(oid, day, status="completed", amount="10.00", landed=None, hour=22):
    landed = landed or ts(day, hour)
    return (oid, 1, dt.date(2024, 1, day), "a", status, "paypal", None if amount is None else Decimal(amount), landed)


ROWS = [
    order(1, 1),
    order(2, 1, amount="5.00"),
    order(1, 2, status="returned", landed=ts(3)),  # correction of order 1
    order(3, 3, hour=21),
    order(3, 3, status="cancelled", hour=21),  # tie at the greatest landing time
    order(None, 3, amount=None),
    order(None, 3, amount=None),
    order(6, 15, status="pending"),  # a drop on the 15th
    order(4, 1, landed=ts(20)),  # 14 days older than the previous drop (the 15th): late
    order(5, 20, landed=ts(21), amount="7.00"),
    order(5, 20, landed=ts(21), amount="3.00"),
]


def folder(spark, label):
    return f"{checkpoint_root(spark)}/tests/{label}-{uuid.uuid4().hex[:8]}"


def stream_in_waves(spark, rows, schema, run, waves=3, ts_col="loaded_at"):
    """Land the rows in landing-time order, a few files per wave, and run the job after each wave."""
    root = folder(spark, "stream")
    landing, sink = f"{root}/landing", f"{root}/sink"
    df = spark.createDataFrame(rows, schema)
    at = schema.fieldNames().index(ts_col)
    stamps = sorted({r[at] for r in rows})
    size = max(1, len(stamps) // waves)
    groups = [stamps[i : i + size] for i in range(0, len(stamps), size)]
    for g in groups:
        lo, hi = g[0], g[-1]
        part = df.filter((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) <= F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)
        run(landing, sink)
    return sink


def test_latest_order_per_key_with_ties_reported(spark):
    sink = stream_in_waves(spark, ROWS, ORDERS.feed_schema, lambda s, o: jobs.upsert_latest(spark, s, o, files_per_trigger=1))
    current, ties = jobs.latest_orders(spark, sink)
    got = {(r.order_id, r.order_status, r.total_amount) for r in current.collect()}
    assert (1, "returned", Decimal("10.00")) in got and (2, "completed", Decimal("5.00")) in got
    assert all(r[0] != 3 and r[0] != 5 for r in got)
    assert sum(1 for r in got if r[0] is None) == 1
    assert {r.order_id for r in ties.collect()} == {3, 5}


def test_hourly_volume_matches_a_batch_count(spark):
    items = [
        (i, 1, 1, q, None if p is None else Decimal(p), Decimal("0"), ts(1 + i % 3, 20 + i % 4))
        for i, (q, p) in enumerate([(1, "2.00"), (2, None), (None, "1.00"), (3, "1.50"), (1, "1.00"), (2, "2.00")])
    ]
    sink = stream_in_waves(spark, items, ORDER_ITEMS.feed_schema, lambda s, o: jobs.hourly_volume_stream(spark, s, o, files_per_trigger=1))
    got = {r.window_start: (r.rows, r.units, r.gross_value) for r in jobs.hourly_volume(spark, sink).collect()}
    expected = {}
    for _, _, _, q, p, _, t in items:
        rows, units, gross = expected.get(t, (0, None, None))
        units = units if q is None else (units or 0) + q
        gross = gross if (q is None or p is None) else (gross or Decimal("0")) + q * p
        expected[t] = (rows + 1, units, gross)
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == {k.replace(tzinfo=None): v for k, v in expected.items()}
