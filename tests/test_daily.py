"""The daily run end to end, and resuming the incremental mart."""

import pytest
from pyspark.sql import functions as F

from shoplake.plans import daily
from shoplake.plans.daily import MART_LEVELS, run_daily
from shoplake.plans.models import DEFAULT_AS_OF, DEFAULT_NOW, Models
from shoplake.plans.quality_suite import base_tables, default_rules, reference_rules, relationship_violations
from shoplake.plans.runlog import flatten_run_results
from shoplake.plans.store import TableStore
from shoplake.operators.upsert import replay, with_drop_date
from shoplake.schemas import ORDERS
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_feed, read_run_results
from tests.sql_compare import same_frames


def test_daily_run_builds_every_mart_and_resumes(spark, small):
    root = new_run_dir(spark, "test-daily")
    log = run_daily(spark, small, root, DEFAULT_AS_OF, DEFAULT_NOW, batch_id="run-1")
    assert log.filter(F.col("status") != "success").count() == 0
    assert {r.model_name for r in log.collect()} >= set(sum(MART_LEVELS, []))
    expected = Models.from_feeds(spark, small)
    for name in sum(MART_LEVELS, []):
        ok, why = same_frames(TableStore(spark, f"{root}/marts").read(name), getattr(expected, name))
        assert ok, f"{name}: {why}"
    stored = Models.from_store(spark, root)
    ok, why = same_frames(stored.customer_metrics, expected.customer_metrics)
    assert ok, why
    quality = spark.read.parquet(f"{root}/quality_results")
    rules = len(default_rules()) + len(reference_rules())
    assert quality.count() == rules
    store = TableStore(spark, f"{root}/base")
    seq = store.last_commit("orders").seq
    run_daily(spark, small, root, DEFAULT_AS_OF, DEFAULT_NOW, batch_id="run-2")
    whole = spark.read.parquet(f"{root}/run_log")
    tool = whole.filter("run_id is not null")
    assert tool.count() == tool.select("run_id", "entry_no").distinct().count()  # each run of the tool is logged once
    assert store.last_commit("orders").seq == seq  # no new drops: nothing committed
    assert spark.read.parquet(f"{root}/quality_results").count() == 2 * rules


def test_a_failed_run_is_logged(spark, small, monkeypatch):
    root = new_run_dir(spark, "test-failed")

    def fail(*args, **options):
        raise RuntimeError("no disk")

    monkeypatch.setattr(daily, "load_entity", fail)
    with pytest.raises(RuntimeError, match="no disk"):
        run_daily(spark, small, root, batch_id="run-1")
    own = spark.read.parquet(f"{root}/run_log").filter("batch_id = 'run-1'").collect()
    status = {r.unique_id: r.status for r in own}
    assert {u for u, s in status.items() if s == "error"} == {f"load.shoplake.{n}" for n in ("orders", "order_items", "customers", "products")}
    assert all(s == "skipped" for u, s in status.items() if not u.startswith("load."))


def test_summary_counts_every_table_and_rule(spark, small):
    got = {(r.phase, r.step): r.row_count for r in daily.daily_run_summary(spark, small).collect()}
    models = Models.from_feeds(spark, small)
    for name in (*Models.STAGING, *Models.MARTS):
        assert got["model", name] == getattr(models, name).count(), name
    for name, df in base_tables(models).items():
        assert got["load", name] == df.count(), name
    for r in relationship_violations(spark, small).collect():
        assert got["relationship", f"{r.child}.{r.column_name}"] == r.violations
    assert got["log", "run_results"] == flatten_run_results(read_run_results(spark, small)).count()
    assert len(got) == 4 + 14 + 1 + len(default_rules()) + len(reference_rules())
    assert spark.table("default.monthly_sales_summary").count() == got["model", "monthly_sales_summary"]


def test_second_run_repairs_a_failed_one(spark, small):
    """The last drop is still landing in the first run, whose product load fails."""
    runs = {(r.run_no, r.step): (r.status, r.row_count) for r in daily.daily_run_recovery(spark, small).collect()}
    assert runs[1, "products"] == ("error", 0)
    assert {runs[1, n] for n in (*Models.STAGING, *Models.MARTS)} == {("skipped", None)}
    early = read_feed(spark, small, ORDERS).filter("loaded_at < timestamp '2025-08-01 23:00:00+00:00'")
    assert runs[1, "orders"] == ("success", replay(with_drop_date(early), ORDERS).count())
    models = Models.from_feeds(spark, small)
    for name in (*Models.STAGING, *Models.MARTS):
        assert runs[2, name] == ("success", getattr(models, name).count()), name
    assert runs[2, "products"] == ("success", models.base["products"].count())


def test_incremental_mart_resumes_after_a_stop(spark, small):
    from shoplake.plans.incremental import drop_steps, incremental_monthly_sales, refresh_mart
    from shoplake.plans.loading import feed_records, load_entity
    from shoplake.schemas import ORDERS

    root = f"{new_run_dir(spark, 'test-incremental')}/store"
    store = TableStore(spark, root)
    records = feed_records(spark, small, ORDERS)
    steps = drop_steps(records, 6)
    load_entity(store, records, ORDERS, through=steps[0])
    refresh_mart(store)
    load_entity(store, records, ORDERS, through=steps[1])  # stopped before the mart caught up
    resumed = incremental_monthly_sales(spark, small, root=root)
    ok, why = same_frames(resumed, Models.from_feeds(spark, small).monthly_sales_summary)
    assert ok, why


def test_incremental_mart_follows_late_files(spark):
    """Made-up orders: one lands late for the last drop, one changes month, and one loses its only month."""
    import datetime as dt

    from shoplake.plans.incremental import MART, refresh_mart
    from shoplake.plans.loading import load_entity
    from shoplake.plans.models import monthly_sales_summary, stg_orders
    from shoplake.schemas import ORDERS

    def row(drop, key, month, amount=5, status="completed"):
        return (dt.date(2024, 6, drop), key, 1, dt.date(2024, month, 3), "a", status, "paypal", amount)

    days = [[row(1, 1, 1), row(1, 2, 2), row(1, None, 2)], [row(2, 3, 3)], [row(2, 4, 5)], [row(3, 1, 4), row(3, 2, 2, status="returned")], [row(4, 3, 3)]]
    store, landed = TableStore(spark, f"{new_run_dir(spark, 'test-late')}/store"), []
    for new in days:
        landed += new
        records = spark.createDataFrame(landed, "drop_date date, order_id long, customer_id long, order_date date, shipping_address string, order_status string, payment_method string, total_amount int")
        records = records.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
        load_entity(store, records, ORDERS)
        refresh_mart(store)
        ok, why = same_frames(store.read(MART), monthly_sales_summary(stg_orders(replay(records, ORDERS))))
        assert ok, why
