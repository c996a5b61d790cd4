"""The daily run: load the four feeds, rebuild models and marts, check them, log the run."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.plans.loading import feed_records, load_entity
from shoplake.plans.models import DEFAULT_AS_OF, DEFAULT_NOW, Models
from shoplake.plans.quality_suite import base_tables, default_rules, reference_rules, run_rules
from shoplake.plans.runlog import append_run_log, flatten_run_results, not_logged, read_run_log
from shoplake.plans.store import TableStore, register_table
from shoplake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_run_results

PROJECT = "shoplake"
ENTITIES = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)

# Marts in dependency order; the marts of one level are independent of each other.
MART_LEVELS = [
    [
        "int_customer_order_summary",
        "customers_summary",
        "customer_order_summary",
        "monthly_sales_summary",
        "order_items_summary",
        "payment_method_analysis",
        "products_performance",
        "geographical_performance",
        "customer_retention_churn",
    ],
    ["customer_metrics"],
]

STEP_SCHEMA = "batch_id string, phase string, step string, status string, row_count long"


@dataclass
class Step:
    """One step of a run: what it does, and how it went. ``run`` returns the step's row count."""

    phase: str
    name: str
    run: Callable[[], int | None]
    status: str = "skipped"
    seconds: float = 0.0
    rows: int | None = None
    error: Exception | None = None

    def __call__(self) -> None:
        started = time.monotonic()
        try:
            self.rows, self.status = self.run(), "success"
        except Exception as e:
            self.rows, self.status, self.error = 0, "error", e
        self.seconds = time.monotonic() - started


def run_steps(levels: list[list[Step]], parallelism: int) -> None:
    """Run level after level, the steps of one level side by side; after a level with an error, the rest is skipped."""
    for level in levels:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda step: step(), level))
        if any(step.error for step in level):
            return


def run_daily(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    as_of: dt.date | None = None,
    now: dt.datetime | None = None,
    landed_before: dt.datetime | None = None,
    **options,
) -> DataFrame:
    """One run over the feeds of a data folder; see :func:`run_records`.

    With ``landed_before``, the run sees only files that had landed by then.
    """
    records = {e.name: feed_records(spark, tables_dir, e) for e in ENTITIES}
    if landed_before is not None:
        records = {name: r.filter(F.col("loaded_at") < F.lit(landed_before)) for name, r in records.items()}
    return run_records(spark, records, root, as_of, now, tool_runs=read_run_results(spark, tables_dir), **options)


def run_records(
    spark: SparkSession,
    records: dict[str, DataFrame],
    root: str,
    as_of: dt.date | None = None,
    now: dt.datetime | None = None,
    batch_id: str | None = None,
    parallelism: int = 4,
    tool_runs: DataFrame | None = None,
    namespaces: dict[str, str] | None = None,
    before_commit: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run every step under ``root`` and return this run's log rows.

    ``records`` has the landed records of each entity with their ``drop_date``.
    Loads resume after their last committed drop, so re-running the job on the
    same ``root`` only applies new drops. Staging models become temporary views;
    marts are rebuilt in full as new versions (read the current one with
    ``TableStore(spark, root + "/marts").read(name)``) and are the catalog tables
    of the namespace that ``namespaces`` gives for them, ``default`` without one.
    Every quality rule's result is stored with the run.

    Without ``as_of`` and ``now``, the run reports on today. After a step with an
    error the levels that follow are skipped. What was committed stays, the run
    is logged all the same, each run of the transformation tool once, and then
    the error is raised. Row counts are taken from the written tables; those of
    all steps are in ``root``/run_steps. ``before_commit`` is called with the
    entity's name before a load commits, and can stop it.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    as_of = as_of or now.date()
    batch_id = batch_id or uuid.uuid4().hex
    store, marts = TableStore(spark, f"{root}/base"), TableStore(spark, f"{root}/marts")
    base: dict[str, DataFrame] = {}

    @cache
    def models() -> Models:
        made = Models(spark, base, as_of=as_of, now=now)
        made.publish_views()
        return made

    def load(entity) -> int:
        check = None if before_commit is None else lambda: before_commit(entity.name)
        base[entity.name] = load_entity(store, records[entity.name], entity, before_commit=check)
        last = store.last_commit(entity.name)
        return last.rows if last is not None and last.rows is not None else base[entity.name].count()

    def build(name: str) -> int:
        version = marts.stage(name, {"data": getattr(models(), name)})
        rows = marts.commit(name, version, None, None, 0).rows
        register_table(spark, name, f"{version}/data", (namespaces or {}).get(name), f"{root}/marts")
        # Downstream marts and the checks read the written table instead of recomputing it.
        setattr(models(), name, spark.read.parquet(f"{version}/data"))
        return rows

    def check() -> int:
        rules = default_rules(as_of) + reference_rules()
        checked = {n: getattr(models(), n) for n in (*Models.STAGING, *Models.MARTS)} | base_tables(models())
        results = run_rules(checked, rules).withColumn("batch_id", F.lit(batch_id))
        results.write.mode("append").parquet(f"{root}/quality_results")
        return len(rules)

    levels = [[Step("load", e.name, lambda e=e: load(e)) for e in ENTITIES]]
    levels.append([Step("model", n, lambda n=n: getattr(models(), n).count()) for n in Models.STAGING])
    levels += [[Step("model", n, lambda n=n: build(n)) for n in level] for level in MART_LEVELS]
    levels.append([Step("test", "quality_suite", check)])
    steps = [step for level in levels for step in level]
    try:
        run_steps(levels, parallelism)
    finally:
        rows = [(0, i, f"{s.phase}.{PROJECT}.{s.name}", s.name, s.status, s.seconds, now, batch_id) for i, s in enumerate(steps, 1)]
        log = spark.createDataFrame(rows, schemas.RUN_LOG).withColumn("run_id", F.lit(None).cast("long"))
        if tool_runs is not None:
            log = log.unionByName(not_logged(flatten_run_results(tool_runs), f"{root}/run_log"))
        logged = append_run_log(log, f"{root}/run_log") - len(rows)
        told = [(batch_id, s.phase, s.name, s.status, s.rows) for s in steps] + [(batch_id, "log", "run_results", "success", logged)]
        spark.createDataFrame(told, STEP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/run_steps")
    for step in steps:
        if step.error is not None:
            raise step.error
    return read_run_log(spark, f"{root}/run_log").filter(F.col("batch_id") == batch_id)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run into a fresh folder; returns the run's own log rows."""
    return run_daily(spark, tables_dir, new_run_dir(spark, "daily"), DEFAULT_AS_OF, DEFAULT_NOW)


def step_counts(spark: SparkSession, root: str, phases: tuple[str, ...]) -> DataFrame:
    """(batch_id, phase, step, status, row_count) of the steps that runs under ``root`` took."""
    steps = spark.read.schema(STEP_SCHEMA).parquet(f"{root}/run_steps").filter(F.col("phase").isin(*phases))
    # Reports call the base table of customers by its feed's name.
    named = F.when((F.col("phase") == "load") & (F.col("step") == CUSTOMERS.name), "customer").otherwise(F.col("step"))
    return steps.withColumn("step", named)


def daily_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every step of one whole daily run: loads, models, broken quality rules and run log."""
    root = new_run_dir(spark, "daily-summary")
    run_daily(spark, tables_dir, root, DEFAULT_AS_OF, DEFAULT_NOW)
    broken = spark.read.parquet(f"{root}/quality_results").select(
        F.when(F.col("rule") == "regex", "email_format").otherwise(F.col("rule")).alias("phase"),
        F.concat_ws(".", "model", "column_name").alias("step"),
        F.col("violations").alias("row_count"),
    )
    return step_counts(spark, root, ("load", "model", "log")).select("phase", "step", "row_count").unionByName(broken)


class RehearsedFault(RuntimeError):
    """The fault that a recovery rehearsal puts into its first run."""


def daily_run_recovery(spark: SparkSession, tables_dir: str, first_run: dt.datetime = dt.datetime(2025, 8, 1, 23, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Rehearse a bad night: a run that meets a half-landed drop and fails midway, and the run that repairs it.

    The first run sees what had landed by ``first_run``, and its product load
    fails before it commits. The second starts a day later and has no fault; the
    drop that was still landing is loaded anew as a whole. One row per run and
    step: its status, and the rows of its table afterwards.
    """
    root = new_run_dir(spark, "daily-recovery")

    def fault(entity: str) -> None:
        if entity == PRODUCTS.name:
            raise RehearsedFault(f"the load of {entity} is stopped before its commit")

    try:
        run_daily(spark, tables_dir, root, DEFAULT_AS_OF, first_run, first_run, batch_id="1", before_commit=fault)
    except RehearsedFault:
        pass  # logged by the run; what the other loads committed stays
    later = first_run + dt.timedelta(days=1)
    run_daily(spark, tables_dir, root, DEFAULT_AS_OF, later, later, batch_id="2")
    return step_counts(spark, root, ("load", "model")).select(F.col("batch_id").cast("int").alias("run_no"), "step", "status", "row_count")
