"""The run log: flatten the transformation tool's run results and report on them.

Each run result holds an array with one entry per model or test executed. The
log has one row per entry. Reports read the log, so they grow with it and
never with the number of runs held on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions.columns import drop_date_of
from shoplake.operators import series
from shoplake.plans.store import is_missing
from shoplake.session import new_run_dir
from shoplake.sources.tables import read_run_results

# Time the freshness report measures from.
DEFAULT_FRESHNESS_NOW = dt.datetime(2025, 8, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def model_name_of(unique_id) -> F.Column:
    """Third dot-separated part of a unique id, or 'unknown' when there is none."""
    parts = F.split(unique_id, r"\.", -1)
    missing = unique_id.isNull() | (unique_id == "") | (F.size(parts) < 3)
    return F.when(missing, F.lit("unknown")).otherwise(F.get(parts, 2))


def flatten_run_results(runs: DataFrame) -> DataFrame:
    """One log row per results entry, in the run-log schema."""
    entries = runs.select("run_id", "generated_at", F.posexplode("results").alias("pos", "e"))
    return entries.select(
        F.col("run_id").cast("long"),
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        F.col("e.unique_id").alias("unique_id"),
        model_name_of(F.col("e.unique_id")).alias("model_name"),
        F.col("e.status").alias("status"),
        F.col("e.execution_time").cast("double").alias("execution_time"),
        F.col("generated_at").alias("execution_date"),
        F.col("run_id").cast("string").alias("batch_id"),
    )


def runs_without_results(runs: DataFrame) -> DataFrame:
    """Runs whose results are NULL or empty: they add no log row and are errors."""
    return runs.filter(F.col("results").isNull() | (F.size("results") == 0)).select(
        "run_id", "generated_at", F.lit("no_results").alias("error")
    )


def append_run_log(log_rows: DataFrame, path: str) -> int:
    """Append log rows to the run log, partitioned by the UTC month of the run; returns how many.

    Month partitions let reports prune by date while a backfill of years of
    runs still writes one file per month, not one per day and task.
    """
    month = F.date_format(F.trunc(drop_date_of("execution_date"), "month"), "yyyy-MM")
    appended = log_rows.count()
    log_rows.withColumn("run_month", month).hint("rebalance", "run_month").write.mode("append").partitionBy("run_month").parquet(path)
    return appended


def not_logged(log_rows: DataFrame, path: str) -> DataFrame:
    """Those of ``log_rows`` whose run isn't in the log at ``path`` yet."""
    try:
        logged = log_rows.sparkSession.read.parquet(path).select("run_id").distinct()
    except AnalysisException as e:
        if is_missing(e):
            return log_rows
        raise
    return log_rows.join(logged, "run_id", "left_anti").select(log_rows.columns)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log's rows in the run-log schema."""
    return spark.read.parquet(path).select(*[f.name for f in schemas.RUN_LOG.fields])


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log of every run in a data folder (a lazy plan, nothing written)."""
    return flatten_run_results(read_run_results(spark, tables_dir))


def log_run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every run into run-log rows and append them to the log.

    Runs with missing or empty results are written to a separate error table
    next to the log.
    """
    runs = read_run_results(spark, tables_dir)
    root = new_run_dir(spark, "run-log")
    runs_without_results(runs).write.mode("append").parquet(f"{root}/run_errors")
    append_run_log(flatten_run_results(runs), f"{root}/run_log")
    return read_run_log(spark, f"{root}/run_log")


def _models_only(log: DataFrame) -> DataFrame:
    return log.filter(F.col("unique_id").startswith("model."))


def run_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and UTC day: runs, errors, skipped, mean and max execution time."""
    log = _models_only(run_log(spark, tables_dir))
    return log.groupBy("model_name", drop_date_of("execution_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.avg("execution_time").alias("avg_execution_time"),
        F.max("execution_time").alias("max_execution_time"),
    )


def run_log_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Model runs slower than the model's mean plus ``k`` sample standard deviations.

    Per-model statistics come from one aggregate and are joined back, so no
    model's runs are ever gathered into one window partition.
    """
    log = _models_only(run_log(spark, tables_dir)).filter(F.col("execution_time").isNotNull())
    stats = log.groupBy("model_name").agg(
        F.avg("execution_time").alias("model_mean"),
        F.stddev_samp("execution_time").alias("model_stddev"),
        F.count(F.lit(1)).alias("n"),
    )
    joined = log.join(stats.filter(F.col("n") >= 2), "model_name")
    slow = F.col("execution_time") > F.col("model_mean") + F.lit(k) * F.col("model_stddev")
    return joined.filter(slow).select("run_id", "entry_no", "model_name", "execution_time", "model_mean", "model_stddev")


def _latest(*extra):
    """Struct ordering rows latest first by execution_date, run_id, entry_no."""
    return F.struct(F.col("execution_date"), F.col("run_id"), F.col("entry_no"), *extra)


def data_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_FRESHNESS_NOW) -> DataFrame:
    """Per model: last run and its status, last success and hours since it."""
    log = _models_only(run_log(spark, tables_dir))
    per_model = log.groupBy("model_name").agg(
        F.max(_latest(F.col("status"))).alias("last"),
        F.max(F.when(F.col("status") == "success", F.col("execution_date"))).alias("last_success_at"),
    )
    now_micros = F.unix_micros(F.lit(now).cast("timestamp"))
    return per_model.select(
        "model_name",
        F.col("last.execution_date").alias("last_run_at"),
        F.col("last.status").alias("last_status"),
        "last_success_at",
        ((now_micros - F.unix_micros("last_success_at")) / F.lit(3_600_000_000)).cast("double").alias(
            "hours_since_success"
        ),
    )


def model_duration_trend(spark: SparkSession, tables_dir: str, window: int = 7) -> DataFrame:
    """Each timed model run with the mean over that model's last ``window`` timed runs.

    A model's runs spread over several tasks, however many it has.
    """
    log = _models_only(run_log(spark, tables_dir)).filter(F.col("execution_time").isNotNull())
    rows = series.numbered(log, "model_name", drop_date_of("execution_date"), ["execution_date", "run_id", "entry_no"])
    last = Window.partitionBy("model_name", "group").orderBy("number").rowsBetween(-(window - 1), 0)
    rows = series.grouped(rows, look_back=window - 1).withColumn("rolling_avg_7", F.avg("execution_time").over(last)).filter("own")
    return rows.select("run_id", "entry_no", "model_name", "execution_date", "execution_time", "rolling_avg_7")


def quality_results_history(spark: SparkSession, tables_dir: str, group_rows: int = series.GROUP_ROWS) -> DataFrame:
    """Pass or fail of each quality rule in every run, with regressions and since when the rule has been failing.

    A rule fails in a run if any of its entries failed or ended in an error, and
    passes if any passed or warned; a run in which it was only skipped has no
    row. ``failing_since`` is the first run of the unbroken series of failures.
    """
    log = run_log(spark, tables_dir).filter(F.col("unique_id").startswith("test.") & (F.size(F.split("unique_id", r"\.", -1)) >= 3))
    failed, passed = F.bool_or(F.col("status").isin("fail", "error")), F.bool_or(F.col("status").isin("pass", "warn"))
    results = log.groupBy(F.col("model_name").alias("rule"), "run_id", F.col("execution_date").alias("run_at")).agg(
        F.when(failed, F.lit("fail")).when(passed, F.lit("pass")).alias("result")
    )
    rows = series.numbered(results.filter("result is not null"), "rule", drop_date_of("run_at"), ["run_at", "run_id"])
    before = F.lag("result").over(Window.partitionBy("rule", "group").orderBy("number"))
    rows = series.grouped(rows, look_back=1, size=group_rows).withColumn("previous_result", before).filter("own")
    began = F.when((F.col("result") == "fail") & ~F.col("previous_result").eqNullSafe("fail"), F.col("run_at"))
    rows = series.last_so_far(rows, "rule", began, "began")
    return rows.select(
        "rule",
        "run_id",
        "run_at",
        "result",
        "previous_result",
        ((F.col("result") == "fail") & F.col("previous_result").eqNullSafe("pass")).alias("is_regression"),
        F.when(F.col("result") == "fail", F.col("began")).alias("failing_since"),
    )


def test_result_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data test: runs, failures, warnings and the latest status."""
    log = run_log(spark, tables_dir).filter(F.col("unique_id").startswith("test."))
    per_test = log.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status").isin("fail", "error")).alias("failures"),
        F.count_if(F.col("status") == "warn").alias("warnings"),
        F.max(_latest(F.col("status"))).alias("last"),
    )
    return per_test.select(
        "unique_id",
        "runs",
        "failures",
        "warnings",
        F.col("last.status").alias("last_status"),
        F.col("last.execution_date").alias("last_run_at"),
    )


def run_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with failed entries ('failures') or without any results ('no_results')."""
    runs = read_run_results(spark, tables_dir)
    failed = F.filter(F.col("results"), lambda e: e["status"].isin("error", "fail"))
    empty = F.col("results").isNull() | (F.size("results") == 0)
    flagged = runs.select("run_id", "generated_at", empty.alias("empty"), failed.alias("failed"))
    return flagged.filter(F.col("empty") | (F.size("failed") > 0)).select(
        "run_id",
        "generated_at",
        F.when(F.col("empty"), F.lit("no_results")).otherwise(F.lit("failures")).alias("reason"),
        F.when(F.col("empty"), F.lit(0)).otherwise(F.size("failed")).cast("long").alias("failed_entries"),
        F.when(F.col("empty"), F.lit(None).cast("string"))
        .otherwise(F.get(F.col("failed"), 0)["unique_id"])
        .alias("first_failed_unique_id"),
    )
