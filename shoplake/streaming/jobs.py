"""Streaming jobs: order upserts, daily revenue, hourly landing volume, run log."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from shoplake import schemas
from shoplake.functions.columns import drop_date_of
from shoplake.plans.runlog import flatten_run_results, runs_without_results
from shoplake.schemas import ORDER_ITEMS, ORDERS, Entity
from shoplake.streaming.sinks import read_epochs, run_stream, write_epoch


def landing_stream(
    spark: SparkSession, source: str, schema: StructType, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Landing files under ``source`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


# --------------------------------------------------------------------------- latest record per key


def _at_latest(rows: DataFrame, key: str, lo: Column, hi: Column) -> DataFrame:
    """Per non-null key: its greatest loaded_at, with the smallest ``lo`` and the largest ``hi`` at that time.

    Rows are shuffled once, by key, so that the tasks of the shuffle share the
    work also when all rows come from one file.
    """
    known = rows.filter(F.col(key).isNotNull() & F.col("loaded_at").isNotNull()).repartition(key)
    per_time = known.groupBy(key, "loaded_at").agg(F.min(lo).alias("lo"), F.max(hi).alias("hi"))
    return per_time.groupBy(key).agg(F.max(F.struct("loaded_at", "lo", "hi")).alias("top")).select(key, "top.*")


def _latest_candidates(batch: DataFrame, entity: Entity) -> DataFrame:
    """Per non-null key of one micro-batch: its greatest loaded_at and the records at that time."""
    row = F.struct(*[F.col(c) for c in entity.columns])
    return _at_latest(batch, entity.key, row, row)


def upsert_latest(spark: SparkSession, source: str, sink: str, glob: str | None = None, files_per_trigger=None) -> None:
    """Stream order records into a changelog of per-batch latest candidates (and NULL-key rows)."""
    stream = landing_stream(spark, source, ORDERS.feed_schema, glob, files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(_latest_candidates(batch, ORDERS), f"{sink}/keyed", epoch)
        nulls = batch.filter(F.col(ORDERS.key).isNull()).select(*ORDERS.columns, "loaded_at").distinct()
        write_epoch(nulls, f"{sink}/null_keys", epoch)

    run_stream(stream, handle, f"{sink}/_checkpoint")


def latest_orders(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(current orders, keys with tied differing records) from an upsert changelog.

    Per key, the candidates of all epochs at the greatest loaded_at are
    combined; if they hold more than one distinct record the key is tied.
    """
    key = ORDERS.key
    record = ORDERS.record_schema
    cand_schema = StructType(
        [StructField(key, LongType()), schemas.LOADED_AT, StructField("lo", record), StructField("hi", record)]
    )
    cands = read_epochs(spark, f"{sink}/keyed", cand_schema)
    at_top = _at_latest(cands, key, F.col("lo"), F.col("hi"))
    tied = F.col("lo") != F.col("hi")
    current = at_top.filter(~tied).select(*[F.col(f"lo.{c}").alias(c) for c in ORDERS.columns], "loaded_at")
    ties = at_top.filter(tied).select(key, "loaded_at")
    nulls = read_epochs(spark, f"{sink}/null_keys", ORDERS.feed_schema).select(*ORDERS.columns, "loaded_at").distinct()
    return current.unionByName(nulls), ties


def publish_latest_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Write the current orders and the report of tied keys next to the changelog.

    Returns the current orders as written. Each call writes a fresh snapshot
    folder, so readers of an earlier snapshot are never disturbed.
    """
    current, ties = latest_orders(spark, sink)
    snapshot = f"{sink}/snapshots/{uuid.uuid4().hex}"
    current.write.parquet(f"{snapshot}/current")
    ties.write.parquet(f"{snapshot}/tied_keys")
    return spark.read.parquet(f"{snapshot}/current")


# --------------------------------------------------------------------------- daily revenue

COUNTED = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", DateType()),
        StructField("total_amount", schemas.MONEY),
        schemas.LOADED_AT,
    ]
)


def daily_revenue_stream(
    spark: SparkSession, source: str, sink: str, glob: str | None = None, files_per_trigger=None, late_days: int = 7
) -> None:
    """Count each completed order once, on first sight, unless it lands too late.

    A row is late when its order date is more than ``late_days`` before the
    latest drop date among rows of strictly earlier drops. Late rows go to a
    side output.
    """
    stream = landing_stream(spark, source, ORDERS.feed_schema, glob, files_per_trigger)
    drop_schema = StructType([StructField("drop_date", DateType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("drop_date", drop_date_of("loaded_at"))
        write_epoch(batch.select("drop_date").distinct(), f"{sink}/drops", epoch)
        # The drops as written, this batch's included: the batch isn't read again for them.
        known = read_epochs(spark, f"{sink}/drops", drop_schema, before=epoch + 1).select("drop_date").distinct()
        # One row per calendar day seen so far, so an unpartitioned window stays small.
        prev = known.withColumn("prev_drop", F.lag("drop_date").over(Window.orderBy("drop_date")))
        rows = batch.filter(
            (F.col("order_status") == "completed") & F.col("order_id").isNotNull() & F.col("order_date").isNotNull()
        ).join(F.broadcast(prev), "drop_date", "left")
        late = F.coalesce(F.datediff("prev_drop", "order_date") > late_days, F.lit(False))
        write_epoch(rows.filter(late).select(*ORDERS.columns, "loaded_at"), f"{sink}/late", epoch)
        on_time = rows.filter(~late).select("order_id", "order_date", "total_amount", "loaded_at")
        w = Window.partitionBy("order_id").orderBy(F.asc("loaded_at"), F.asc_nulls_last("total_amount"))
        first = on_time.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1).drop("rn")
        # Only this batch's keys matter: narrow the counted history to them with a
        # semi join (the batch side is small, so it is broadcast at run time and the
        # history is scanned without a shuffle), then drop those already counted.
        # The keys are taken before the sort by landing time, which then runs once.
        seen = read_epochs(spark, f"{sink}/counted", COUNTED, before=epoch).select("order_id")
        seen = seen.join(on_time.select("order_id"), "order_id", "left_semi")
        write_epoch(first.join(seen, "order_id", "left_anti"), f"{sink}/counted", epoch)

    run_stream(stream, handle, f"{sink}/_checkpoint")


def daily_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """order_date, orders, revenue over the counted rows of a daily-revenue sink."""
    counted = read_epochs(spark, f"{sink}/counted", COUNTED)
    return counted.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
    )


# --------------------------------------------------------------------------- hourly landing volume

HOURLY = StructType(
    [
        StructField("window_start", schemas.LOADED_AT.dataType),
        StructField("rows", LongType()),
        StructField("units", LongType()),
        StructField("gross_value", DecimalType(38, 2)),
    ]
)


def hourly_volume_stream(spark: SparkSession, source: str, sink: str, glob: str | None = None, files_per_trigger=None) -> None:
    """Running per-hour totals of landed order lines (a stateful streaming aggregation).

    The aggregation keeps one small state entry per hour in the checkpoint.
    Each micro-batch emits the hours it updated, with their full totals.
    """
    stream = landing_stream(spark, source, ORDER_ITEMS.feed_schema, glob, files_per_trigger)
    both = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    agg = stream.groupBy(F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(both, F.col("quantity") * F.col("unit_price"))).cast("decimal(38,2)").alias("gross_value"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.select(F.col("w.start").alias("window_start"), "rows", "units", "gross_value"), sink + "/updates", epoch)

    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{sink}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def hourly_volume(spark: SparkSession, sink: str) -> DataFrame:
    """Latest totals per hour window from the update log."""
    ups = read_epochs(spark, f"{sink}/updates", HOURLY)
    latest = ups.groupBy("window_start").agg(F.max(F.struct("epoch", "rows", "units", "gross_value")).alias("v"))
    return latest.select(
        "window_start",
        F.col("v.rows").cast("long").alias("rows"),
        F.col("v.units").cast("long").alias("units"),
        F.col("v.gross_value").cast("decimal(38,2)").alias("gross_value"),
    )


# --------------------------------------------------------------------------- run log


def run_log_stream(spark: SparkSession, source: str, sink: str, glob: str | None = None, files_per_trigger=None) -> None:
    """Append run-log rows as run results arrive; runs without results go to an error table."""
    stream = landing_stream(spark, source, schemas.RUN_RESULTS, glob, files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(flatten_run_results(batch), f"{sink}/log", epoch)
        write_epoch(runs_without_results(batch), f"{sink}/errors", epoch)

    run_stream(stream, handle, f"{sink}/_checkpoint")


def streamed_run_log(spark: SparkSession, sink: str) -> DataFrame:
    """The run log written by :func:`run_log_stream`."""
    log = read_epochs(spark, f"{sink}/log", schemas.RUN_LOG)
    return log.select(*[f.name for f in schemas.RUN_LOG.fields])
