"""Keyed upsert of daily drops, expressed as set operations.

A *drop* is one day's delivery of a feed. Drops apply in date order with
these rules:

* records equal in every entity column count once within a drop;
* a non-null key with two or more differing records in one drop is
  quarantined for that drop and changes nothing;
* every other record replaces the base row with its key, or is inserted;
* a NULL key never matches, so its records are inserted again in each drop;
* nothing is deleted, and ``batch_id`` is the date of the drop that last
  wrote the row.

Applying many drops one after another gives the same table as taking, per
key, the record of the latest drop that wrote it. That lets a backfill of any
number of drops run as two aggregations instead of one job per drop, and the
daily case is the same code with one pending drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import drop_date_of
from shoplake.schemas import Entity

DROP = "drop_date"
WRITE = "write"
QUARANTINE = "quarantine"


def with_drop_date(feed: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Tag each feed record with its drop: the UTC date it landed."""
    return feed.withColumn(DROP, drop_date_of(ts_col))


def _row(entity: Entity) -> Column:
    return F.struct(*[F.col(c) for c in entity.columns])


def drop_outcomes(records: DataFrame, entity: Entity) -> DataFrame:
    """One row per (drop, non-null key): the record it writes or a quarantine.

    ``records`` carries the entity columns and ``drop_date``. They are shuffled
    once, by key, which also serves whatever is worked out per key from the
    outcomes. Two records differ exactly when the smallest and the largest of
    them differ (NULL equal to NULL).

    Columns: drop_date, <key>, records, outcome, row (NULL when quarantined),
    lo, hi (two differing variants, evidence for quarantines and otherwise NULL).
    """
    key = entity.key
    row = _row(entity)
    grouped = (
        records.filter(F.col(key).isNotNull())
        .select(DROP, *entity.columns)
        .repartition(key)
        .groupBy(key, DROP)
        .agg(F.count(F.lit(1)).alias("records"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    same = F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.select(
        DROP,
        key,
        "records",
        F.when(same, F.lit(WRITE)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
        F.when(same, F.col("lo")).alias("row"),
        F.when(~same, F.col("lo")).alias("lo"),
        F.when(~same, F.col("hi")).alias("hi"),
    )


def quarantined(outcomes: DataFrame, entity: Entity) -> DataFrame:
    """Keys set aside per drop because the drop held differing records for them."""
    return outcomes.filter(F.col("outcome") == QUARANTINE).select(
        DROP, entity.key, "records", F.array("lo", "hi").alias("variants")
    )


def writes(outcomes: DataFrame, entity: Entity) -> DataFrame:
    """Records that each drop writes for non-null keys: drop_date, key, row."""
    return outcomes.filter(F.col("outcome") == WRITE).select(DROP, entity.key, "row")


def null_key_inserts(records: DataFrame, entity: Entity) -> DataFrame:
    """NULL-key records: inserted once per drop, identical copies counting once."""
    return records.filter(F.col(entity.key).isNull()).select(DROP, *entity.columns).distinct()


def stamp_batch(df: DataFrame, batch_id: str) -> DataFrame:
    """Put one run's batch id on every row it writes (created once, not per row)."""
    return df.withColumn("batch_id", F.lit(batch_id))


def _stamp(df: DataFrame, entity: Entity, batch: Column) -> DataFrame:
    return df.select(*[F.col(c) for c in entity.columns], F.date_format(batch, "yyyy-MM-dd").alias("batch_id"))


def latest_writes(write_rows: DataFrame, entity: Entity) -> DataFrame:
    """Per key, the record of the latest drop that wrote it."""
    latest = write_rows.groupBy(entity.key).agg(F.max(F.struct(DROP, "row")).alias("w"))
    return latest.select(F.col("w.row.*"), F.col(f"w.{DROP}").alias(DROP))


def replay(records: DataFrame, entity: Entity, outcomes: DataFrame | None = None) -> DataFrame:
    """The base table after applying every drop in ``records`` to an empty base.

    ``outcomes`` may pass in an already computed :func:`drop_outcomes`.
    """
    if outcomes is None:
        outcomes = drop_outcomes(records, entity)
    keyed = latest_writes(writes(outcomes, entity), entity)
    nulls = null_key_inserts(records, entity)
    return _stamp(keyed, entity, F.col(DROP)).unionByName(_stamp(nulls, entity, F.col(DROP)))


def apply_to_base(
    base: DataFrame | None, records: DataFrame, entity: Entity, outcomes: DataFrame | None = None
) -> DataFrame:
    """Apply pending drops to an existing base table (``None`` for empty).

    The merge is an anti join of the base on the written keys plus the new
    rows. The written keys are one day's changes in the daily case, so
    adaptive execution turns the join into a broadcast at run time whenever
    they are small; otherwise it stays a sort-merge join.
    """
    fresh = replay(records, entity, outcomes)
    if base is None:
        return fresh
    written_keys = fresh.filter(F.col(entity.key).isNotNull()).select(entity.key)
    kept = base.join(written_keys, entity.key, "left_anti")
    return kept.select(*entity.columns, "batch_id").unionByName(fresh)


def write_versions(write_rows: DataFrame, entity: Entity) -> DataFrame:
    """Each write with the record it replaced.

    Adds ``prev_row`` and ``prev_drop`` (NULL for the first insert) and
    ``changed`` (an insert, or a record differing from the one it replaces,
    NULL equal to NULL). A key's writes are bounded by the number of drops,
    so the per-key window never holds a large group.
    """
    w = Window.partitionBy(entity.key).orderBy(DROP)
    return (
        write_rows.withColumn("prev_row", F.lag("row").over(w))
        .withColumn("prev_drop", F.lag(DROP).over(w))
        .withColumn("changed", F.col("prev_row").isNull() | ~F.col("row").eqNullSafe(F.col("prev_row")))
    )


def changed_rows(
    records: DataFrame, entity: Entity, base: DataFrame | None = None, outcomes: DataFrame | None = None
) -> DataFrame:
    """The rows that drops insert or change, with the drop that last did as batch id.

    A re-sent record equal to the row it would replace writes nothing. With an
    existing base, each touched key's base row takes part as the first version.
    """
    key = entity.key
    if outcomes is None:
        outcomes = drop_outcomes(records, entity)
    new_writes = writes(outcomes, entity).withColumn("in_base", F.lit(False))
    nulls = _stamp(null_key_inserts(records, entity), entity, F.col(DROP))
    if base is not None:
        touched = new_writes.select(key).distinct()
        base_rows = base.filter(F.col(key).isNotNull()).join(touched, key, "left_semi")
        as_writes = base_rows.select(F.to_date("batch_id").alias(DROP), key, _row(entity).alias("row"), F.lit(True).alias("in_base"))
        new_writes = new_writes.unionByName(as_writes)
    versions = write_versions(new_writes, entity)
    last = versions.groupBy(key).agg(
        F.max(F.struct(DROP, "row")).alias("w"),
        F.max(F.when(F.col("changed"), F.struct(DROP, "in_base"))).alias("c"),
    )
    written = last.filter(~F.col("c.in_base"))
    return written.select(F.col("w.row.*"), F.date_format(F.col(f"c.{DROP}"), "yyyy-MM-dd").alias("batch_id")).unionByName(nulls)


def replay_changed_only(
    records: DataFrame, entity: Entity, base: DataFrame | None = None, outcomes: DataFrame | None = None
) -> DataFrame:
    """Like :func:`apply_to_base`, but a re-sent unchanged record writes nothing.

    A row keeps the batch id of the drop that last changed or first inserted it.
    """
    changes = changed_rows(records, entity, base, outcomes)
    if base is None:
        return changes
    kept = base.join(changes.filter(F.col(entity.key).isNotNull()).select(entity.key), entity.key, "left_anti")
    return kept.select(*entity.columns, "batch_id").unionByName(changes)


def change_counts(records: DataFrame, entity: Entity, base: DataFrame | None = None) -> DataFrame:
    """Per drop: records received, NULL-key rows, quarantined, new, modified and unchanged keys.

    New, modified and unchanged compare each written record with the base as
    it stood just before its drop (NULL equal to NULL).
    """
    key = entity.key
    outcomes = drop_outcomes(records, entity)
    write_rows = writes(outcomes, entity)
    if base is not None:
        touched = write_rows.select(key).distinct()
        base_rows = base.filter(F.col(key).isNotNull()).join(touched, key, "left_semi")
        write_rows = write_rows.withColumn("is_base", F.lit(False)).unionByName(
            base_rows.select(F.lit(None).cast("date").alias(DROP), key, _row(entity).alias("row"), F.lit(True).alias("is_base"))
        )
    else:
        write_rows = write_rows.withColumn("is_base", F.lit(False))
    versions = write_versions(write_rows, entity).filter(~F.col("is_base"))
    per_drop_keys = versions.groupBy(DROP).agg(
        F.count_if(F.col("prev_row").isNull()).alias("new_keys"),
        F.count_if(F.col("prev_row").isNotNull() & F.col("changed")).alias("modified_keys"),
        F.count_if(~F.col("changed")).alias("unchanged_keys"),
    )
    q = outcomes.groupBy(DROP).agg(F.count_if(F.col("outcome") == QUARANTINE).alias("quarantined_keys"))
    received = records.groupBy(DROP).agg(F.count(F.lit(1)).alias("rows_received"))
    nulls = null_key_inserts(records, entity).groupBy(DROP).agg(F.count(F.lit(1)).alias("null_key_rows"))
    out = received.join(nulls, DROP, "left").join(q, DROP, "left").join(per_drop_keys, DROP, "left")
    cols = ["null_key_rows", "quarantined_keys", "new_keys", "modified_keys", "unchanged_keys"]
    return out.select(
        DROP,
        F.col("rows_received").cast("long"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
    )
