"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import new_run_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Lower-cases ASCII letters and turns ASCII signs, white space and control characters into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``: runs of digits, lower-cased ASCII letters and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows sees one fixed set of rows, whichever executors are lost.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def packed(df: DataFrame) -> DataFrame:
    """``df`` with each whole row in one struct column ``row``, so that no input column can clash with ours."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The input columns of a packed frame, then ``added``; an added column replaces an input column of its name."""
    own = {c.lower() for c in added}
    kept = [F.col("row")[c].alias(c) for c in df.schema["row"].dataType.names if c.lower() not in own]
    return df.select(*kept, *added)


def uniform(*cols: Column | str) -> Column:
    """A number in [0, 1) with 32 random bits, fixed by the values of ``cols``."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0xFFFFFFFF)) / F.lit(float(1 << 32))


def sample_of_each(rows: DataFrame, label: str, size: int, seed: int = 3) -> DataFrame:
    """About ``size`` rows for each value of ``label``, at most 1.5 times as many in all.

    Rows are chosen by their ``doc_id``, so reruns choose the same ones.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.coalesce(*[F.when(F.col(label).eqNullSafe(F.lit(k)), F.lit(size / n)) for k, n in counts.items()], F.lit(0.0))
    return rows.filter(uniform(F.lit(seed), "doc_id") < share).limit(int(1.5 * size * max(1, len(counts))))


def numbered(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Add ``place``: each row's number, from 0 without gaps, within its ``group`` in ``order``.

    Rows are dealt by range of (group, order), so a group of any size spreads
    over many tasks. Each task numbers its own rows; the counts per task, a few
    rows, then give every task its start.
    """
    keys = [group, *order]
    part = (
        df.repartitionByRange(*[F.col(k).asc() for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    part = stored(part, label)
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        part.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of"))
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    here = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))
    return part.join(starts, here).withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_part", "_at", "_group", "_of", "_first", "_n", "_before")


def slices(parts: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """Frames of ``rows`` rows at most, so that a task's own work needs little memory beside its input."""
    for part in parts:
        for at in range(0, len(part), rows):
            yield part.iloc[at : at + rows]


def in_slices(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], out: pa.Schema, rows: int = 512) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, on frames of ``rows`` rows at most.

    Only the rows of one frame become Python objects at a time, so a worker
    doesn't hold the texts of a whole batch twice. Whole numbers stay exact beside nulls.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.slice(at, rows).to_pandas(integer_object_nulls=True) for b in batches for at in range(0, b.num_rows, rows))
        for found in work(frames):
            yield pa.RecordBatch.from_pandas(found, schema=out, preserve_index=False)

    return run


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2048) -> Iterator[None]:
    """Jobs that run inside hand ``rows`` rows at most to a Python worker at a time.

    An executor and its workers each hold a whole batch, which is large where
    rows are texts. The session's own setting returns afterwards.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    own = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(own)) if int(own) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, own)
