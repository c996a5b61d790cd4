"""Versioned base tables with a commit log.

Each load writes the rows it changes, and the quarantine of its drops, into a
fresh version folder; now and then it writes the whole table instead. Only then
does it append one row to the table's commit log. Readers put the changes over
the table they build on, so a daily load writes in proportion to its drop. Readers resolve the base table through the last commit, so a load
that stops half way leaves the committed state untouched. A restarted load
picks up after the last committed drop. The design assumes one writer per
table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

#: Versions that may build on each other before the whole table is written again.
MOST_CHANGES = 7

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", IntegerType()),
        StructField("version", StringType()),
        StructField("first_drop", DateType()),
        StructField("last_drop", DateType()),
        StructField("pending_rows", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("rows", LongType()),
        StructField("parent", StringType()),
        StructField("key", StringType()),
        StructField("source", StringType()),
        StructField("withdrawn_from", DateType()),
        StructField("withdrawn_to", DateType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    seq: int
    version: str
    first_drop: dt.date | None
    last_drop: dt.date | None
    pending_rows: int = 0
    #: Rows of the version's table.
    rows: int | None = None
    #: The version that this one changes, and the key of the rows it replaces; None for a whole table.
    parent: str | None = None
    key: str | None = None
    #: The version of another table that this one was made from.
    source: str | None = None


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its path isn't there, rather than for damage."""
    return error.getCondition() == "PATH_NOT_FOUND"


def merged(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``base`` with ``changes`` in place of the rows of their keys; rows without key are added.

    One day's changes are few, so adaptive execution sends them to the base
    table's tasks instead of shuffling it.
    """
    kept = base.join(changes.filter(F.col(key).isNotNull()).select(key), key, "left_anti")
    return kept.select(changes.columns).unionByName(changes)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new folder and return its row count, taken from the files' footers.

    An ``Observation`` would count in the same pass, but once a session has had
    one, the session can't be serialized any more, nor can a fitted logistic
    regression, which holds on to it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def _commit(row: Row) -> Commit:
    return Commit(row["seq"], row["version"], row["first_drop"], row["last_drop"], row["pending_rows"], row["rows"], row["parent"], row["key"], row["source"])


class TableStore:
    """Base tables under one root folder, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: dict[str, int] = {}

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commit_log(self, table: str) -> DataFrame | None:
        """The commit log of a table, or None before its first commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self._table_dir(table)}/_commits")
        except AnalysisException as e:
            if is_missing(e):
                return None
            raise

    def last_commit(self, table: str) -> Commit | None:
        log = self.commit_log(table)
        if log is None:
            return None
        rows = log.orderBy(F.desc("seq")).limit(1).collect()
        return _commit(rows[0]) if rows else None

    def history(self, table: str) -> list[Commit]:
        """The commits that the current version builds on, oldest first, itself last."""
        log = self.commit_log(table)
        newest_first = [_commit(r) for r in log.orderBy(F.desc("seq")).collect()] if log is not None else []
        chain: list[Commit] = []
        for c in newest_first:
            if not chain or c.last_drop < chain[-1].first_drop:
                chain.append(c)
        return chain[::-1]

    def commits(self, table: str) -> dict[str, Commit]:
        """All commits of a table by their version."""
        log = self.commit_log(table)
        return {} if log is None else {r["version"]: _commit(r) for r in log.collect()}

    def lineage(self, table: str, version: str | None) -> list[Commit]:
        """The commits a version consists of: itself, and those it changes, back to a whole table."""
        known, chain = self.commits(table), []
        while version is not None:
            chain.append(known[version])
            version = known[version].parent
        return chain

    def open(self, table: str, version: str) -> DataFrame:
        """The table as of a committed version."""
        *changes, whole = self.lineage(table, version)
        df = self.spark.read.parquet(f"{whole.version}/data")
        for c in reversed(changes):
            df = merged(df, self.spark.read.parquet(f"{c.version}/changes"), c.key)
        return df

    def withdrawn(self, table: str) -> list[tuple[dt.date, dt.date]]:
        """First and last day of each span of drops that was taken back from a table."""
        log = self.commit_log(table)
        spans = [] if log is None else log.filter("withdrawn_from is not null").select("withdrawn_from", "withdrawn_to").collect()
        return [tuple(span) for span in spans]

    def changes_since(self, table: str, old: str, new: str) -> DataFrame | None:
        """The rows written between two versions, or None if ``new`` doesn't build on ``old``."""
        found = None
        for c in self.lineage(table, new):
            if c.version == old:
                return found
            if c.parent is None:
                return None
            part = self.spark.read.parquet(f"{c.version}/changes")
            found = part if found is None else found.unionByName(part)
        return None

    def read(self, table: str, part: str = "data") -> DataFrame | None:
        """The committed state of a table (or its quarantine), None if never committed."""
        c = self.last_commit(table)
        if c is None:
            return None
        return self.open(table, c.version) if part == "data" else self.spark.read.parquet(f"{c.version}/{part}")

    def stage(self, table: str, parts: dict[str, DataFrame]) -> str:
        """Write a new, not yet visible version; returns its folder.

        The rows of its part ``data`` are counted once written.
        """
        version = f"{self._table_dir(table)}/v-{uuid.uuid4().hex}"
        for name, df in parts.items():
            written = write_counted(df, f"{version}/{name}")
            if name == "data":
                self._rows[version] = written
        return version

    def commit(
        self,
        table: str,
        version: str,
        first_drop,
        last_drop,
        pending_rows: int,
        parent: str | None = None,
        key: str | None = None,
        source: str | None = None,
        withdrawn: tuple[dt.date, dt.date] = (None, None),
    ) -> Commit:
        """Make a staged version the current one by appending to the commit log.

        ``withdrawn`` is the span of drops that this version no longer holds, and
        that no later load may bring back.
        """
        last = self.last_commit(table)
        seq = 1 if last is None else last.seq + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = self._rows.get(version)
        row = self.spark.createDataFrame([(seq, version, first_drop, last_drop, pending_rows, now, rows, parent, key, source, *withdrawn)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self._table_dir(table)}/_commits")
        return Commit(seq, version, first_drop, last_drop, pending_rows, rows, parent, key, source)


def register_table(spark: SparkSession, name: str, path: str, namespace: str | None = None, root: str | None = None) -> None:
    """Make the Parquet files under ``path`` the catalog table ``<namespace>.<name>``.

    ``namespace`` is trimmed; without one the table lands in ``default``. A new
    namespace keeps its folder under ``root``. The table only points at the
    files: registering another version leaves those of the last one in place.
    """
    ns = namespace_name(namespace)
    if ns != "default":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`" + (f" LOCATION '{root.rstrip('/')}/{ns}'" if root else ""))
    spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{name}`")
    spark.catalog.createTable(f"`{ns}`.`{name}`", path=path, source="parquet")


def namespace_name(namespace: str | None) -> str:
    return namespace.strip() if namespace and namespace.strip() else "default"


def publish_table(df: DataFrame, name: str, root: str, namespace: str | None = None) -> DataFrame:
    """Rebuild a model in full as a new version under ``root``/<namespace>/<name>.

    The version is committed in the namespace's table store (earlier versions are
    left in place) and becomes the catalog table ``<namespace>.<name>`` and, for
    the session, the temporary views ``<namespace>_<name>`` and ``name``.
    """
    spark, ns = df.sparkSession, namespace_name(namespace)
    store = TableStore(spark, f"{root.rstrip('/')}/{ns}")
    version = store.stage(name, {"data": df})
    store.commit(name, version, None, None, 0)
    register_table(spark, name, f"{version}/data", ns, root)
    published = spark.read.parquet(f"{version}/data")
    published.createOrReplaceTempView(f"{ns}_{name}")
    published.createOrReplaceTempView(name)
    return published
