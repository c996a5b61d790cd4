"""Run a reference query in DuckDB and compare it with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["order_feed", "order_item_feed", "customer_feed", "product_feed", "run_results", "csv_lines"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v):
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _key(row):
    return repr(tuple(None if isinstance(x, float) else x for x in row))


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    """Multiset equality (doubles within a relative 1e-7) plus equal column names."""
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = sorted((tuple(canon(x) for x in r) for r in res.fetchall()), key=_key)
    got = sorted((tuple(canon(x) for x in r) for r in spark_df.collect()), key=_key)
    if cols != spark_df.columns:
        return False, f"columns {spark_df.columns} != {cols}"
    if len(got) != len(expected):
        return False, f"{len(got)} rows != {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    return not bad, f"first differences: {bad[:2]}"


def same_frames(a, b) -> tuple[bool, str]:
    """Multiset equality of two DataFrames, doubles within a relative 1e-7."""
    got = sorted((tuple(canon(x) for x in r) for r in a.collect()), key=_key)
    expected = sorted((tuple(canon(x) for x in r) for r in b.collect()), key=_key)
    if len(got) != len(expected):
        return False, f"{len(got)} rows != {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    return not bad, f"first differences: {bad[:2]}"
