"""Reference SQL (DuckDB dialect) stating what each job returns.

``sql/base.sql`` defines the base tables, staging models and marts as common
table expressions over the landing tables registered as views under their
own names. Each ``sql/<job>.sql`` is the final query of one job, written
against those definitions. Tests run them in DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB query for one job."""
    base = (SQL_DIR / "base.sql").read_text().rstrip()
    query = (SQL_DIR / f"{name}.sql").read_text().strip()
    return f"{base}\n{query}"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "base")
