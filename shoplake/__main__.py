"""Command line: run the daily job or one report with spark-submit or python -m.

    spark-submit --py-files shoplake.zip shoplake/__main__.py daily --tables /data/landing --root /warehouse/shop
    python -m shoplake report customer_metrics --tables /data/landing --out /warehouse/reports/cm

The session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from shoplake.plans import analytics, history, quality_suite, reports, runlog
from shoplake.plans.daily import run_daily

REPORT_MODULES = (reports, analytics, history, quality_suite, runlog)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="load the feeds, rebuild marts, check them and log the run")
    daily.add_argument("--tables", required=True, help="folder of the landing tables")
    daily.add_argument("--root", required=True, help="folder of the base tables, marts and logs")
    daily.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="reporting date (yyyy-mm-dd), today in UTC by default")
    report = sub.add_parser("report", help="compute one report and write it as Parquet to a new folder")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shoplake-{args.command}").getOrCreate()
    if args.command == "daily":
        now = dt.datetime.now(dt.timezone.utc)
        log = run_daily(spark, args.tables, args.root, as_of=args.as_of or now.date(), now=now)
        log.select("unique_id", "status", "execution_time").show(100, truncate=False)
    else:
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
