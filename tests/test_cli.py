"""The command line writes a report."""

from shoplake.__main__ import main
from shoplake.session import new_run_dir


def test_report_command_writes_parquet(spark, small):
    out = f"{new_run_dir(spark, 'test-cli')}/monthly"
    main(["report", "monthly_sales_summary", "--tables", small, "--out", out])
    assert spark.read.parquet(out).count() > 0
