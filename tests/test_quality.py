"""Each check kind with one passing and one failing input (made-up rows)."""

import datetime as dt

from shoplake.operators import quality
from shoplake.plans.quality_suite import EMAIL_PATTERN, Rule, column_type_check, default_rules, run_rules


def test_not_null_and_range(spark):
    df = spark.createDataFrame([(1, 5), (None, 0), (3, None), (4, 11)], "a long, b long")
    assert quality.check_not_null(df, "a").count() == 1
    assert quality.check_between(df, "b", 0, 10).count() == 1
    assert quality.check_between(df, "b", 0).count() == 0


def test_unique_and_relationship(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "a long")
    parent = spark.createDataFrame([(1,)], "a long")
    assert [r.a for r in quality.check_unique(df, "a").collect()] == [1]
    assert quality.check_relationship(df, "a", parent, "a").count() == 1


def test_in_set_regex_and_type(spark):
    df = spark.createDataFrame([("a@b.io",), ("a@b.io\n",), ("A@B.IO",), ("x",), (None,), ("",)], "e string")
    assert {r.e for r in quality.check_regex(df, "e", EMAIL_PATTERN).collect()} == {"a@b.io\n", "x", ""}
    assert quality.check_in_set(df, "e", ["a@b.io"]).count() == 4
    dated = spark.createDataFrame([(dt.date(2020, 1, 1),)], "d date")
    assert quality.check_type(dated, "d") and not quality.check_type(df, "e")


def test_warn_rules_warn(spark):
    df = spark.createDataFrame([(None,)], "v double")
    out = run_rules({"m": df}, [Rule("m", "v", "not_null", severity="warn"), Rule("m", "v", "not_null")]).collect()
    assert sorted(r.status for r in out) == ["fail", "warn"]


def test_suite_has_one_hundred_rules():
    assert len(default_rules()) == 100


def test_type_of_the_delivered_registration_date(spark, tmp_path):
    for kind, status in (("date", "pass"), ("timestamp", "pass"), ("string", "fail")):
        feed = spark.createDataFrame([("2024-01-02",)], "registration_date string").selectExpr(f"cast(registration_date as {kind}) as registration_date")
        feed.write.parquet(str(tmp_path / kind / "customer_feed.parquet"))
        row = column_type_check(spark, str(tmp_path / kind)).first()
        assert (row.data_type, row.status) == (kind, status)
