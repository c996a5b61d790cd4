"""Column helpers on small made-up values."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.columns import drop_date_of, email_domain, exact_ratio_round, title_case


def test_title_case_starts_words_after_space_and_punctuation(spark):
    rows = [("mARY-jane",), ("o'neil",), ("jo ann",), ("",), (None,), ("élan.vital",), ("x(y)z",)]
    df = spark.createDataFrame(rows, "s string").select(title_case("s").alias("t"))
    assert [r.t for r in df.collect()] == ["Mary-Jane", "O'neil", "Jo Ann", "", None, "Élan.Vital", "X(Y)Z"]


def test_email_domain_between_first_and_second_at(spark):
    rows = [("a@b.com",), ("no-at",), ("a@@b",), ("",), (None,), ("x@y@z",)]
    df = spark.createDataFrame(rows, "e string").select(email_domain("e").alias("d"))
    assert [r.d for r in df.collect()] == ["b.com", "", "", "", None, "y"]


def test_exact_ratio_round_is_half_up_without_drift(spark):
    rows = [(3, 7), (1, 8), (1, 3), (2, 3), (5, 1000)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        exact_ratio_round(F.col("n") * 30, F.col("d"), 2).alias("per_month"),
        exact_ratio_round(F.col("n"), F.col("d"), 3).alias("rate"),
    ).collect()
    assert [r.per_month for r in out] == [12.86, 3.75, 10.0, 20.0, 0.15]
    assert [r.rate for r in out] == [0.429, 0.125, 0.333, 0.667, 0.005]


def test_drop_date_is_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        d = spark.createDataFrame([(ts,)], "t timestamp").select(drop_date_of("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert d == dt.date(2024, 1, 1)


def test_title_case_on_names_seen_in_the_feeds(spark):
    rows = [(" mary-jane",), ("ÇAĞLA",), ("o'brien-vale",), ("ZOË",), ("anne\tmarie",), ("x2y",)]
    df = spark.createDataFrame(rows, "s string").select(title_case("s").alias("t"))
    assert [r.t for r in df.collect()] == [" Mary-Jane", "Çağla", "O'brien-Vale", "Zoë", "Anne\tMarie", "X2y"]
