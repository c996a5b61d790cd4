"""Approximate reports within their stated error, and the churn model's held-out quality."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.plans import analytics
from shoplake.plans.churn import churn_labels, churn_model, score_churn
from shoplake.plans.models import Models
from shoplake.plans.store import write_counted


def test_unique_customer_estimates_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r.month: (r.orders, r.est_unique_customers) for r in analytics.approx_monthly_unique_customers(spark, d).collect()}
    exact = {r.month: (r.total_orders, r.unique_customers) for r in Models.from_feeds(spark, d).monthly_sales_summary.collect()}
    assert est.keys() == exact.keys()
    for m, (orders, guess) in est.items():
        assert orders == exact[m][0]
        assert abs(guess - exact[m][1]) <= 0.05 * exact[m][1]


def test_percentiles_within_one_percent_of_rank(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.month: r for r in analytics.approx_order_value_percentiles(spark, d).collect()}
    orders = Models.from_feeds(spark, d).stg_orders.filter(F.col("total_amount").isNotNull())
    values = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), "total_amount").collect():
        values.setdefault(r.m, []).append(r.total_amount)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[m].n == n
        for p, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_cover_the_heavy_hitters(spark, data_root):
    d = f"{data_root}/sf0.01"
    mm = Models.from_feeds(spark, d)
    lines = mm.stg_order_items.join(mm.stg_orders.select("order_id"), "order_id", "left_semi")
    lines = lines.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    true = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(true.values())
    got = {r.product_id: r.est_units for r in analytics.approx_top_products(spark, d).collect()}
    assert {p for p, u in true.items() if u > 0.05 * total} <= set(got)
    assert not {p for p in got if true[p] < 0.04 * total}
    assert all(abs(got[p] - true[p]) <= 0.01 * total for p in got)


def test_churn_model_beats_chance_on_held_out_customers(spark, data_root):
    orders = Models.from_feeds(spark, f"{data_root}/sf0.01").stg_orders
    labelled = churn_labels(orders, dt.date(2025, 5, 3), 90)
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = churn_model().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    # The feeds carry a weak churn signal: recency alone scores about 0.53-0.59 here.
    assert auc > 0.55


def test_churn_is_scored_in_a_session_that_has_written_tables(spark, tmp_path):
    assert write_counted(spark.range(5), f"{tmp_path}/t") == 5
    rows = [(c, dt.date(2025, 1, 1) + dt.timedelta(days=30 * i), Decimal(10 * c)) for c in range(1, 9) for i in range(c)]
    orders = spark.createDataFrame(rows, "customer_id long, order_date date, total_amount decimal(18,2)")
    scored = score_churn(orders, dt.date(2025, 8, 1)).collect()
    assert {r.customer_id for r in scored} == set(range(1, 9))
    assert all(0 <= r.churn_probability <= 1 for r in scored)
