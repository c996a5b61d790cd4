"""Hand-computed edge cases of the staging models and marts (made-up rows)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.plans import models as m
from shoplake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

D = dt.date
AS_OF = D(2025, 8, 1)


def base(spark, entity, rows):
    return spark.createDataFrame([r + ("b",) for r in rows], entity.base_schema)


def customer(cid, first="ann", last="lee", email="a@x.io", gender="f", dob=D(1990, 5, 5), reg=D(2020, 1, 1), country="X", city="Y"):
    return (cid, first, last, email, gender, dob, reg, country, city)


def order(oid, cid, day, status="completed", method="paypal", amount="10.00"):
    return (oid, cid, day, "addr", status, method, None if amount is None else Decimal(amount))


def item(iid, oid, pid=1, qty=1, price="10.00", disc="0.0000"):
    return (iid, oid, pid, qty, None if price is None else Decimal(price), None if disc is None else Decimal(disc))


def models(spark, customers=(), orders=(), items=(), products=()):
    b = {
        "customers": base(spark, CUSTOMERS, list(customers)),
        "orders": base(spark, ORDERS, list(orders)),
        "order_items": base(spark, ORDER_ITEMS, list(items)),
        "products": base(spark, PRODUCTS, list(products)),
    }
    return m.Models(spark, b, as_of=AS_OF)


def test_returned_orders_only_count_when_staging_admits_them(spark):
    mm = models(spark, [customer(1)], [order(10, 1, D(2025, 7, 1)), order(11, 1, D(2025, 7, 2), status="returned")])
    row = mm.customer_metrics.first()
    assert (row.total_orders, row.returned_orders, row.return_rate) == (1, 0, 0.0)
    wide = m.stg_orders(mm.base["orders"], statuses=("completed", "returned"))
    summary = m.int_customer_order_summary(mm.stg_customers, wide, mm.stg_order_items)
    row = m.customer_metrics(summary, AS_OF).first()
    assert (row.total_orders, row.returned_orders, row.return_rate) == (1, 1, 0.5)


def test_discount_is_a_rate_in_staging_and_an_amount_in_product_sales(spark):
    mm = models(spark, [customer(1)], [order(10, 1, D(2025, 7, 1))], [item(100, 10, qty=2, disc="0.1000")])
    assert mm.stg_order_items.first().net_amount == Decimal("18.000000")
    assert mm.products_performance.first().net_revenue == Decimal("19.9000")


def test_two_ages(spark):
    mm = models(spark, [customer(1, dob=D(2000, 12, 31))])
    assert mm.stg_customers.first().age == 25
    assert mm.customers_summary.first().age == 24


def test_items_count_for_orders_without_items_and_customers_without_orders(spark):
    mm = models(spark, [customer(1), customer(2)], [order(10, 1, D(2025, 7, 1))])
    got = {(r.customer_id, r.order_id): r.items_count for r in mm.int_customer_order_summary.collect()}
    assert got == {(1, 10): 1, (2, None): 0}


def test_payment_ties_go_to_the_smallest_method(spark):
    orders = [order(10, 1, D(2025, 7, 1), method="paypal"), order(11, 1, D(2025, 7, 2), method="credit_card")]
    mm = models(spark, [customer(1)], orders)
    assert mm.customer_metrics.first().preferred_payment_method == "credit_card"


def test_buyer_with_only_a_null_date_is_lost(spark):
    mm = models(spark, [customer(1)], [order(10, 1, None)])
    row = mm.customer_metrics.first()
    assert (row.days_since_last_order, row.lifecycle_stage, row.customer_lifetime_days) == (999, "Lost", 0)


def test_last_month_is_the_previous_row_even_across_a_gap(spark):
    orders = [order(10, 1, D(2025, 1, 5)), order(11, 2, D(2025, 1, 6)), order(12, 1, D(2025, 3, 1))]
    mm = models(spark, [customer(1), customer(2)], orders)
    rows = mm.customer_retention_churn.collect()
    assert [(r.activity_month, r.new_customers, r.retained_customers, r.total_active_customers_last_month) for r in rows] == [
        (D(2025, 1, 1), 2, 0, 0),
        (D(2025, 3, 1), 0, 1, 2),
    ]


def test_whole_row_duplicates_collapse_but_differing_rows_stay(spark):
    b = {"customers": spark.createDataFrame([customer(1) + ("b",), customer(1) + ("b",), customer(2) + ("b",), customer(2, city="Z") + ("b",)], CUSTOMERS.base_schema)}
    stg = m.stg_customers(b["customers"], AS_OF)
    assert stg.filter(F.col("customer_id") == 1).count() == 1
    assert stg.filter(F.col("customer_id") == 2).count() == 2


def test_registration_cutoff_is_strict_and_drops_nulls(spark):
    mm = models(spark, [customer(1, reg=D(1995, 1, 1)), customer(2, reg=D(1995, 1, 2)), customer(3, reg=None)])
    assert [r.customer_id for r in mm.stg_customers.collect()] == [2]


def test_valid_email_flag_and_domain(spark):
    mm = models(spark, [customer(1, email=None), customer(2, email=""), customer(3, email="abc")])
    flags = {r.customer_id: r.has_valid_email for r in mm.stg_customers.collect()}
    domains = {r.customer_id: r.email_domain for r in mm.customers_summary.collect()}
    assert flags == {1: False, 2: False, 3: True}
    assert domains == {1: None, 2: "", 3: ""}


def test_unknown_products_give_null_product_ids(spark):
    items = [item(100, 10, pid=7), item(101, 10, pid=8)]
    mm = models(spark, [customer(1)], [order(10, 1, D(2025, 7, 1))], items, [(9, "p", "c", "b", Decimal("1.00"), "USD", True)])
    rows = mm.products_performance.collect()
    assert len(rows) == 2 and all(r.product_id is None for r in rows)


def test_title_cased_names(spark):
    mm = models(spark, [customer(1, first="mARY-jane", last="DOE"), customer(2, last=None)])
    got = {r.customer_id: r.full_name for r in mm.customers_summary.collect()}
    assert got == {1: "Mary-Jane Doe", 2: None}


def test_orders_per_month(spark):
    three = [order(10, 1, D(2025, 7, 1)), order(11, 1, D(2025, 7, 4)), order(12, 1, D(2025, 7, 8))]
    two = [order(20, 2, D(2025, 7, 1)), order(21, 2, D(2025, 7, 1))]
    mm = models(spark, [customer(1), customer(2)], three + two)
    got = {r.customer_id: r.orders_per_month for r in mm.customer_metrics.collect()}
    assert got == {1: 12.86, 2: 0.0}


def test_segment_thresholds(spark):
    def spend(cid, total, n):
        per = Decimal(total) / n
        return [order(cid * 100 + i, cid, D(2025, 7, 1), amount=str(per.quantize(Decimal("0.01")))) for i in range(n)]

    orders = spend(1, "5000.00", 10) + spend(2, "4999.90", 10) + spend(3, "1000.00", 4) + spend(4, "499.98", 3)
    mm = models(spark, [customer(i) for i in (1, 2, 3, 4)], orders)
    got = {r.customer_id: r.customer_segment for r in mm.customer_metrics.collect()}
    assert got == {1: "VIP", 2: "High_Value", 3: "Regular", 4: "Low_Value"}


def test_lifecycle_thresholds(spark):
    recency = [30, 31, 90, 91, 365, 366]
    orders = [order(i, i, AS_OF - dt.timedelta(days=d)) for i, d in enumerate(recency, start=1)]
    mm = models(spark, [customer(i) for i in range(1, 7)], orders)
    got = [r.lifecycle_stage for r in mm.customer_metrics.orderBy("customer_id").collect()]
    assert got == ["Active", "At_Risk", "At_Risk", "Inactive", "Inactive", "Lost"]


def test_monthly_sales_put_null_month_last(spark):
    orders = [order(10, 1, None), order(11, 1, D(2025, 7, 1)), order(12, 2, D(2025, 6, 1))]
    rows = models(spark, [], orders).monthly_sales_summary.collect()
    assert [r.month for r in rows] == [D(2025, 6, 1), D(2025, 7, 1), None]


def test_two_lifetimes(spark):
    registered = AS_OF - dt.timedelta(days=100)
    orders = [order(10, 1, D(2025, 7, 1)), order(11, 1, D(2025, 7, 11))]
    mm = models(spark, [customer(1, reg=registered)], orders)
    assert mm.customers_summary.first().customer_lifetime_days == 100
    assert mm.customer_metrics.first().customer_lifetime_days == 10


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_out_by_order_before_they_are_totalled(spark):
    mm = models(spark, [customer(1)], [order(10, 1, D(2025, 7, 1))], [item(100, 10), item(101, 10, qty=2), item(102, None)])
    totals = m.order_item_totals(mm.stg_order_items)
    assert "Aggregate" not in plan(totals).split("Exchange", 1)[1]
    assert [(r.order_id, r.item_rows, r.item_quantity) for r in totals.collect()] == [(10, 2, 3)]


def test_staging_unique_customers_shuffles_nothing(spark):
    mm = models(spark, [customer(1), customer(2)])
    assert mm.stg_customers.count() == 2
    assert "Exchange" not in plan(mm.stg_customers)
