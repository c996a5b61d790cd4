"""Long series cut into groups, and the reports on them, against plain loops."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import series
from shoplake.plans import lifecycle
from shoplake.plans.baskets import pair_counts


@pytest.mark.parametrize("size", [3, 4, 1000])
def test_groups_see_what_one_window_sees(spark, size):
    rnd = random.Random(2)
    rows = [(k, rnd.randrange(12), i, rnd.choice((None, i))) for k in ("a", "b", None) for i in range(40)]
    frame = spark.createDataFrame(rows, "k string, day int, id int, v int")
    cut = series.grouped(series.numbered(frame, "k", F.col("day"), ["day", "id"]), 2, size)
    cut = cut.withColumn("two_back", F.lag("id", 2).over(Window.partitionBy("k", "group").orderBy("number"))).filter("own")
    got = series.last_so_far(cut, "k", F.col("v"), "last_v").collect()
    for key in ("a", "b", None):
        own = sorted((d, i, v) for k, d, i, v in rows if k == key)
        last, expected = None, []
        for n, (_, i, v) in enumerate(own):
            last = v if v is not None else last
            expected.append((n, i, own[n - 2][1] if n > 1 else None, last))
        assert sorted((r.number, r.id, r.two_back, r.last_v) for r in got if r.k == key) == expected


@pytest.mark.parametrize("cell", [2, 256])
def test_pairs_of_large_baskets(spark, cell):
    rnd = random.Random(3)
    baskets = {o: rnd.sample(range(30), rnd.choice((1, 2, 5, 25))) for o in range(40)}
    frame = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id long, product_id long")
    expected = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    assert {(r.product_id, r.companion_id): r.orders_together for r in pair_counts(frame, cell).collect()} == expected


def test_stages_equal_a_walk_over_all_months(spark):
    rnd = random.Random(4)
    start = dt.date(2021, 1, 1)
    orders = [(c, start + dt.timedelta(days=rnd.randrange(1800))) for c in range(25) for _ in range(rnd.choice((1, 2, 6)))]
    last = dt.date(2024, 12, 31)
    ends, first = [], min(d for _, d in orders)
    for n in range(first.year * 12 + first.month, last.year * 12 + last.month + 1):
        ends.append(dt.date(n // 12, n % 12 + 1, 1) - dt.timedelta(days=1))
    moves, before = Counter(), {}
    for end in ends:
        now = {}
        for c, d in orders:
            if d <= end:
                now[c] = min(now.get(c, 9999), (end - d).days)
        now = {c: next((s for s, most in lifecycle.STAGE_DAYS if days <= most), "Lost") for c, days in now.items()}
        moves.update((end, before.get(c, "Never_Purchased"), s) for c, s in now.items())
        before = now
    got = lifecycle.stage_transitions(spark.createDataFrame(orders, "customer_id long, order_date date"), last).collect()
    assert {(r.month_end, r.from_stage, r.to_stage): r.customers for r in got} == moves
    assert spark.createDataFrame(got).groupBy("month_end", "from_stage").agg(F.sum("share").alias("s")).filter("abs(s - 1) > 1e-9").count() == 0
