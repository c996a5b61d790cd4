import pytest

from shoplake.plans.forecast import SPANS, TRIALS, demand_forecast, forecast_units

MONTHS = max(SPANS) + TRIALS


def history(spark, products):
    return spark.createDataFrame([(i, *units) for i, units in enumerate(products)], ["product_id", *[f"ago_{i}" for i in range(MONTHS)]])


def test_steady_change_is_best_followed_by_the_last_month(spark):
    rising = [100 - 5 * i for i in range(MONTHS)]
    assert [r["forecast_units"] for r in forecast_units(history(spark, [rising])).collect()] == [100.0]


def test_noise_around_a_level_is_averaged_over_a_year(spark):
    noisy = [10 if i % 2 else 30 for i in range(MONTHS)]
    shifted = [30 if i % 2 else 10 for i in range(MONTHS)]
    found = [r["forecast_units"] for r in forecast_units(history(spark, [noisy, shifted])).collect()]
    assert found == [20.0, 20.0]


def test_returns_never_make_a_forecast_negative(spark):
    assert forecast_units(history(spark, [[-4] * MONTHS])).first()["forecast_units"] == 0.0


def test_no_products_give_no_rows(spark):
    empty = history(spark, [[0] * MONTHS]).filter("product_id < 0")
    assert forecast_units(empty).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_comes_near_the_actual_units(spark, data_root, folder):
    rows = demand_forecast(spark, f"{data_root}/{folder}").collect()
    missed = sum(abs(r["forecast_units"] - r["actual_units"]) for r in rows)
    assert rows and missed <= 1.25 * sum(abs(r["last_month_units"] - r["actual_units"]) for r in rows)
