"""Forecast scores and roll-ups on rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from caskcast.plans import forecasting as fc

WEEKS = [dt.date(2024, 10, 7), dt.date(2024, 10, 14), dt.date(2024, 10, 21)]


@pytest.fixture(scope="module")
def matched(spark):
    rows = [("1", "GIN", 100.0, 110.0, 90.0, 120.0), ("1", "GIN", 0.0, 5.0, 1.0, 9.0),
            ("1", "GIN", -50.0, -60.0, -70.0, -50.0), ("2", "GIN", 0.0, 3.0, 0.0, 6.0), ("1", "RUM", 0.0, 0.0, 0.0, 0.0)]
    return spark.createDataFrame(rows, "store_number string, category_name string, actual double, forecast_value double, "
                                       "prediction_interval_lower_bound double, prediction_interval_upper_bound double")


def by_series(df):
    return {(r["store_number"], r["category_name"]): r for r in df.collect()}


def test_mape_skips_zero_actuals_and_keeps_the_sign_of_returns(matched):
    rows = fc.evaluate(matched).collect()
    assert tuple(rows[0]) == ("1", "GIN", -5.0, 16.67, 18.33, 3)
    assert [r["mape_pct"] for r in rows[1:]] == [None, None]


def test_bounds_belong_to_the_interval(matched):
    row = by_series(fc.coverage_and_bias(matched))["1", "GIN"]
    assert (row["weeks_evaluated"], row["coverage"]) == (3, pytest.approx(2 / 3))
    assert (row["mean_error"], row["mean_abs_error"]) == (pytest.approx(5 / 3), pytest.approx(25 / 3))


def test_wape_weighs_all_weeks_of_a_category(matched):
    rows = {r["category_name"]: tuple(r)[1:] for r in fc.wape_by_category(matched).collect()}
    assert rows == {"GIN": (2, 18.67, 50.0), "RUM": (1, None, 0.0)}


def test_store_totals_and_tracking(spark):
    published = spark.createDataFrame(
        [(WEEKS[0], "1", "GIN", 10.0, 5.0, 15.0), (WEEKS[0], "1", "RUM", 5.5, 1.0, 9.0), (WEEKS[2], "1", "GIN", 7.0, 5.0, 9.0)],
        "forecast_date date, store_number string, category_name string, predicted_sales double, lower_90 double, upper_90 double")
    totals = {r["forecast_date"]: (r["total_predicted"], r["categories"]) for r in fc.store_totals(published).collect()}
    assert totals == {WEEKS[0]: (15.5, 2), WEEKS[2]: (7.0, 1)}
    actual = spark.createDataFrame([(WEEKS[0], "1", "GIN", 8), (WEEKS[0], "1", "RUM", 0), (WEEKS[2], "1", "GIN", 7)],
                                   "week_start date, store_number string, category_name string, weekly_sales int")
    rows = by_series(fc.tracking(published, actual, WEEKS[0], WEEKS[1]))
    assert {k: (r["inside"], r["abs_pct_error"]) for k, r in rows.items()} == {("1", "GIN"): (True, 25.0), ("1", "RUM"): (False, None)}


def test_best_method_prefers_the_model_in_a_tie(spark):
    keys = "store_number string, category_name string"
    weekly = spark.createDataFrame([(s, "GIN", WEEKS[0], 100) for s in "123"], keys + ", week_start date, weekly_sales int")

    def forecasts(values):
        return spark.createDataFrame([(s, "GIN", WEEKS[0], v) for s, v in values.items()], keys + ", forecast_date date, forecast_value double")

    model = spark.createDataFrame([("1", "GIN", 10.0), ("2", "GIN", 30.0)], keys + ", mape_pct double")
    rows = by_series(fc.baseline_comparison(model, weekly, forecasts({"1": 110.0, "2": 80.0, "3": 150.0}), forecasts({"1": 90.0, "2": 90.0})))
    assert {k[0]: tuple(r)[2:] for k, r in rows.items()} == {
        "1": (10.0, 10.0, 10.0, "model"), "2": (30.0, 20.0, 10.0, "seasonal_naive"), "3": (None, 50.0, None, "random_walk")}


def test_series_without_models_counts_lines_after_the_cutoff(spark):
    lines = spark.createDataFrame(
        [("1", "GIN", WEEKS[1], 3), ("2", "GIN", WEEKS[0], 4), ("2", "GIN", WEEKS[1], 5), ("2", "GIN", WEEKS[2], None),
         ("3", "GIN", WEEKS[0], 6), (None, "GIN", WEEKS[2], 7)],
        "store_number string, category_name string, date date, sale_dollars int")
    rows = fc.series_without_models(lines, lines.where("store_number = '1'"), WEEKS[0]).collect()
    assert [tuple(r) for r in rows] == [("2", "GIN", WEEKS[1], 2, 5)]
