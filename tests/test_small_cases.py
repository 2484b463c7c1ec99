"""Hand-built inputs with known results for staging, daily, weekly and scoring steps.

All store names, amounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caskcast.functions import calendar as cal
from caskcast.operators import fitting
from caskcast.plans import features as feat
from caskcast.plans import forecasting as fc
from caskcast.sources import schemas

D = dt.date


def lines_df(spark, rows):
    """Rows of (date, store, name, category, bottles, dollars, litres) as invoice lines."""
    full = []
    for i, (date, store, name, cat, bottles, dollars, liters) in enumerate(rows):
        full.append((f"INV-{i:011d}", date, store, name, None, None, cat, 1, "ITEM", 750,
                     Decimal("1.00"), bottles, None if dollars is None else Decimal(dollars),
                     None if liters is None else Decimal(liters), 1,
                     dt.datetime(2021, 8, 1, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(full, schemas.INVOICE_LINES)


DIRTY = [
    (D(2021, 6, 28), "A", "Alpha old", "X", 2, "20.00", "1.50"),
    (D(2021, 6, 28), "A", "Alpha", "X", 1, "10.50", "0.75"),
    (D(2021, 7, 1), "A", None, "X", 1, "5.00", "0.75"),
    (D(2021, 7, 4), "A", "Alpha", "X", 4, "40.00", "3.00"),
    (D(2021, 7, 6), "A", "Alpha", "X", 1, "7.00", "0.75"),
    (D(2021, 7, 6), "A", "Alpha", "X", -1, "-7.00", "-0.75"),
    (D(2021, 7, 2), "B", "Beta typo", "X", 9, "99.00", "6.75"),
    (D(2021, 7, 2), "B", None, "X", 1, "11.00", "0.75"),
    (D(2021, 7, 7), "B", "Beta", "Y", 3, None, "2.25"),
    (D(2021, 7, 8), "B", "Beta", "Y", 2, "12.25", "1.50"),
    (D(2021, 7, 8), "C", "Gamma", "X", 1, "1.00", "0.75"),
    (D(2020, 12, 31), "A", "Alpha", "X", 1, "1.00", "0.75"),
]

CONFIG = feat.FeatureConfig(first_year=2021, last_year=2021, stores=("A", "B"),
                            categories=("X", "Y"), spine_start=D(2021, 6, 28),
                            spine_end=D(2021, 7, 11))


@pytest.fixture(scope="module")
def dirty(spark):
    lines = lines_df(spark, DIRTY)
    directory = spark.createDataFrame(
        [("A", "Alpha", "T", "C", D(2000, 1, 1), None), ("B", "Beta", "T", "C", D(2000, 1, 1), None)],
        schemas.STORE_DIRECTORY)
    exclusions = spark.createDataFrame([("B", "Beta typo", None, None)], schemas.NAME_EXCLUSIONS)
    holidays = spark.createDataFrame([(D(2021, 7, 5), "US", "independence_day", True)],
                                     schemas.HOLIDAY_CALENDAR)
    return lines, directory, exclusions, holidays


def test_dirty_sales_daily_and_weekly(dirty):
    lines, directory, exclusions, holidays = dirty
    staged = feat.stage(lines, CONFIG)
    assert staged.count() == 10
    assert feat.daily_sums(feat.clean_lines(staged, exclusions)).count() == 6
    daily = feat.build_daily(staged, directory, exclusions, holidays, CONFIG)
    assert daily.count() == 28
    assert daily.columns == feat.DAILY_COLUMNS
    audit = {(r.store_number, r.category_name): r.zero_sales_days
             for r in feat.audit_daily(daily).collect()}
    assert audit == {("A", "X"): 11, ("B", "Y"): 13}
    sparse = feat.audit_sums(feat.named_sums(staged, directory, exclusions, CONFIG), *CONFIG.spine)
    assert sorted(map(tuple, sparse.collect())) == sorted(map(tuple, feat.audit_daily(daily).collect()))
    names = {r.store_number: r.store_name for r in daily.select("store_number", "store_name").distinct().collect()}
    assert names == {"A": "Alpha", "B": "Beta"}
    weekly = {(r.store_number, r.category_name, r.week_start): r
              for r in feat.weekly_rollup(daily).collect()}
    expected = {
        ("A", "X", D(2021, 6, 28)): (Decimal("75.50"), 0, 1),
        ("A", "X", D(2021, 7, 5)): (Decimal("0.00"), 1, 0),
        ("B", "Y", D(2021, 6, 28)): (Decimal("0.00"), 0, 1),
        ("B", "Y", D(2021, 7, 5)): (Decimal("12.25"), 1, 0),
    }
    assert {k: (v.weekly_sales, v.has_holiday, v.has_payday) for k, v in weekly.items()} == expected
    direct = {(r.store_number, r.category_name, r.week_start):
              (r.weekly_sales, r.has_holiday, r.has_payday, r.days_in_week)
              for r in feat.weekly_direct(staged, exclusions, holidays, CONFIG).collect()}
    assert direct == {k: (v.weekly_sales, v.has_holiday, v.has_payday, v.days_in_week)
                      for k, v in weekly.items()}


def test_future_week_flags(spark):
    holidays = spark.createDataFrame(
        [(D(2025, 1, 20), "US", "mlk_day", False), (D(2025, 2, 17), "US", "presidents_day", False),
         (D(2025, 3, 17), "US", "st_patricks_day", False), (D(2025, 3, 17), "US", "st_patricks_day", False)],
        schemas.HOLIDAY_CALENDAR)
    rows = {r.week_start: (r.has_holiday, r.has_payday)
            for r in cal.future_week_flags(spark, holidays, "2025-01-06", "2025-03-31").collect()}
    assert len(rows) == 13
    assert {d for d, (h, _) in rows.items() if h} == {D(2025, 1, 20), D(2025, 2, 17), D(2025, 3, 17)}
    assert all(p == 0 for _, p in rows.values())
    weeks = {r.week_start: r.has_payday for r in cal.weekly_calendar_flags(
        spark, holidays, "2025-01-06", "2025-03-31").collect()}
    assert {d for d, p in weeks.items() if p} == {D(2025, 1, 13), D(2025, 1, 27), D(2025, 2, 10),
                                                  D(2025, 2, 24), D(2025, 3, 10), D(2025, 3, 31)}


@pytest.mark.parametrize("actual, predicted, expected", [
    ([100, 200, 0, 50], [110, 150, 30, 50], (11.67, 87.5, 85.0, 4)),
    ([0, 0], [5, 7], (None, 0.0, 6.0, 2)),
    ([100, -50], [90, -40], (-5.0, 25.0, 25.0, 2)),
])
def test_mape_cases(spark, actual, predicted, expected):
    rows = [("S", "C", float(a), float(p)) for a, p in zip(actual, predicted)]
    matched = spark.createDataFrame(rows, "store_number string, category_name string, "
                                          "actual double, forecast_value double")
    r = fc.evaluate(matched).collect()[0]
    assert (r.mape_pct, r.avg_actual_sales, r.avg_predicted_sales, r.weeks_evaluated) == expected


def weekly_frame(spark, values, start=D(2024, 9, 2)):
    rows = [(start + dt.timedelta(days=7 * i), "S", "C", Decimal(str(v)), 0, 0, 7)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "week_start date, store_number string, category_name string, "
                                       "weekly_sales decimal(18,2), has_holiday int, has_payday int, "
                                       "days_in_week int")


def test_random_walk_baseline_and_fitted_model_agree(spark):
    weekly = weekly_frame(spark, [10, 12, 11, 15, 14])
    rw = {r.step: r for r in fc.random_walk(weekly, "2024-09-02", "2024-09-30").collect()}
    assert rw[1].forecast_value == 14 and rw[1].forecast_date == D(2024, 10, 7)
    assert (round(rw[1].lower_90, 2), round(rw[1].upper_90, 2)) == (10.14, 17.86)
    assert (round(rw[4].lower_90, 2), round(rw[4].upper_90, 2)) == (6.28, 21.72)
    models = fitting.fit_models(weekly, ["store_number", "category_name"], "week_start",
                                "weekly_sales", [], order=(0, 1, 0))
    assert models.collect()[0].sigma2 == pytest.approx(5.5)
    future = spark.createDataFrame([(D(2024, 9, 30) + dt.timedelta(days=7 * h), "S", "C")
                                    for h in range(1, 13)],
                                   "week_start date, store_number string, category_name string")
    out = {r.forecast_timestamp.date(): r for r in
           fitting.forecast(models, future, ["store_number", "category_name"], []).collect()}
    step4 = out[D(2024, 10, 28)]
    assert step4.forecast_value == pytest.approx(14)
    assert step4.prediction_interval_lower_bound == pytest.approx(rw[4].lower_90)
    assert step4.standard_error == pytest.approx(rw[4].standard_error)


def test_missing_regressor_week_names_series_and_week(spark):
    weekly = weekly_frame(spark, [10, 12, 11, 15, 14])
    models = fitting.fit_models(weekly, ["store_number", "category_name"], "week_start",
                                "weekly_sales", ["has_holiday"], order=(0, 1, 0))
    future = spark.createDataFrame([(D(2024, 10, 7), "S", "C", 0)],
                                   "week_start date, store_number string, category_name string, "
                                   "has_holiday int")
    with pytest.raises(ValueError, match=r"\('S', 'C'\) week 2024-10-14"):
        fitting.forecast(models, future, ["store_number", "category_name"], ["has_holiday"],
                         horizon=2)
    with pytest.raises(ValueError, match="exceeds the stored horizon"):
        fitting.forecast(models, future, ["store_number", "category_name"], ["has_holiday"],
                         horizon=13)


def test_calendar_regression_matches_least_squares(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    rows = []
    start = D(2017, 1, 2)
    for s in ("S1", "S2"):
        for i in range(60):
            h, p = int(rng.random() < 0.2), int(rng.random() < 0.4)
            y = round(100 + 30 * h + 10 * p + rng.normal(0, 5), 2)
            rows.append((start + dt.timedelta(days=7 * i), s, "C", Decimal(str(y)), h, p, 7))
    weekly = spark.createDataFrame(rows, "week_start date, store_number string, category_name string, "
                                         "weekly_sales decimal(18,2), has_holiday int, has_payday int, "
                                         "days_in_week int")
    got = {r.store_number: r for r in fc.calendar_regression(weekly, start, "2024-09-30").collect()}
    for s in ("S1", "S2"):
        sub = [r for r in rows if r[1] == s]
        x = np.array([[1, r[4], r[5]] for r in sub], float)
        y = np.array([float(r[3]) for r in sub])
        beta, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
        g = got[s]
        assert [g.intercept, g.beta_holiday, g.beta_payday] == pytest.approx(beta, rel=1e-9)
        assert g.sigma2 == pytest.approx(rss[0] / (len(sub) - 3), rel=1e-9)
        assert g.n_obs == len(sub)


def test_reversed_ranges_are_rejected(spark):
    from caskcast.functions.dates import date_spine
    with pytest.raises(ValueError):
        date_spine(spark, "2024-01-02", "2024-01-01")


def test_holiday_indicators_capture_a_thanksgiving_lift(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    holidays = spark.createDataFrame(
        [(D(y, 11, d), "US", "thanksgiving", False)
         for y, d in ((2017, 23), (2018, 22), (2019, 28), (2020, 26), (2021, 25), (2022, 24),
                      (2023, 23), (2024, 28))]
        + [(D(y, 12, 25), "US", "christmas_day", False) for y in range(2017, 2025)],
        schemas.HOLIDAY_CALENDAR)
    thanks = {D(y, 11, d) - dt.timedelta(days=D(y, 11, d).weekday())
              for y, d in ((2017, 23), (2018, 22), (2019, 28), (2020, 26), (2021, 25),
                           (2022, 24), (2023, 23), (2024, 28))}
    rows = []
    for i in range(405):
        w = D(2017, 1, 2) + dt.timedelta(days=7 * i)
        lift = 80 if w in thanks else 0
        y = 200 + 20 * np.sin(2 * np.pi * i / 52.18) + lift + rng.normal(0, 3)
        rows.append((w, "S", "C", Decimal(f"{y:.2f}"), 0, 0, 7))
    weekly = spark.createDataFrame(rows, "week_start date, store_number string, category_name string, "
                                         "weekly_sales decimal(18,2), has_holiday int, has_payday int, "
                                         "days_in_week int")
    model = fc.train(weekly, holidays=holidays).collect()[0]
    coef = dict(zip(model.terms, model.beta))
    assert coef["hol_thanksgiving"] == pytest.approx(80, abs=10)
    future = spark.createDataFrame([(D(2024, 9, 30) + dt.timedelta(days=7 * h), "S", "C", 0, 0)
                                    for h in range(1, 13)],
                                   "week_start date, store_number string, category_name string, "
                                   "has_holiday int, has_payday int")
    models = fc.train(weekly, holidays=holidays)
    out = {r.forecast_timestamp.date(): r.forecast_value
           for r in fc.forecast_from_models(models, future, holidays=holidays).collect()}
    assert out[D(2024, 11, 25)] - out[D(2024, 11, 18)] > 40
