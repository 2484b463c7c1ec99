"""Named holidays and the yearly cycle, on made-up series whose course is known."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskcast.functions.calendar import holiday_week_indicators, weekly_calendar_flags
from caskcast.operators import fitting
from caskcast.plans import forecasting as fc
from caskcast.plans import holiday_models as hol
from caskcast.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    """Weekly rows, saved-like models and forecasts of four series: see ``sales``."""
    holidays = tables.holiday_calendar(spark, small_dir)
    names = hol.trained_holidays(holidays)
    lift = {n: 15.0 + 5 * i for i, n in enumerate(names)}
    weeks = {}
    for r in holiday_week_indicators(spark, holidays).collect():
        weeks.setdefault(r["week_start"], []).append(r["holiday_name"])
    rng = np.random.default_rng(2)
    walk, data = 1000.0, []
    for f in weekly_calendar_flags(spark, holidays, "2017-01-02", "2024-12-30").orderBy("week_start").collect():
        day, extra = f["week_start"], sum(lift[n] for n in weeks.get(f["week_start"], []))
        walk += rng.normal(0, 20)
        angle = 2 * math.pi * (day - dt.date(2017, 1, 1)).days / 365.25
        sales = {"holidays": 200 + extra, "cycle": 500 + 120 * math.sin(angle + 1), "walk": walk + extra + 40 * f["has_payday"],
                 "noise": 300 + extra + rng.normal(0, 10)}
        data += [(day, "1", name, round(float(value), 2), f["has_holiday"], f["has_payday"]) for name, value in sales.items()]
    weekly = hol.with_terms(spark.createDataFrame(
        data, "week_start date, store_number string, category_name string, weekly_sales double, has_holiday int, has_payday int"),
        holidays, names)
    rows = fc.window(weekly, fc.HOLDOUT_START, hol.LAST_FORECAST)
    models = {fit: spark.createDataFrame(m.collect(), m.schema) for fit, terms in hol.fit_terms(names).items()
              for m in [fc.train(weekly, hol.FIRST_WEEK, regressors=terms)]}
    forecasts = {fit: fc.forecast_from_models(m, rows, regressors=hol.fit_terms(names)[fit]) for fit, m in models.items()}
    return holidays, names, weekly, rows, models, forecasts


def test_each_fit_learns_what_its_terms_can_say(fitted):
    _, names, weekly, _, _, forecasts = fitted
    got = {r["category_name"]: r for r in hol.compare_fits(weekly, forecasts, names).collect()}
    assert got["holidays"]["mape_holidays"] < 1 and got["cycle"]["mape_seasonal"] < 1
    assert got["holidays"]["mape_flags"] > 1 and got["cycle"]["mape_holidays"] > got["cycle"]["mape_seasonal"]
    assert got["noise"]["holiday_terms"] == sorted(names) and len(names) > 8
    actual = weekly.where("category_name = 'noise' AND week_start BETWEEN '2024-10-07' AND '2024-12-23'").agg(F.avg("weekly_sales")).first()[0]
    assert got["noise"]["avg_actual_sales"] == pytest.approx(actual)


def test_parts_add_up_to_the_forecast_also_of_differenced_series(fitted):
    holidays, names, _, rows, models, forecasts = fitted
    assert models["holidays"].where("category_name = 'walk'").first()["d"] > 0
    parts = hol.explain(models["holidays"], rows, holidays, names).collect()
    expected = {(r["category_name"], r["forecast_timestamp"].date()): r["forecast_value"] for r in forecasts["holidays"].collect()}
    assert len(parts) == len(expected) == 48
    for r in parts:
        assert r["forecast_value"] == pytest.approx(expected[r["category_name"], r["forecast_date"]])
        assert r["baseline"] + r["holiday_effect"] + r["payday_effect"] == pytest.approx(r["forecast_value"], rel=1e-6)
        assert r["holidays"] or r["holiday_effect"] == 0
    thanksgiving = next(r for r in parts if r["category_name"] == "holidays" and "thanksgiving" in r["holidays"])
    assert thanksgiving["holiday_effect"] == pytest.approx(15 + 5 * names.index("thanksgiving"), abs=0.1)


def test_a_missing_term_is_named(fitted):
    _, names, _, rows, models, _ = fitted
    terms = [t for t in hol.fit_terms(names)["holidays"] if t != "hol_thanksgiving"]
    with pytest.raises(Exception, match="hol_thanksgiving"):
        fc.forecast_from_models(models["holidays"], rows, regressors=terms).collect()


def test_a_forecast_needs_only_the_regressors_of_its_model(spark):
    rows = spark.createDataFrame([(["intercept", "a"], [10.0, 2.0], 3, None), (["b"], [5.0], None, 4), ([], [], None, None)],
                                 "terms array<string>, beta array<double>, a int, b int")
    value = fitting.regressor_value("terms", "beta", ["a", "b"])
    assert [r[0] for r in rows.select(value).collect()] == [16.0, 20.0, 0.0]
    for wrong in (rows.withColumn("a", F.lit(None).cast("int")), rows.limit(1).withColumn("terms", F.array(F.lit("intercept"), F.lit("c")))):
        with pytest.raises(Exception, match="no value of regressor"):
            wrong.select(fitting.regressor_value("terms", "beta", ["a", "b"])).collect()
