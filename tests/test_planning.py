"""Jobs around the forecast: totals with a range, unfinished weeks, stale models and purchases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskcast import jobs
from caskcast.operators import fitting
from caskcast.plans import late_lines as late
from caskcast.plans import purchasing as buy
from caskcast.sources import tables
from caskcast.sources.schemas import INVOICE_LINES, PRODUCTS
from oracle import assert_same_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def few_stores(spark, odd_dir):
    """All lines of some stores, so that their models are quickly fitted."""
    lines = tables.invoice_lines(spark, odd_dir)
    stores = [r[0] for r in lines.where("store_number <> '4417'").groupBy("store_number").count()
              .orderBy(F.desc("count"), "store_number").limit(2).collect()]
    return (lines.where(F.col("store_number").isin([*stores, "4417"])), tables.name_exclusions(spark, odd_dir),
            tables.holiday_calendar(spark, odd_dir))


# ---------------------------------------------------------------- totals

def response_of_sum(ar, ma, d, horizon):
    """Variance of the summed forecast error for unit innovations, by running each shock through the model."""
    total = np.zeros(horizon)
    for shock in range(horizon):
        e = np.zeros(horizon)
        e[shock] = 1
        u = np.zeros(horizon)
        for t in range(horizon):
            u[t] = e[t] + sum(m * e[t - 1 - j] for j, m in enumerate(ma) if t > j) + sum(a * u[t - 1 - i] for i, a in enumerate(ar) if t > i)
        for _ in range(d):
            u = np.cumsum(u)
        total[shock] = u.sum()
    return float(total @ total)


def test_error_of_a_sum_follows_the_model(spark):
    models = [(0, [], [], 4.0), (1, [], [], 1.0), (0, [0.6], [0.3], 2.0), (2, [0.2, -0.5], [0.4, 0.1, -0.3], 1.5)]
    df = spark.createDataFrame(models, "d int, ar array<double>, ma array<double>, sigma2 double").coalesce(1)
    for horizon in (1, 2, 12):
        found = [r[0] ** 2 for r in df.select(fitting.total_standard_error(horizon)).collect()]
        assert found == pytest.approx([s * response_of_sum(ar, ma, d, horizon) for d, ar, ma, s in models])
    assert found[:2] == pytest.approx([12 * 4.0, 650.0])


# ---------------------------------------------------------------- unfinished weeks

def test_recent_weeks_match_reference_sql(spark, odd_dir):
    assert_same_rows(jobs.complete_recent_weeks(spark, odd_dir), odd_dir, late.COMPLETE_RECENT_WEEKS_SQL)


def test_later_lines_change_only_final_sales(spark, few_stores):
    lines, exclusions, holidays = few_stores
    then = lines.where(F.col("loaded_at") < F.lit(f"{late.AS_OF} 00:00:00").cast("timestamp"))
    now, before = (late.estimate_recent(late.seen_by_age(x, exclusions)) for x in (lines, then))
    assert rows(now.drop("final_sales")) == rows(before.drop("final_sales"))
    assert before.where("final_sales <> seen_sales").count() == 0


# ---------------------------------------------------------------- stale models


def line(number, loaded, category, sales, **more):
    """A made-up invoice line of store 1."""
    values = {"invoice_line_id": number, "loaded_at": dt.datetime(2024, loaded, 1), "date": dt.date(2024, 3, 5),
              "store_number": "1", "store_name": "A", "category_name": category, "item_number": 7,
              "sale_dollars": sales, "bottles_sold": 2, **more}
    return tuple(values.get(f) for f in INVOICE_LINES.names)


# ---------------------------------------------------------------- purchases

def test_purchase_plan_by_hand(spark):
    data = [line("a", 4, "Gin ", D(30)), line("a", 4, "Gin ", D(30)), line("b", 4, "GIN", D(10), item_number=8, bottles_sold=1),
            line("c", 4, "GIN", D(0), item_number=9), line("d", 4, "GIN", D(9), date=dt.date(2023, 3, 1)),
            line("e", 4, "RUM", D(5))]
    catalog = [(7, "x", "GIN", None, 4, 750, D(1), D(2))]
    published = spark.createDataFrame([("1", "GIN", 100.0), ("1", "GIN", 60.0), ("1", "RUM", -3.0), ("1", "VODKA", 9.0)],
                                      "store_number string, category_name string, predicted_sales double")
    totals, mix = buy.forecast_totals(published), buy.item_mix(spark.createDataFrame(data, INVOICE_LINES))
    plan = buy.purchase_plan(totals, mix, spark.createDataFrame(catalog, PRODUCTS))
    # 160 dollars of gin: 120 for item 7 at 15 a bottle are exactly two cases of four.
    assert rows(plan) == [("1", "GIN", 7, 160.0, 0.75, 15.0, 8.0, 2), ("1", "GIN", 8, 160.0, 0.25, 10.0, 4.0, None),
                          ("1", "RUM", 7, 0.0, 1.0, 2.5, 0.0, 0)]
    assert rows(buy.series_without_items(totals, mix)) == [("1", "VODKA", 9.0)]


# ---------------------------------------------------------------- one model of all series


def test_pooled_model_is_about_as_good_as_recent_means(spark, odd_dir):
    result = jobs.pooled_series_forecast(spark, odd_dir)
    ours, plain, lost = result.selectExpr("sqrt(avg(pow(forecast_value - actual_sales, 2)))", "sqrt(avg(pow(recent_mean - actual_sales, 2)))",
                                          "count_if(forecast_value IS NULL OR isnan(forecast_value))").first()
    assert ours <= 1.05 * plain and lost == 0
