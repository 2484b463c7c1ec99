"""Reconciled forecasts against one dense weighted least-squares solve."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from caskcast.plans import reconciliation as rec
from caskcast.session import new_run_root

WEEKS = [dt.date(2025, 1, 6), dt.date(2025, 1, 13)]
SERIES = [("1", "GIN"), ("1", "RUM"), ("2", "GIN"), ("2", "RUM"), ("2", "VODKA"), ("3", "VODKA"), ("4", "GIN")]


def made_up_base(seed, coherent=False):
    rng = np.random.default_rng(seed)
    out = []
    for week in WEEKS:
        values = {("series", s, c): rng.normal(100, 40) for s, c in SERIES}
        for key, place in (("store", 0), ("category", 1)):
            for name in {pair[place] for pair in SERIES}:
                total = sum(v for (_, *pair), v in values.items() if len(pair) == 2 and "" not in pair and pair[place] == name)
                values[(key, name, "") if key == "store" else (key, "", name)] = total + (0 if coherent else rng.normal(0, 30))
        out += [(*key, week, float(value), float(10 ** rng.uniform(-2, 3))) for key, value in values.items()]
    return out


def dense(rows):
    """Values and errors of one week by a single solve over all series."""
    design = np.array([[level == "series" and (s, c) == pair or level == "store" and s == pair[0]
                        or level == "category" and c == pair[1] for pair in SERIES] for level, s, c, *_ in rows], float)
    base, weight = np.array([r[4] for r in rows]), np.array([r[5] for r in rows]) ** -2.0
    covariance = np.linalg.inv(design.T * weight @ design)
    values = design @ covariance @ (design.T * weight) @ base
    return {r[:4]: (v, e) for r, v, e in zip(rows, values, np.sqrt(np.diag(design @ covariance @ design.T)))}


@pytest.mark.parametrize("stores_per_bucket", [1, 256])
def test_equals_a_dense_solve(spark, stores_per_bucket):
    rows = made_up_base(3)
    expected = {}
    for week in WEEKS:
        expected |= dense([r for r in rows if r[3] == week])
    got = rec.reconcile(spark.createDataFrame(rows, rec.BASE_SCHEMA), new_run_root(spark, "rec"),
                        stores_per_bucket=stores_per_bucket).collect()
    assert len(got) == len(rows)
    for r in got:
        value, error = expected[(r["level"], r["store_number"] or "", r["category_name"] or "", r["forecast_date"])]
        assert r["reconciled"] == pytest.approx(value, rel=1e-6, abs=1e-6)
        assert r["upper_90"] - r["lower_90"] == pytest.approx(2 * 1.644854 * error, rel=1e-4, abs=1e-6)
        assert r["upper_90"] - r["lower_90"] <= 2 * 1.644854 * r["base_error"] * (1 + 1e-6)


def test_forecasts_that_add_up_stay(spark):
    base = spark.createDataFrame(made_up_base(5, coherent=True), rec.BASE_SCHEMA)
    for r in rec.reconcile(base, new_run_root(spark, "rec")).collect():
        assert r["reconciled"] == pytest.approx(r["base_forecast"], abs=1e-6)


def test_levels_hold_the_same_sales(spark):
    weekly = spark.createDataFrame([(WEEKS[0], s, c, i, 1, 0) for i, (s, c) in enumerate(SERIES)],
                                   "week_start date, store_number string, category_name string, weekly_sales int, has_holiday int, has_payday int")
    sums = rec.level_panel(weekly).groupBy("level").sum("weekly_sales").collect()
    assert {tuple(r) for r in sums} == {("series", 21), ("store", 21), ("category", 21)}
