"""Events in the history of a series, and what adjusting for them does."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskcast.operators import events
from caskcast.plans import adjusted_history as adj

WEEKS, SERIES, NOISE = 405, 400, 20.0
HOLIDAY = np.isin(np.arange(WEEKS) % 52, [0, 26, 46, 51])


def made_up_histories(seed):
    return np.random.default_rng(seed), np.random.default_rng(seed + 1).normal(500, NOISE, (SERIES, WEEKS))


def test_noise_alone_and_equal_holidays_are_rarely_events():
    _, histories = made_up_histories(1)
    for rise in (0, 3 * NOISE, 30 * NOISE):
        assert sum(bool(events.find_events(y + rise * HOLIDAY, HOLIDAY)) for y in histories) <= SERIES / 10


@pytest.mark.parametrize(("sign", "kind"), [(1, "spike"), (-1, "dip")])
def test_single_odd_weeks_are_found_wherever_they_stand(sign, kind):
    rng, histories = made_up_histories(3)
    hits = 0
    for i, y in enumerate(histories):
        at = [0, WEEKS - 1, 46][i] if i < 3 else int(rng.integers(WEEKS))
        y[at] += sign * 10 * NOISE
        hits += any((k, what) == (at, kind) and abs(effect - sign * 10 * NOISE) <= 5 * NOISE for k, what, effect in events.find_events(y, HOLIDAY))
    assert hits >= 0.95 * SERIES


def test_lasting_shifts_are_found_up_to_a_year_from_either_end():
    rng, histories = made_up_histories(5)
    hits = 0
    for i, y in enumerate(histories):
        at = [52, WEEKS - 52][i % 2] if i < 100 else int(rng.integers(52, WEEKS - 51))
        size = 5 * NOISE * (-1) ** i
        y[at:] += size
        hits += any(what == "level_shift" and abs(k - at) <= 1 and abs(effect - size) <= NOISE for k, what, effect in events.find_events(y, HOLIDAY))
    assert hits >= 0.95 * SERIES


def test_short_constant_and_sparse_series():
    none = np.zeros(0)
    assert events.find_events(none, none.astype(bool)) == []
    assert events.find_events(np.full(WEEKS, 7.0), HOLIDAY) == []
    assert events.find_events(np.array([1.0, 2, 1]), np.zeros(3, bool)) == []
    sparse = np.where(np.arange(WEEKS) % 7 == 3, 100.0, 0.0)
    assert events.find_events(sparse, HOLIDAY) == []
    sparse[200] = 5000
    assert [(k, kind) for k, kind, _ in events.find_events(sparse, HOLIDAY)] == [(200, "spike")]


def test_adjusted_history_has_one_level_and_no_spike(spark):
    _, histories = made_up_histories(7)
    first, (bulk, moved) = dt.date(2017, 1, 2), histories[:2]
    bulk[100] += 5000
    moved[:200] -= 300
    panel = spark.createDataFrame(
        [(first + dt.timedelta(weeks=k), store, "GIN", float(y[k]), int(HOLIDAY[k])) for store, y in (("1", bulk), ("2", moved), ("3", histories[2])) for k in range(WEEKS)],
        "week_start date, store_number string, category_name string, weekly_sales double, has_holiday int"
    ).withColumn("weekly_sales", F.col("weekly_sales").cast("decimal(18,2)"))
    found = adj.history_events(panel)
    assert sorted((r.store_number, r.kind, (r.week_start - first).days // 7) for r in found.collect()) == [("1", "spike", 100), ("2", "level_shift", 200)]
    rows = adj.adjust_history(panel, found).collect()
    assert len(rows) == 3 * WEEKS and rows[0].asDict().keys() == set(panel.columns)
    assert all(abs(float(r.weekly_sales) - 500) < 5 * NOISE for r in rows)
