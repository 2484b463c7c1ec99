"""Estimating jobs against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import numpy as np

from caskcast import jobs
from caskcast.plans import profiling as prof
from caskcast.sources import tables
from conftest import data_root
from oracle import duck


def test_sketched_profile_within_two_percent(spark, odd_dir):
    exact = jobs.profile_sales(spark, odd_dir).collect()[0]
    approx = jobs.approx_profile_sales(spark, odd_dir).collect()[0]
    for col in ("total_stores", "total_categories"):
        assert abs(approx[col] - exact[col]) <= 0.02 * exact[col]
    for col in ("earliest_date", "latest_date", "total_rows", "total_sales_billions"):
        assert approx[col] == exact[col]


def test_sketched_coverage_within_two_percent(spark, odd_dir):
    exact = {(r.category_name, r.year): r for r in jobs.category_year_coverage(spark, odd_dir).collect()}
    approx = {(r.category_name, r.year): r
              for r in jobs.approx_category_year_coverage(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.active_stores - e.active_stores) <= 0.02 * e.active_stores
        assert abs(a.trading_days - e.trading_days) <= 0.02 * e.trading_days
        assert a.annual_sales == e.annual_sales


def test_quantiles_lie_within_the_rank_band(spark, small_dir):
    got = {r.category_name: r for r in jobs.approx_sales_quantiles(spark, small_dir).collect()}
    sums, _ = jobs._sparse(spark, small_dir)
    values = {}
    for r in sums.where("date between date'2017-01-01' and date'2024-12-31' and _sales > 0").collect():
        values.setdefault(r.category_name, []).append(float(r._sales))
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].nonzero_days == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = vals[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got[cat][col] <= hi


def test_heavy_stores_are_exactly_those_above_one_percent(spark, odd_dir):
    got = {r.store_number: r for r in jobs.approx_heavy_stores(spark, odd_dir).collect()}
    exact = duck(odd_dir, prof.APPROX_HEAVY_STORES_SQL)
    assert set(got) == set(exact.store_number)
    for r in exact.itertuples():
        assert abs(got[r.store_number].est_share - r.est_share) <= 0.01 * r.est_share


def test_sampling_is_repeatable_and_close_for_large_categories(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    lines = tables.invoice_lines(spark, data_dir)
    a = sorted((tuple(r) for r in prof.sampled_category_sales(lines, 0.05, seed=3).collect()), key=repr)
    b = sorted((tuple(r) for r in prof.sampled_category_sales(lines, 0.05, seed=3).collect()), key=repr)
    assert a == b
    exact = duck(data_dir, "SELECT category_name, count(*) AS n, "
                           "CAST(coalesce(sum(sale_dollars), 0) AS DOUBLE) AS s "
                           "FROM invoice_lines GROUP BY 1")
    est = {r[0]: r[2] for r in a}
    big = exact[exact.n >= 10000]
    errors = [abs(est[r.category_name] - r.s) / r.s for r in big.itertuples()]
    assert errors and np.mean(np.array(errors) <= 0.10) >= 0.9
