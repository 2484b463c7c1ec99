"""The NumPy ARIMA kernel on series with known answers (no Spark)."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from caskcast.operators import arima, fitting


def calendar_flags(n, seed=0):
    rng = np.random.default_rng(seed)
    holiday = (rng.random(n) < 0.1).astype(float)
    payday = (rng.random(n) < 0.35).astype(float)
    return np.column_stack([holiday, payday])


def test_random_walk_closed_form():
    fit = arima.fit_series(np.array([10, 12, 11, 15, 14.0]), np.zeros((5, 0)), [],
                           order=(0, 1, 0))
    assert fit.status == "ok"
    assert fit.sigma2 == pytest.approx(5.5)
    assert fit.noise_forecast[:4] == pytest.approx([14.0] * 4)
    se = np.array(fit.forecast_se)
    assert se[0] == pytest.approx(np.sqrt(5.5))
    assert se[3] == pytest.approx(np.sqrt(5.5 * 4))
    z = 1.6448536269514722
    assert round(14 - z * se[0], 2) == 10.14 and round(14 + z * se[0], 2) == 17.86
    assert round(14 - z * se[3], 2) == 6.28 and round(14 + z * se[3], 2) == 21.72


def test_exact_regression_recovers_coefficients_and_zero_width():
    x = calendar_flags(405)
    y = 100 + 30 * x[:, 0] + 10 * x[:, 1]
    fit = arima.fit_series(y, x, ["has_holiday", "has_payday"], order=(0, 0, 0))
    assert fit.terms == ["intercept", "has_holiday", "has_payday"]
    assert fit.beta == pytest.approx([100, 30, 10], abs=1e-8)
    assert max(fit.forecast_se) == pytest.approx(0, abs=1e-6)


def simulate_ar1(n, phi, rng, sd=5.0):
    e = rng.normal(0, sd, n)
    out = np.zeros(n)
    for t in range(1, n):
        out[t] = phi * out[t - 1] + e[t]
    return out


def test_ar1_errors_recovered_on_average():
    rng = np.random.default_rng(7)
    x = calendar_flags(405, seed=3)
    phis, cover = [], []
    for _ in range(60):
        noise = simulate_ar1(417, 0.6, rng)
        y = 100 + 30 * np.r_[x[:, 0], x[:12, 0]] + 10 * np.r_[x[:, 1], x[:12, 1]] + noise
        fit = arima.fit_series(y[:405], x, ["has_holiday", "has_payday"], order=(1, 0, 0))
        phis.append(fit.ar[0])
        mean = np.array(fit.noise_forecast) + fit.beta[0] + fit.beta[1] * x[:12, 0] \
            + fit.beta[2] * x[:12, 1]
        se = np.array(fit.forecast_se)
        actual = y[405:]
        cover.append(np.mean(np.abs(actual - mean) <= 1.644854 * se))
    assert np.mean(phis) == pytest.approx(0.6, abs=0.05)
    assert 0.8 <= np.mean(cover) <= 0.97


def test_ma1_recovered_on_average():
    rng = np.random.default_rng(11)
    thetas = []
    for _ in range(60):
        e = rng.normal(0, 1, 406)
        y = 50 + e[1:] + 0.5 * e[:-1]
        fit = arima.fit_series(y, np.zeros((405, 0)), [], order=(0, 0, 1))
        thetas.append(fit.ma[0])
    assert np.mean(thetas) == pytest.approx(0.5, abs=0.05)


def test_auto_order_differences_a_drifting_walk():
    rng = np.random.default_rng(5)
    ds = []
    for _ in range(20):
        y = np.cumsum(rng.normal(2, 3, 405))
        ds.append(arima.fit_series(y, np.zeros((405, 0)), []).d)
    assert np.mean(np.array(ds) >= 1) >= 0.8


def test_auto_fits_are_stationary_invertible_and_finite():
    rng = np.random.default_rng(9)
    x = calendar_flags(405)
    for _ in range(20):
        y = 200 + 40 * x[:, 0] + simulate_ar1(405, 0.4, rng, 20) + rng.normal(0, 10, 405)
        fit = arima.fit_series(y, x, ["has_holiday", "has_payday"])
        assert fit.p + fit.q <= 5 and fit.d <= 2
        assert arima.is_stationary(np.array(fit.ar)) and arima.is_invertible(np.array(fit.ma))
        assert np.all(np.isfinite(fit.noise_forecast)) and np.all(np.diff(fit.forecast_se) >= -1e-9)
        assert len(fit.terms) == len(fit.beta) and fit.sigma2 >= 0


@pytest.mark.parametrize("y, status", [
    (np.zeros(405), "fallback_constant"),
    (np.full(405, 7.5), "fallback_constant"),
    (np.array([3.0, 4.0]), "fallback_short"),
])
def test_degenerate_series_fall_back(y, status):
    fit = arima.fit_series(y, np.zeros((len(y), 2)), ["has_holiday", "has_payday"])
    assert fit.status == status
    assert np.all(np.isfinite(fit.noise_forecast)) and len(fit.noise_forecast) == 12
    assert fit.beta == pytest.approx([float(np.mean(y))])


def test_redundant_regressors_change_nothing():
    rng = np.random.default_rng(2)
    x = calendar_flags(405)
    y = 100 + 30 * x[:, 0] + 10 * x[:, 1] + rng.normal(0, 5, 405)
    base = arima.fit_series(y, x, ["h", "p"], order=(1, 0, 0))
    extra = np.column_stack([x, np.ones(405), x[:, 0]])
    more = arima.fit_series(y, extra, ["h", "p", "const", "h_copy"], order=(1, 0, 0))
    assert more.terms == base.terms
    assert more.noise_forecast == pytest.approx(base.noise_forecast, rel=1e-6, abs=1e-6)
    assert more.beta == pytest.approx(base.beta, rel=1e-6)


def test_ar1_regression_matches_brute_force():
    rng = np.random.default_rng(4)
    x = calendar_flags(200)
    y = 100 + 30 * x[:, 0] + 10 * x[:, 1] + simulate_ar1(200, 0.5, rng)
    coef, phi, sse = arima.fit_ar1_regression(y, x)
    best = np.inf
    for ph in np.linspace(-0.999, 0.999, 20001):
        yt, xt = y[1:] - ph * y[:-1], np.column_stack([np.ones(200), x])
        xt = xt[1:] - ph * xt[:-1]
        r = yt - xt @ np.linalg.lstsq(xt, yt, rcond=None)[0]
        best = min(best, r @ r)
    assert abs(phi) < 1
    assert sse <= best * (1 + 1e-6)


def test_series_fitted_together_get_their_own_models():
    rng = np.random.default_rng(6)
    x = calendar_flags(300)
    y = np.array([100 + 30 * x[:, 0] + simulate_ar1(300, phi, rng) for phi in (0.0, 0.5, -0.6, 0.9)]
                 + [np.cumsum(rng.normal(1, 3, 300)), np.full(300, 4.0), np.where(np.arange(300) == 290, 50.0, 0.0)]
                 + [50 + np.convolve(rng.normal(0, 1, 302), [1, 0.6, 0.3], "valid")])
    together = arima.fit_many(y, x, ["has_holiday", "has_payday"])
    for row, fit in zip(y, together, strict=True):
        alone = arima.fit_series(row, x, ["has_holiday", "has_payday"])
        assert (fit.p, fit.d, fit.q, fit.terms, fit.status) == (alone.p, alone.d, alone.q, alone.terms, alone.status)
        assert fit.noise_forecast == pytest.approx(alone.noise_forecast, rel=1e-4, abs=1e-4)
        assert fit.sigma2 == pytest.approx(alone.sigma2, rel=1e-6)


def test_innovations_solve_the_recursion():
    rng = np.random.default_rng(8)
    u, ar, ma = rng.normal(0, 1, (3, 50)), np.array([[0.5, 0.2], [0.4, 0], [0, 0]]), np.array([[0.6, -0.2, 0.1], [0, 0, 0], [-0.9, 0, 0]])
    p = np.array([2, 1, 0])
    got = arima.innovations(u, ar, ma, p)
    for s in range(3):
        e = np.zeros(50)
        for t in range(p[s], 50):
            e[t] = (u[s, t] - sum(ar[s, i] * u[s, t - i - 1] for i in range(p[s]))
                    - sum(ma[s, j] * e[t - j - 1] for j in range(min(t, 3))))
        assert got[s] == pytest.approx(e, abs=1e-12)


def test_sorted_rows_are_cut_between_series():
    keys = pa.array(["a"] * 3 + [None] * 4 + ["b"] * 5)
    batches = [pa.record_batch({"k": keys[i:i + 2]}) for i in range(0, 12, 2)]
    cut = [[rows["k"].to_pylist()[s] for s in starts] for rows, starts in fitting.whole_series(iter(batches), ["k"], 4)]
    assert sum(cut, []) == ["a", None, "b"] and len(cut) > 1


def test_a_fit_does_not_depend_on_the_series_beside_it():
    rng = np.random.default_rng(5)
    x = calendar_flags(150)
    y = np.array([simulate_ar1(150, phi, rng) + 3 * x[:, 1] for phi in np.linspace(-0.8, 0.95, 40)])
    together = arima.fit_many(y, x, ["h", "p"])
    parts = [fit for i in range(0, 40, 7) for fit in arima.fit_many(y[i:i + 7], x, ["h", "p"])]
    assert together == parts


def test_packed_series_become_their_rows_again():
    weeks = [[{"t": t, "y": float(t)} for t in range(n)] for n in (3, 1, 2)]
    batch = pa.record_batch({"k": ["a", None, "b"], "packed": weeks})
    rows = pa.Table.from_batches(fitting.unpacked(iter([batch[:1], batch[1:]]), ["k"], "packed"))
    assert rows.to_pydict() == {"k": ["a"] * 3 + [None] + ["b"] * 2, "t": [0, 1, 2, 0, 0, 1], "y": [0, 1, 2, 0, 0, 1]}


def test_order_search_needs_little_more_memory_for_more_series():
    u = np.random.default_rng(4).normal(0, 1, (6 * arima.BLOCK, 120))
    peaks = []
    for rows in (u[:arima.BLOCK], u):
        tracemalloc.start()
        found = arima.hannan_rissanen(rows, 1, [(0, 0), (1, 0), (0, 1)], 2)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert [len(part) for part in found] == [len(u)] * 4 and peaks[1] < 2 * peaks[0]


def test_ar1_regressions_fitted_together_match_each_alone():
    rng = np.random.default_rng(3)
    x = calendar_flags(150)
    y = np.array([1e6 + 20 * x[:, 1] + simulate_ar1(150, phi, rng) for phi in (-0.7, 0.0, 0.4, 0.95)])
    for row, (coef, phi, sse) in zip(y, arima.fit_ar1_many(y, x), strict=True):
        alone = arima.fit_ar1_regression(row, x)
        assert phi == pytest.approx(alone[1], abs=1e-6) and sse == pytest.approx(alone[2], rel=1e-9)
        assert coef == pytest.approx(alone[0], rel=1e-6)
