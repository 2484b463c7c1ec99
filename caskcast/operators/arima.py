"""Regression with ARIMA errors for many series at once, in NumPy.

    y[t] = x[t] . beta + n[t],   phi(B) (1 - B)^d n[t] = theta(B) e[t]

The fit runs on batches of series inside a Spark job.  It is written for short
series (hundreds of points) of the same weeks: every step of the procedure works on
all series of a batch together, so that NumPy's cost per call is shared.  It must
never raise on odd input: constant and very short series fall back to their mean
and say so.

Order selection follows the usual automatic procedure:

1. ``d`` (at most 2) by repeated KPSS level-stationarity tests on the
   regression residuals (Kwiatkowski, Phillips, Schmidt and Shin, 1992).
2. Every ``(p, q)`` with ``p + q <= max_order`` is estimated by two-stage
   least squares (Hannan and Rissanen, 1982) on one common sample, and
   non-stationary or non-invertible candidates are rejected.
3. The candidate with the lowest AICc wins, ties going to fewer terms and
   then to fewer AR terms (Hyndman and Khandakar, 2008).
4. Only the winner is refined by conditional sum of squares with a
   Levenberg-Marquardt search.

Forecasts are computed at fit time for every step up to the horizon: the
noise path ``n[T + h]`` by the ARIMA recursion, and its standard error
``sigma * sqrt(psi_0^2 + ... + psi_{h-1}^2)`` from the psi weights
(Box and Jenkins, 1970).  A forecast is then ``x[T + h] . beta`` plus the
stored noise path, which needs no Python at forecast time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

KPSS_CRITICAL_5PCT = 0.463
ROOT_MARGIN = 1.001
#: Rows whose lags or derivatives are held at once; a batch may have many more.
BLOCK = 256


@dataclass
class Fit:
    p: int = 0
    d: int = 0
    q: int = 0
    terms: list[str] = field(default_factory=list)
    beta: list[float] = field(default_factory=list)
    ar: list[float] = field(default_factory=list)
    ma: list[float] = field(default_factory=list)
    sigma2: float = 0.0
    aicc: float | None = None
    n_obs: int = 0
    status: str = "ok"
    noise_forecast: list[float] = field(default_factory=list)
    forecast_se: list[float] = field(default_factory=list)


# ---------------------------------------------------------------- helpers

def diff(x: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        x = x[1:] - x[:-1]
    return x


def lstsq(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] == 0:
        return np.zeros(0)
    return np.linalg.lstsq(a, b, rcond=None)[0]


def _regress(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of each row of ``y`` on the columns of ``x``."""
    return _combine(y, np.linalg.pinv(x).T) if x.shape[1] else np.zeros((len(y), 0))


def _combine(coefs: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``coefs @ columns``, rounded alike whatever other rows there are.

    A matrix product is rounded by the number of its rows, and a series' model must not
    depend on the series that are fitted beside it.
    """
    return np.einsum("ij,jk->ik", coefs, np.ascontiguousarray(columns))


def independent_columns(x: np.ndarray, names: list[str], tol: float = 1e-9) -> list[int]:
    """Indexes of a maximal set of linearly independent, non-constant-zero columns."""
    keep: list[int] = []
    for j in range(x.shape[1]):
        if not np.any(x[:, j]):
            continue
        trial = keep + [j]
        sub = x[:, trial]
        s = np.linalg.svd(sub, compute_uv=False)
        if s[-1] > tol * max(1.0, s[0]):
            keep = trial
    return keep


def kpss(u: np.ndarray) -> np.ndarray:
    """KPSS level-stationarity statistic of each row, with a Bartlett long-run variance."""
    n = u.shape[1]
    e = u - u.mean(axis=1, keepdims=True)
    s = np.cumsum(e, axis=1)
    lags = int(math.trunc(4.0 * (n / 100.0) ** 0.25))
    lrv = _dot(e, e) / n
    for k in range(1, min(lags, n - 1) + 1):
        lrv += 2.0 * (1.0 - k / (lags + 1.0)) * _dot(e[:, k:], e[:, :-k]) / n
    positive = lrv > 0
    return np.where(positive, _dot(s, s) / (n * n * np.where(positive, lrv, 1.0)), 0.0)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", a, b)


def _roots_outside(coefs: np.ndarray) -> np.ndarray:
    """Per row: whether 1 - c1 z - ... - ck z^k has every root beyond ``ROOT_MARGIN``.

    The coefficients are scaled so that the margin becomes the unit circle, and the
    order is then stepped down one by one: all partial autocorrelations must stay
    within (-1, 1).
    """
    c = coefs * ROOT_MARGIN ** np.arange(1, coefs.shape[1] + 1)
    inside = np.all(np.isfinite(c), axis=1)
    for k in range(c.shape[1], 0, -1):
        last = c[:, k - 1]
        inside = inside & (np.abs(last) < 1)
        last = np.where(inside, last, 0.0)[:, None]
        c = (c[:, :k - 1] + last * c[:, :k - 1][:, ::-1]) / (1 - last * last)
    return inside


def is_stationary(ar: np.ndarray) -> np.ndarray:
    """Whether the AR coefficients, or each row of them, are those of a stationary process."""
    found = _roots_outside(np.atleast_2d(np.asarray(ar, float)))
    return found if np.ndim(ar) > 1 else found[0]


def is_invertible(ma: np.ndarray) -> np.ndarray:
    """Whether the MA coefficients, or each row of them, are those of an invertible process."""
    return is_stationary(-np.asarray(ma, float))


def _unwind_ma(v: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve e[t] = v[t] - sum_j ma[j] e[t - j] for each row, with e = 0 before the first point.

    The series is cut into stretches that run side by side as if nothing came before them.
    What the last values of a stretch add to the next one follows from ``q`` more stretches,
    which hold the answer to a single earlier value of 1.
    """
    rows, n = v.shape
    q = ma.shape[1]
    length = max(q, math.isqrt(n - 1) + 1)
    count = -(-n // length)
    e = np.zeros((length, count + q, rows))
    padded = np.zeros((rows, count * length))
    padded[:, :n] = v
    e[:, :count] = padded.reshape(rows, count, length).transpose(2, 1, 0)
    coef = np.ascontiguousarray(ma.T)
    for j in range(q):
        e[:q - j, count + j] = -coef[j:]
    for t in range(1, length):
        for j in range(1, min(t, q) + 1):
            e[t] -= coef[j - 1] * e[t - j]
    for k in range(1, count):
        for j in range(q):
            e[:, k] += e[:, count + j] * e[length - 1 - j, k - 1]
    return e[:, :count].transpose(2, 1, 0).reshape(rows, -1)[:, :n]


def innovations(u: np.ndarray, ar: np.ndarray, ma: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Conditional residuals e[t], t >= p, of each row of ARMA noise u (earlier e = 0)."""
    v = u.copy()
    for i in range(1, ar.shape[1] + 1):
        has = np.flatnonzero(ar[:, i - 1])
        v[has, i:] -= ar[has, i - 1:i] * u[has, :-i]
    v[np.arange(u.shape[1]) < p[:, None]] = 0.0
    q = np.where(ma != 0, np.arange(1, ma.shape[1] + 1), 0).max(axis=1, initial=0)
    moving = np.argsort(q, kind="stable")[int((q == 0).sum()):]
    for start in range(0, len(moving), 256):  # rows of like order, few enough for the processor's cache
        rows = moving[start:start + 256]
        v[rows] = _unwind_ma(v[rows], ma[rows, :q[rows[-1]]])
    return v


def aicc(sse: np.ndarray, n: int, k: int) -> np.ndarray:
    sse = np.asarray(sse, float)
    if n - k - 1 <= 0:
        return np.where(sse > 0, np.inf, -np.inf)
    fitted = n * np.log(np.where(sse > 0, sse, 1.0) / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1)
    return np.where(sse > 0, fitted, -np.inf)


# ---------------------------------------------------------------- estimation

def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve each system of a stack; singular ones by least squares."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.stack([np.linalg.lstsq(m, c, rcond=None)[0] for m, c in zip(a, b)])


def _regress_on_lags(u: np.ndarray, m: int) -> np.ndarray:
    """Residuals of each row's regression on its own last ``m`` values, 0 for the first ``m``."""
    n = u.shape[1]
    lag = np.stack([u[:, m - i:n - i] for i in range(1, m + 1)], axis=1)
    target = u[:, m:]
    gram = lag @ lag.transpose(0, 2, 1)
    size = np.linalg.eigvalsh(gram)
    sound = size[:, 0] > 1e-9 * size[:, -1]
    coef = np.empty((len(u), m))
    coef[sound] = _solve(gram[sound], (lag[sound] @ target[sound][..., None])[..., 0])
    for i in np.flatnonzero(~sound):  # nearly dependent lags need the exact decomposition
        coef[i] = lstsq(lag[i].T, target[i])
    out = np.zeros_like(u)
    out[:, m:] = target - (coef[:, None, :] @ lag)[:, 0]
    return out


def hannan_rissanen(u: np.ndarray, terms: int, orders: list[tuple[int, int]], max_order: int):
    """The best (p, q) of each row of u by AICc on one common sample.

    Returns p, q and the AR and MA coefficients, padded with zeros to ``max_order``, or None
    when there are too few points.  p is -1 where no order gives a sound model.
    """
    n = u.shape[1]
    m = int(min(max(max_order + 5, round(10 * math.log10(max(n, 10)))), n // 3))
    if m < 1 or n - m - max_order < 8:
        return None
    found = [_best_orders(u[i:i + BLOCK], m, terms, orders, max_order) for i in range(0, len(u), BLOCK)]
    return tuple(np.concatenate(part) for part in zip(*found))


def _best_orders(u: np.ndarray, m: int, terms: int, orders: list[tuple[int, int]], max_order: int):
    """What ``hannan_rissanen`` returns, with first-stage residuals from ``m`` lags."""
    s, n = u.shape
    ehat = _regress_on_lags(u, m)
    t0 = m + max_order
    target = u[:, t0:]
    ne = n - t0
    # One Gram matrix of every lag column serves all candidates.
    lags = np.stack([u[:, t0 - i:n - i] for i in range(1, max_order + 1)]
                    + [ehat[:, t0 - j:n - j] for j in range(1, max_order + 1)], axis=1)
    gram = lags @ lags.transpose(0, 2, 1)
    cross = (lags @ target[..., None])[..., 0]
    tt = _dot(target, target)
    best = np.full(s, np.inf)
    p_best, q_best = np.full(s, -1), np.zeros(s, int)
    coefs = np.zeros((s, 2 * max_order))
    for p, q in sorted(orders, key=lambda o: (o[0] + o[1], o[0])):  # the first of equals wins
        idx = list(range(p)) + [max_order + j for j in range(q)]
        g, c = gram[:, idx][:, :, idx], cross[:, idx]
        coef = _solve(g, c) if idx else c
        sse = tt - 2 * _dot(coef, c) + _dot(coef, (g @ coef[..., None])[..., 0])
        score = np.round(aicc(np.maximum(sse, 0.0), ne, p + q + terms + 1), 9)
        wins = ((score < best) | (p_best < 0)) & is_stationary(coef[:, :p]) & is_invertible(coef[:, p:])
        best[wins], p_best[wins], q_best[wins] = score[wins], p, q
        coefs[wins] = 0.0
        coefs[np.ix_(wins, idx)] = coef[wins]
    return p_best, q_best, coefs[:, :max_order], coefs[:, max_order:]


def css_refine(w: np.ndarray, z: np.ndarray, beta: np.ndarray, ar: np.ndarray, ma: np.ndarray,
               p: np.ndarray, q: np.ndarray, iters: int = 40, rtol: float = 1e-8):
    """Levenberg-Marquardt on each row's conditional sum of squares of (beta, ar, ma).

    ``ar`` and ``ma`` are padded with zeros; each row's own orders are ``p`` and ``q``.  Rows
    leave the search as they converge.
    """
    nb, na = beta.shape[1], ar.shape[1]
    theta = np.concatenate([beta, ar, ma], axis=1)
    free = np.concatenate([np.ones(beta.shape, bool), np.arange(na) < p[:, None],
                           np.arange(ma.shape[1]) < q[:, None]], axis=1)

    def resid(rows: np.ndarray, th: np.ndarray) -> np.ndarray:
        u = w[rows] - _combine(th[:, :nb], z.T)
        return innovations(u, th[:, nb:nb + na], th[:, nb + na:], p[rows])

    def slopes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and approximate Hessian of half the sum of squares."""
        at, i = np.nonzero(free[rows])
        h = 1e-6 * np.maximum(1.0, np.abs(theta[rows[at], i]))
        moved = theta[rows[at]]
        moved[np.arange(len(at)), i] += h
        jac = np.zeros((len(rows), theta.shape[1], w.shape[1]))
        jac[at, i] = (resid(rows[at], moved) - r[rows[at]]) / h[:, None]
        return (jac @ r[rows][..., None])[..., 0], jac @ jac.transpose(0, 2, 1)

    r = resid(np.arange(len(w)), theta)
    sse = _dot(r, r)
    lam = np.full(len(w), 1e-3)
    active = np.arange(len(w))
    diagonal = np.arange(theta.shape[1])
    for _ in range(iters):
        if not len(active):
            break
        parts = [slopes(active[i:i + BLOCK]) for i in range(0, len(active), BLOCK)]
        g, hess = (np.concatenate(part) for part in zip(*parts))
        scale = np.maximum(hess[:, diagonal, diagonal], 1e-12)
        gain = np.zeros(len(active))
        trying = np.arange(len(active))
        for _ in range(8):
            rows = active[trying]
            damped = hess[trying]
            damped[:, diagonal, diagonal] += np.where(free[rows], lam[rows, None] * scale[trying], 1.0)
            cand = theta[rows] + _solve(damped, -g[trying])
            sound = np.flatnonzero(is_stationary(cand[:, nb:nb + na]) & is_invertible(cand[:, nb + na:]))
            rc = resid(rows[sound], cand[sound])
            sc = _dot(rc, rc)
            less = sc < sse[rows[sound]]
            won, better = sound[less], rows[sound[less]]
            gain[trying[won]] = (sse[better] - sc[less]) / np.maximum(sse[better], 1e-300)
            theta[better], r[better], sse[better] = cand[won], rc[less], sc[less]
            lam[better] = np.maximum(lam[better] / 10, 1e-12)
            trying = np.delete(trying, won)
            if not len(trying):
                break
            lam[active[trying]] *= 10
        active = active[np.isin(np.arange(len(active)), trying, invert=True) & (gain >= rtol)]
    return theta[:, :nb], theta[:, nb:nb + na], theta[:, nb + na:], r, sse


# ---------------------------------------------------------------- forecasting

def forecast_path(noise: np.ndarray, resid: np.ndarray, ar: np.ndarray, ma: np.ndarray,
                  d: int, sigma2: float, horizon: int):
    """Noise forecasts n[T+1..T+h] and their standard errors."""
    full = np.r_[1.0, -np.asarray(ar, float)]
    for _ in range(d):
        full = np.convolve(full, [1.0, -1.0])
    phi_star = -full[1:]
    P, q = len(phi_star), len(ma)
    hist = list(noise[-P:]) if P else []
    errs = list(resid[-q:]) if q else []
    if q and len(errs) < q:
        errs = [0.0] * (q - len(errs)) + errs
    if P and len(hist) < P:
        hist = [0.0] * (P - len(hist)) + hist
    path = []
    for h in range(1, horizon + 1):
        val = sum(phi_star[i] * hist[-1 - i] for i in range(P))
        for j in range(h, q + 1):
            val += ma[j - 1] * errs[q - (j - h) - 1]
        path.append(val)
        if P:
            hist.append(val)
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for k in range(1, horizon):
        acc = ma[k - 1] if k <= q else 0.0
        for i in range(1, min(k, P) + 1):
            acc += phi_star[i - 1] * psi[k - i]
        psi[k] = acc
    se = np.sqrt(max(sigma2, 0.0) * np.cumsum(psi ** 2))
    return np.asarray(path, float), se


# ---------------------------------------------------------------- entry points

def _mean_fallback(y: np.ndarray, horizon: int, status: str) -> Fit:
    n = len(y)
    mean = float(y.mean()) if n else 0.0
    var = float(y.var(ddof=1)) if n > 1 else 0.0
    return Fit(terms=["intercept"], beta=[mean], sigma2=var, aicc=None, n_obs=n, status=status,
               noise_forecast=[0.0] * horizon,
               forecast_se=[math.sqrt(var * (1 + 1 / max(n, 1)))] * horizon)


def fit_series(y: np.ndarray, x: np.ndarray, names: list[str], **options) -> Fit:
    """Fit one series; the options are those of ``fit_many``."""
    y = np.asarray(y, float)
    return fit_many(y[None], np.asarray(x, float).reshape(len(y), -1), names, **options)[0]


def fit_many(y: np.ndarray, x: np.ndarray, names: list[str], horizon: int = 12,
             order: tuple[int, int, int] | None = None, max_d: int = 2,
             max_order: int = 5, min_points: int = 16) -> list[Fit]:
    """Fit each row of ``y``; ``x`` holds the regressors of their common weeks (no intercept column)."""
    n = y.shape[1]
    if order is not None:
        needed = order[0] + order[1] + order[2] + x.shape[1] + (1 if order[1] == 0 else 0) + 2
    else:
        needed = min_points
    fits: list[Fit | None] = [None] * len(y)
    open_rows = []
    for i, row in enumerate(y):
        if n == 0 or not np.all(np.isfinite(row)):
            fits[i] = _mean_fallback(row[np.isfinite(row)], horizon, "fallback_invalid")
        elif np.ptp(row) == 0:
            fits[i] = _mean_fallback(row, horizon, "fallback_constant")
            fits[i].sigma2 = 0.0
            fits[i].forecast_se = [0.0] * horizon
        elif n < needed:
            fits[i] = _mean_fallback(row, horizon, "fallback_short")
        else:
            open_rows.append(i)

    # Choose d on regression residuals.
    left = np.array(open_rows, int)
    for d in range(max_d + 1) if order is None else [order[1]]:
        if not len(left):
            break
        w, z = diff(y[left].T, d).T, diff(x, d)
        chosen = np.ones(len(left), bool)
        if order is None and d < max_d:
            zc = np.column_stack([np.ones(w.shape[1]), z]) if d == 0 else z
            u = w - _combine(_regress(zc, w), zc.T) if zc.shape[1] else w - w.mean(axis=1, keepdims=True)
            chosen = (np.ptp(u, axis=1) == 0) | (kpss(u) <= KPSS_CRITICAL_5PCT)
        rows = left[chosen]
        if len(rows):
            for i, fit in zip(rows, _fit_differenced(y[rows], w[chosen], x, z, names, d, horizon, order, max_order)):
                fits[i] = fit
        left = left[~chosen]
    return fits


def _fit_differenced(y: np.ndarray, w: np.ndarray, x: np.ndarray, z: np.ndarray, names: list[str], d: int,
                     horizon: int, order: tuple[int, int, int] | None, max_order: int) -> list[Fit]:
    """Fit the rows of ``y`` that are differenced ``d`` times to ``w``, as the regressors ``x`` are to ``z``."""
    s, n = y.shape
    all_names = list(names)
    if d == 0:
        x = z = np.column_stack([np.ones(n), x])
        all_names = ["intercept"] + all_names
    keep = independent_columns(z, all_names)
    x, z = x[:, keep], z[:, keep]
    terms = [all_names[i] for i in keep]
    beta = _regress(z, w)
    u = w - _combine(beta, z.T)

    if order is not None:
        orders, max_order = [(order[0], order[2])], max(order[0] + order[2], 1)
    else:
        orders = [(p, q) for p in range(max_order + 1) for q in range(max_order + 1 - p)]
    found = hannan_rissanen(u, z.shape[1], orders, max_order)
    if found is None and order is None:  # too few weeks to compare orders
        return [_mean_fallback(row, horizon, "fallback_short") for row in y]
    p, q, ar, ma = found or (np.full(s, -1), np.zeros(s, int), np.zeros((s, max_order)), np.zeros((s, max_order)))
    if order is not None:
        p, q = np.full(s, order[0]), np.full(s, order[2])

    beta, ar, ma, resid, sse = css_refine(w, z, beta, ar, ma, p, q)
    ne = w.shape[1] - p
    k = len(keep) + p + q
    sigma2 = sse / np.maximum(ne - k, 1)
    noise = y - _combine(beta, x.T)
    fits = []
    for i in range(s):
        a, m = ar[i, :p[i]].tolist(), ma[i, :q[i]].tolist()
        path, se = forecast_path(noise[i], resid[i, p[i]:], a, m, d, float(sigma2[i]), horizon)
        if not (np.all(np.isfinite(path)) and np.all(np.isfinite(se))):
            fits.append(_mean_fallback(y[i], horizon, "fallback_unstable"))
            continue
        fits.append(Fit(p=int(p[i]), d=d, q=int(q[i]), terms=terms, beta=beta[i].tolist(), ar=a, ma=m,
                        sigma2=float(sigma2[i]), aicc=float(aicc(sse[i], ne[i], k[i] + 1)), n_obs=n, status="ok",
                        noise_forecast=path.tolist(), forecast_se=se.tolist()))
    return fits


def fit_ar1_regression(y: np.ndarray, x: np.ndarray, grid: int = 400, tol: float = 1e-12):
    """Regression with AR(1) errors for one series; see ``fit_ar1_many``."""
    y = np.asarray(y, float)
    return fit_ar1_many(y[None], np.asarray(x, float).reshape(len(y), -1), grid, tol)[0]


def fit_ar1_many(y: np.ndarray, x: np.ndarray, grid: int = 400, tol: float = 1e-12):
    """Regression with AR(1) errors of each row by exact concentrated conditional least squares.

    For fixed phi the CSS problem is linear in the coefficients, so the
    concentrated sum of squares S(phi) is scanned on a grid over (-1, 1) and
    the best cell refined by golden-section search.  S(phi) comes from sums of
    products that are taken once, of the residuals of the plain regression, which
    keeps them exact.  Returns (coefficients, phi, sse) of each row.
    """
    full = np.column_stack([np.ones(len(x)), x])
    u = y - (full @ lstsq(full, y.T)).T
    # The transformed intercept is constant, so a column of ones stands for it at every phi.
    now, before = full[1:], np.column_stack([np.zeros(len(x) - 1), x[:-1]])
    keep = independent_columns(now - 0.5 * before, [])
    now, before = now[:, keep], before[:, keep]
    xx = now.T @ now, now.T @ before + before.T @ now, before.T @ before
    u1, u0 = u[:, 1:], u[:, :-1]
    xu = u1 @ now, u0 @ now + u1 @ before, u0 @ before
    uu = _dot(u1, u1), 2 * _dot(u1, u0), _dot(u0, u0)

    def sse_at(phi: np.ndarray) -> np.ndarray:
        wide, deep = phi[:, None], phi[:, None, None]
        c = xu[0] - wide * xu[1] + wide ** 2 * xu[2]
        fitted = _dot(c, _solve(xx[0] - deep * xx[1] + deep ** 2 * xx[2], c))
        return uu[0] - phi * uu[1] + phi ** 2 * uu[2] - fitted

    lim = 1 - 1e-9
    phis = np.linspace(-lim, lim, grid + 1)
    vals = np.stack([sse_at(np.full(len(y), phi)) for phi in phis])
    i = np.argmin(vals, axis=0)
    a, b = phis[np.maximum(i - 1, 0)], phis[np.minimum(i + 1, grid)]
    g = (math.sqrt(5) - 1) / 2
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = sse_at(c), sse_at(d)
    while np.max(b - a, initial=0) > tol:
        left = fc < fd
        a, b = np.where(left, a, c), np.where(left, d, b)
        kept, f_kept = np.where(left, c, d), np.where(left, fc, fd)
        new = np.where(left, b - g * (b - a), a + g * (b - a))
        f_new = sse_at(new)
        c, d = np.where(left, new, kept), np.where(left, kept, new)
        fc, fd = np.where(left, f_new, f_kept), np.where(left, f_kept, f_new)
    tried = np.stack([phis[i], c, d])
    best = np.argmin(np.stack([vals.min(axis=0), fc, fd]), axis=0)
    out = []
    for row, phi in zip(y, tried[best, np.arange(len(y))].tolist()):
        yt, xt = row[1:] - phi * row[:-1], full[1:] - phi * full[:-1]
        coef = lstsq(xt, yt)
        r = yt - xt @ coef
        out.append((coef, phi, float(r @ r)))
    return out
