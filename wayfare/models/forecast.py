"""Per-key ARIMA forecasts of daily counts.

Spark reduces the rows to one zero-filled daily series per key; each series
(at most a few hundred points, however many rows produced it) is fitted in
its own ``applyInPandas`` group. Without a statistics library the
ARMA(p, q) part of each ARIMA(p, d, q) candidate is estimated by the
Hannan-Rissanen two-stage least-squares method (1982): a long
autoregression supplies residuals, then the series is regressed on its own
lags and the lagged residuals. Before its first day a series is taken to stand
at its mean, so short series compare orders too. Candidates are compared by AIC
over the same time points. Results approximate, not equal, maximum-likelihood fits.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks

travels_with_tasks(__name__)

# Candidate orders: p in {3, 5, 7}, d in {0, 1}, q in {0, 1, 2}; (5, 1, 0) when none fits.
P_VALUES = (3, 5, 7)
D_VALUES = (0, 1)
Q_VALUES = (0, 1, 2)
FALLBACK = (5, 1, 0)
LONG_AR = 10


def _lags(x: np.ndarray, t: np.ndarray, k: int) -> np.ndarray:
    return np.column_stack([x[t - i] for i in range(1, k + 1)]) if k else np.empty((len(t), 0))


def long_ar_residuals(w: np.ndarray) -> np.ndarray:
    """Residuals of a long autoregression of ``w`` (stage one of Hannan-Rissanen)."""
    n, m = len(w), LONG_AR
    e = np.zeros(n)
    if n > 2 * m + 1:
        t = np.arange(m, n)
        x = np.column_stack([np.ones(len(t)), _lags(w, t, m)])
        beta = np.linalg.lstsq(x, w[t], rcond=None)[0]
        e[t] = w[t] - x @ beta
    return e


def _fit_arma(w: np.ndarray, p: int, q: int, start: int, e: np.ndarray | None = None):
    """Hannan-Rissanen estimate of ARMA(p, q) with a constant; residuals from ``start`` on.

    ``e`` holds the stage-one residuals; they depend only on the series, so
    callers comparing many orders compute them once.
    """
    n = len(w)
    m = LONG_AR
    if q > 0 and e is None:
        e = long_ar_residuals(w)
    if e is None:
        e = np.zeros(n)
    t = np.arange(max(start, p + (m + q if q else 0)), n)
    if len(t) <= p + q + 1:
        return None
    x = np.column_stack([np.ones(len(t)), _lags(w, t, p), _lags(e, t, q)])
    coef = np.linalg.lstsq(x, w[t], rcond=None)[0]
    c, phi, theta = coef[0], coef[1:1 + p], coef[1 + p:]
    return (c, phi, theta, _residuals(w, c, phi, theta)) if _steady(phi, theta) else None


def _residuals(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """One-step residuals e_t = w_t - c - sum(phi_i w_{t-i}) - sum(theta_j e_{t-j}).

    The autoregressive part is computed for all t at once; only the short
    moving-average recursion (q <= 2) runs step by step.
    """
    n, p, q = len(w), len(phi), len(theta)
    start = max(p, q)
    resid = np.zeros(n)
    if n <= start:
        return resid
    t = np.arange(start, n)
    ar = w[t] - c - (_lags(w, t, p) @ phi if p else 0.0)
    if q == 0:
        resid[start:] = ar
        return resid
    th = [float(x) for x in theta]
    vals = ar.tolist()
    for k in range(len(vals)):
        s = start + k
        e = vals[k]
        for j in range(q):
            e -= th[j] * resid[s - 1 - j]
        resid[s] = e
    return resid


def autoregression(w: np.ndarray, p: int) -> tuple[float, np.ndarray]:
    """Constant and p coefficients by the Yule-Walker equations, which never give a series that grows without limit."""
    x = w - w.mean()
    r = np.array([x[k:] @ x[:len(x) - k] if k < len(x) else 0.0 for k in range(p + 1)])
    if r[0] <= 1e-12:
        return float(w.mean()), np.zeros(p)
    phi = np.linalg.lstsq(r[np.abs(np.subtract.outer(np.arange(p), np.arange(p)))], r[1:], rcond=None)[0]
    return float(w.mean() * (1 - phi.sum())), phi


def _forecast_arma(w: np.ndarray, resid: np.ndarray, c, phi, theta, steps: int) -> np.ndarray:
    hist, errs = list(w), list(resid)
    out = []
    for _ in range(steps):
        p, q = len(phi), len(theta)
        val = c + sum(phi[i] * hist[-1 - i] for i in range(p)) + sum(theta[i] * errs[-1 - i] for i in range(q))
        hist.append(val)
        errs.append(0.0)
        out.append(val)
    return np.array(out)


def _steady(phi: np.ndarray, theta: np.ndarray) -> bool:
    """Whether neither part of an ARMA process grows without limit."""
    roots = np.concatenate([np.roots(np.concatenate(([1.0], -phi))), np.roots(np.concatenate(([1.0], theta)))])
    return bool(np.all(np.abs(roots) < 1.0))


def fit_and_forecast(y: np.ndarray, steps: int = 7) -> tuple[np.ndarray, tuple]:
    """Forecast ``steps`` values after ``y`` with the AIC-best candidate order.

    Candidates that would grow without limit, or have too few days for their
    order, are passed over. If none is left, the fallback order is fitted in a way that any length allows.
    """
    y = np.asarray(y, dtype=float)
    if np.all(y == y[0]):
        return np.full(steps, y[0]), FALLBACK
    ahead = max(P_VALUES) + LONG_AR + max(Q_VALUES)
    best = None
    for d in D_VALUES:
        w = np.diff(y, n=d) if d else y
        w = np.concatenate([np.full(ahead, w.mean()), w])
        start = ahead + max(D_VALUES) - d
        stage_one = long_ar_residuals(w)
        for p in P_VALUES:
            for q in Q_VALUES:
                fit = _fit_arma(w, p, q, start, stage_one) if len(w) - start >= p + q + 5 else None
                if fit is None:
                    continue
                c, phi, theta, resid = fit
                r = resid[start:]
                sigma2 = max(float(np.mean(r * r)), 1e-12)
                aic = len(r) * math.log(sigma2) + 2 * (p + q + 1)
                if best is None or aic < best[0] - 1e-9:
                    best = (aic, (p, d, q), fit, w)
    if best is None:
        w = np.diff(y)
        c, phi = autoregression(w, FALLBACK[0])
        return y[-1] + np.cumsum(_forecast_arma(np.concatenate([np.full(ahead, w.mean()), w]), np.zeros(1), c, phi, (), steps)), FALLBACK
    _, order, (c, phi, theta, resid), w = best
    forecast = _forecast_arma(w, resid, c, phi, theta, steps)
    return (y[-1] + np.cumsum(forecast) if order[1] else forecast), order


def daily_series(df: DataFrame, key: str, ts_col: str, until: date | None = None) -> DataFrame:
    """(key, day, n): counts per key and day from the key's first day to ``until``.

    Without ``until`` that is the last day of the whole table; later rows don't count.
    """
    counted = (df.filter(F.col(key).isNotNull() & F.col(ts_col).isNotNull())
               .groupBy(key, F.to_date(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    if until:
        counted = counted.filter(F.col("day") <= F.lit(until))
    last = counted.agg(F.lit(until).alias("last_day") if until else F.max("day").alias("last_day"))
    spans = counted.groupBy(key).agg(F.min("day").alias("first_day")).crossJoin(F.broadcast(last))
    days = spans.select(key, "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (days.join(counted, [key, "day"], "left")
            .select(key, "day", "last_day", F.coalesce("n", F.lit(0)).cast("double").alias("n")))


def forecast_daily(df: DataFrame, key: str, ts_col: str, steps: int = 7, min_days: int = 10,
                   until: date | None = None) -> DataFrame:
    """Forecast of daily counts per key for ``steps`` days after ``until`` (the table's last day if not given)."""
    series = daily_series(df, key, ts_col, until)

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        if len(pdf) < min_days:
            return pd.DataFrame(columns=[key, "day", "forecast", "p", "d", "q"])
        values, order = fit_and_forecast(pdf["n"].to_numpy(), steps)
        last = pd.Timestamp(pdf["last_day"].iloc[0])
        days = [(last + pd.Timedelta(days=i + 1)).date() for i in range(steps)]
        return pd.DataFrame({key: pdf[key].iloc[0], "day": days, "forecast": values,
                             "p": order[0], "d": order[1], "q": order[2]})

    schema = f"{key} string, day date, forecast double, p int, d int, q int"
    return series.groupBy(key).applyInPandas(per_key, schema)
