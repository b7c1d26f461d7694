"""Ordinary least squares from one aggregation pass.

The data never leaves the executors: one global aggregation returns the
row count, the means and the centred cross-product sums of the response and
the predictors (``n * covar_pop``, which Spark accumulates with numerically
stable pairwise updates and merges across partitions).  The normal equations
of the centred predictors are then a p x p system solved on the driver, so
the cost is one scan of the needed columns regardless of table size.

Aliased predictors are found the way a pivoting QR decomposition finds them:
in column order, a predictor whose part not explained by the intercept and
the predictors kept before it has a norm below ``tol`` times its own norm is
left out and gets no estimate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlens.functions.stats import f_upper_p, t_two_sided_p

ALIAS_TOL = 1e-7


@dataclass
class OlsFit:
    """An OLS fit of ``response`` on an intercept and ``predictors``."""

    response: str
    predictors: list[str]
    n: int
    intercept: float | None
    slopes: list[float | None]  # None for an aliased predictor
    intercept_se: float | None = None
    slope_se: list[float | None] = field(default_factory=list)
    rss: float | None = None
    tss: float | None = None

    @property
    def rank(self) -> int:
        return 1 + sum(s is not None for s in self.slopes)

    @property
    def df(self) -> int:
        return self.n - self.rank

    @property
    def sigma(self) -> float | None:
        if self.rss is None or self.df <= 0:
            return None
        return math.sqrt(max(self.rss, 0.0) / self.df)

    def coefficients(self) -> list[tuple[str, float | None, float | None, float | None, float | None]]:
        """(term, estimate, std_error, t_value, p_value), intercept first."""
        out = []
        terms = [("intercept", self.intercept, self.intercept_se)]
        terms += list(zip(self.predictors, self.slopes, self.slope_se))
        for name, est, se in terms:
            if est is None:
                out.append((name, None, None, None, None))
                continue
            t = est / se if se not in (None, 0.0) else None
            out.append((name, est, se, t, t_two_sided_p(t, self.df) if t is not None else None))
        return out

    def fit_summary(self) -> tuple:
        """(n, df, residual_se, r_squared, adj_r_squared, f_statistic, f_p_value)."""
        df = self.df
        k = self.rank - 1
        r2 = adj = f = fp = None
        if self.tss and self.rss is not None and self.tss > 0:
            r2 = 1.0 - self.rss / self.tss
            if df > 0:
                adj = 1.0 - (1.0 - r2) * (self.n - 1) / df
                if k > 0 and self.rss > 0:
                    f = ((self.tss - self.rss) / k) / (self.rss / df)
                    fp = f_upper_p(f, k, df)
        return (self.n, df, self.sigma, r2, adj, f, fp)

    def prediction(self, columns: dict[str, Column] | None = None) -> Column:
        """Fitted value as a column expression (aliased predictors contribute nothing)."""
        columns = columns or {}
        expr = F.lit(self.intercept if self.intercept is not None else float("nan"))
        for name, b in zip(self.predictors, self.slopes):
            if b is not None:
                expr = expr + F.lit(b) * columns.get(name, F.col(name))
        return expr


def _moment_aggs(names: Sequence[str], only: Column | None = None, prefix: str = "") -> list[Column]:
    """count, avg and covar_pop of every pair, optionally over rows where ``only`` holds."""

    def c(name: str) -> Column:
        return F.col(name) if only is None else F.when(only, F.col(name))

    aggs = [F.count(F.lit(1) if only is None else F.when(only, F.lit(1))).alias(f"{prefix}n")]
    aggs += [F.avg(c(a)).alias(f"{prefix}m_{i}") for i, a in enumerate(names)]
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(c(a), c(names[j])).alias(f"{prefix}c_{i}_{j}"))
    return aggs


def _moments(row, prefix: str, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    n = int(row[f"{prefix}n"] or 0)
    means = np.array([row[f"{prefix}m_{i}"] or 0.0 for i in range(k)], dtype=float)
    cp = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cp[i, j] = cp[j, i] = (row[f"{prefix}c_{i}_{j}"] or 0.0) * n
    return n, means, cp


def _solve(response: str, predictors: list[str], n: int, means: np.ndarray, cp: np.ndarray) -> OlsFit:
    """Fit from centred cross-products; index 0 is the response."""
    p = len(predictors)
    if n == 0:
        return OlsFit(response, predictors, 0, None, [None] * p, None, [None] * p, None, None)
    syy = cp[0, 0]
    sxx = cp[1:, 1:]
    sxy = cp[1:, 0]
    xbar = means[1:]
    kept: list[int] = []
    for j in range(p):
        raw_norm2 = sxx[j, j] + n * xbar[j] ** 2
        resid2 = sxx[j, j]
        if kept:
            a = sxx[np.ix_(kept, kept)]
            b = sxx[kept, j]
            resid2 = sxx[j, j] - b @ np.linalg.solve(a, b)
        if raw_norm2 > 0 and math.sqrt(max(resid2, 0.0)) >= ALIAS_TOL * math.sqrt(raw_norm2):
            kept.append(j)
    slopes: list[float | None] = [None] * p
    ses: list[float | None] = [None] * p
    coef = np.zeros(0)
    inv = np.zeros((0, 0))
    if kept:
        a = sxx[np.ix_(kept, kept)]
        inv = np.linalg.inv(a)
        coef = inv @ sxy[kept]
    rss = float(syy - coef @ sxy[kept]) if kept else float(syy)
    rss = max(rss, 0.0)
    intercept = float(means[0] - coef @ xbar[kept]) if kept else float(means[0])
    df = n - 1 - len(kept)
    s2 = rss / df if df > 0 else None
    for pos, j in enumerate(kept):
        slopes[j] = float(coef[pos])
        ses[j] = math.sqrt(s2 * inv[pos, pos]) if s2 is not None else None
    icpt_se = None
    if s2 is not None:
        xk = xbar[kept]
        icpt_se = math.sqrt(s2 * (1.0 / n + (xk @ inv @ xk if kept else 0.0)))
    return OlsFit(response, predictors, n, intercept, slopes, icpt_se, ses, rss, float(syy))


def fit_ols(df: DataFrame, response: str, predictors: Sequence[str]) -> OlsFit:
    """OLS of ``response`` on an intercept and ``predictors`` over rows with none of them null."""
    names = [response, *predictors]
    complete = df.select(*names).dropna(how="any", subset=names)
    row = complete.agg(*_moment_aggs(names)).first()
    n, means, cp = _moments(row, "", len(names))
    return _solve(response, list(predictors), n, means, cp)


def fit_single_factors(df: DataFrame, response: str, predictors: Sequence[str]) -> list[OlsFit]:
    """One simple regression of ``response`` per predictor, each over its own complete rows.

    All of them come from a single scan: each predictor's moments are
    aggregated over the rows where it and the response are present.
    """
    aggs: list[Column] = []
    for k, x in enumerate(predictors):
        both = F.col(x).isNotNull() & F.col(response).isNotNull()
        aggs += _moment_aggs([response, x], both, prefix=f"s{k}_")
    row = df.select(response, *predictors).agg(*aggs).first()
    fits = []
    for k, x in enumerate(predictors):
        n, means, cp = _moments(row, f"s{k}_", 2)
        fits.append(_solve(response, [x], n, means, cp))
    return fits
