"""Regression of ordered classes (proportional odds), fitted by Newton steps.

Each step is one pass over the rows: the tasks add up the log-likelihood, its
gradient and its second derivatives, and only these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps after which a fit without end is given up; usual fits take under ten.
MAX_STEPS = 60
CLOSE = 1e-7


def sigmoid(v: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(v / 2))


def derivatives(x: np.ndarray, level: np.ndarray, weight: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Log-likelihood of the rows, its gradient and second derivatives, in one array.

    ``params`` holds a slope for each column of ``x``, then a threshold for each
    level but the highest.
    """
    k, size = x.shape[1], len(params)
    cuts = np.concatenate(([-np.inf], params[k:], [np.inf]))
    upper, lower = (cuts[level + i] - x @ params[:k] for i in (1, 0))
    with np.errstate(over="ignore", invalid="ignore"):
        chance = sigmoid(upper) * sigmoid(-lower) * -np.expm1(lower - upper)
    if not (chance > 0).all():
        return np.full(1 + size + size**2, -np.inf)
    first, second = np.zeros((len(x), size)), np.zeros((size, size))
    for side, at, sign in ((upper, level, 1), (lower, level - 1, -1)):
        slope = sigmoid(side) * sigmoid(-side)
        moved = np.hstack([-x, np.eye(len(params) - k + 1)[at][:, :-1]])  # an index of -1 or past the end is no threshold
        first += (sign * slope / chance)[:, None] * moved
        second += moved.T @ ((sign * weight * slope * (1 - 2 * sigmoid(side)) / chance)[:, None] * moved)
    second -= first.T @ (weight[:, None] * first)
    return np.concatenate(([weight @ np.log(chance)], weight @ first, second.ravel()))


def fit_ordinal(rows: DataFrame, response: str, predictors: Sequence[str], weight: str) -> tuple[list[float], np.ndarray | None, np.ndarray | None]:
    """(levels, estimates, standard errors) of P(response <= c) = 1 / (1 + exp(slopes * predictors - threshold of c)).

    ``rows`` has no nulls and ``weight`` equal rows in each.  ``levels`` are the
    distinct responses, of which there must be few.  Both arrays hold the slopes,
    then the thresholds; they are None if the likelihood has no single finite maximum.
    """
    counts = sorted(rows.groupBy(response).agg(F.sum(weight)).collect())
    levels, total = [c[0] for c in counts], np.cumsum([c[1] for c in counts], dtype=float)
    if len(levels) < 2:
        return levels, None, None
    shares = total[:-1] / total[-1]
    params = np.concatenate((np.zeros(len(predictors)), np.log(shares / (1 - shares))))
    size = len(params)

    def totals(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(1 + size + size**2)
            for batch in batches:
                level = np.searchsorted(levels, batch[response].to_numpy())
                found += derivatives(batch[list(predictors)].to_numpy(float), level, batch[weight].to_numpy(float), params)
            yield pd.DataFrame({"place": np.arange(len(found)), "value": found})

        sums = rows.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        found = np.array([value for _, value in sorted(sums)])
        return found[0], found[1 : 1 + size], found[1 + size :].reshape(size, size)

    fit, gradient, second = totals(params)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(second) > 1e12:
            break
        step = np.linalg.solve(-second, gradient)
        if np.abs(step).max() < CLOSE:
            return levels, params, np.sqrt(np.diag(np.linalg.inv(-second)))
        better = totals(params + step)
        while better[0] < fit - 1e-9 * abs(fit) and np.abs(step).max() > CLOSE:
            step = step / 2
            better = totals(params + step)
        params, (fit, gradient, second) = params + step, better
    return levels, None, None
