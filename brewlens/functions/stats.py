"""Tail probabilities of Student's t and Fisher's F.

Used on the handful of rows a regression summary has, so plain Python is
enough.  Both come from the regularized incomplete beta function, whose
continued fraction is cut at twice the depth until its value stays the same.
"""

from __future__ import annotations

import math


def _fraction(a: float, b: float, x: float, depth: int) -> float:
    """The continued fraction 1 / (1 + e1 / (1 + e2 / ...)) of I_x(a, b), cut after 2 * depth terms.

    It is worked out from its innermost term.  Terms come in pairs:
    e[2m] = m (b - m) x / ((a + 2m - 1) (a + 2m)) and
    e[2m + 1] = -(a + m) (a + b + m) x / ((a + 2m) (a + 2m + 1)).
    """
    inner = 1.0
    for m in range(depth, 0, -1):
        inner = 1.0 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m) * inner)
        inner = 1.0 - (a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1) * inner)
    return 1.0 / inner


def _lower_part(a: float, b: float, x: float) -> float:
    """I_x(a, b) for x below the distribution's mean, where the fraction settles quickly."""
    log_scale = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b)
    depth, value, last = 16, _fraction(a, b, x, 8), math.inf
    while abs(value - last) > 1e-15 * abs(value) and depth <= 1 << 16:
        value, last, depth = _fraction(a, b, x, depth), value, depth * 2
    return math.exp(log_scale) * value


def _upper_gamma(b: float, y: float) -> float:
    """The regularized upper incomplete gamma function Q(b, y) for b = 1/2, 1, 3/2, ..."""
    at = 0.5 if b % 1 else 1.0
    total = math.erfc(math.sqrt(y)) if b % 1 else math.exp(-y)
    while at < b:
        total += math.exp(at * math.log(y) - y - math.lgamma(at + 1)) if y > 0 else 0.0
        at += 1.0
    return total


def _upper_tail(d1: float, d2: float, odds: float) -> float:
    """I_x(d2/2, d1/2) at x = 1 / (1 + odds).

    With very many degrees of freedom x is too near 1 to compute with; the
    distribution is then a chi-square of d1 degrees, up to terms in 1/d2^2.
    """
    if d2 > 1e7 and d1 < 100 and d1 == int(d1):
        return _upper_gamma(d1 / 2, (d2 / 2 + (d1 / 2 - 1) / 2) * math.log1p(odds))
    return regularized_beta(d2 / 2.0, d1 / 2.0, 1.0 / (1.0 + odds))


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x * (a + b) <= a:
        return _lower_part(a, b, x)
    return 1.0 - _lower_part(b, a, 1.0 - x)


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return _upper_tail(1, df, t * t / df)


def f_upper_p(f: float | None, d1: float, d2: float) -> float | None:
    """P(F >= f) for Fisher's F with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return _upper_tail(d1, d2, d1 * f / d2)
