"""Tail probabilities and quantiles of the normal, Student t and F laws.

These run on the Spark driver on a handful of fitted numbers (one per
coefficient), never on data rows. The t and F tails use the regularised
incomplete beta function, evaluated by its continued fraction, which keeps full
relative precision far into the tail.
"""

from __future__ import annotations

import math

Z_975 = 1.959963984540054  # two-sided 5% normal critical value
Z_80 = 0.8416212335729143  # normal quantile for 80% power


def normal_sf_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the fraction of the incomplete beta function, from the inside out.

    The terms needed grow with the root of the larger parameter.
    """
    value = 1.0
    for term in range(100 + 10 * math.isqrt(int(max(a, b))), 0, -1):
        m, odd = divmod(term, 2)
        if odd:
            d = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            d = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        value = 1.0 + d / value
    return 1.0 / value


def betainc_reg(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        + a * math.log(x) + b * math.log1p(-x)
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _beta_fraction(b, a, 1.0 - x) / b


def _betainc_upper(a: float, b: float, x: float) -> float:
    """1 - I_x(a, b) = I_{1-x}(b, a), computed without cancellation."""
    return betainc_reg(b, a, 1.0 - x)


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df is None or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return betainc_reg(df / 2.0, 0.5, x)


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_sf_two_sided(t, df)
    return 1.0 - p if t >= 0 else p


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student t (bisection on the cdf; q in (0, 1))."""
    if q == 0.5:
        return 0.0
    if q < 0.5:
        return -t_ppf(1.0 - q, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F law with (d1, d2) degrees of freedom."""
    if f is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    x = d1 * f / (d1 * f + d2)
    return _betainc_upper(d1 / 2.0, d2 / 2.0, x)
