"""Special functions for the lifetime models, as Spark columns and NumPy arrays.

Spark SQL has no log-gamma, so it is built from Stirling's series: arguments
below 8 are shifted up by 8 with the recurrence G(x + 1) = x G(x), after which
the truncated series is accurate to about 1e-13. Both forms use the same
formula, so fitted likelihoods and scored columns agree.

The mean number of events of a dropout process (``mean_events``) is summed as
a power series where that converges fast, and integrated numerically elsewhere.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_SHIFT = 8


def _stirling_np(z):
    zi = 1.0 / z
    zi2 = zi * zi
    series = zi * (1 / 12 - zi2 * (1 / 360 - zi2 * (1 / 1260 - zi2 * (1 / 1680 - zi2 / 1188))))
    return (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + series


def lgamma_np(x) -> np.ndarray:
    """log G(x) for positive x, element-wise."""
    x = np.asarray(x, dtype=np.float64)
    small = x < _SHIFT
    if not small.any():
        return _stirling_np(x)
    z = np.where(small, x + _SHIFT, x)
    prod = np.ones_like(x)
    for k in range(_SHIFT):
        prod = np.where(small, prod * (x + k), prod)
    return _stirling_np(z) - np.where(small, np.log(prod), 0.0)


def lgamma(x: Column) -> Column:
    """log G(x) for positive x as a Spark column expression."""
    small = x < F.lit(float(_SHIFT))
    z = F.when(small, x + F.lit(float(_SHIFT))).otherwise(x)
    prod = x
    for k in range(1, _SHIFT):
        prod = prod * (x + F.lit(float(k)))
    zi = F.lit(1.0) / z
    zi2 = zi * zi
    series = zi * (F.lit(1 / 12) - zi2 * (F.lit(1 / 360) - zi2 * (
        F.lit(1 / 1260) - zi2 * (F.lit(1 / 1680) - zi2 / F.lit(1188.0)))))
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LOG_2PI) + series
    return stirling - F.when(small, F.log(prod)).otherwise(F.lit(0.0))


# The power series is summed up to this argument, and unless large terms cancel each other.
SERIES_BELOW = 0.9
MOST_CANCELLING = 8
_STEP = 1 / 64
_TAIL = 45.0


def _by_series(a: float, b: Column, s: Column, ratio: Column) -> Column:
    """``mean_events`` as a power series in z = ratio / (1 + ratio).

    Every term of 2F1(c - s, a - 1; c; z) but the first has a factor a - 1,
    which is left out, so nothing is divided by it when a is 1.
    """
    z, c = ratio / (1 + ratio), b + (a - 1)
    # Terms shrink like z^j j^(a - 2 - s); enough are taken for a rest below e^-36.
    growth = F.greatest(a - 2 - s, F.lit(0.0))
    rate = -F.log(z)
    terms = F.ceil((36 + growth * F.log(1 + 2 * (36 + growth) / rate)) / rate) + 10

    def step(sums: Column, i: Column) -> Column:
        j = i.cast("double")
        term = sums["term"] * (c - s + j) * (F.when(i == 0, 1.0).otherwise(a + j - 1)) * z / ((c + j) * (j + 1))
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    rest = F.aggregate(F.sequence(F.lit(0), F.coalesce(terms, F.lit(10)).cast("int") - 1), start, step, lambda x: x["total"])
    log_left = -F.log1p(ratio)
    first = -log_left if a == 1 else -F.expm1((a - 1) * log_left) / (a - 1)
    return c * (first - F.exp((a - 1) * log_left) * rest)


def _by_integral(a: float, b: Column, least_b: float, s: Column, ratio: Column) -> Column:
    """``mean_events`` as an integral over y = log(p / (1 - p)), by equal steps u in y = centre + width sinh(u)."""
    width = F.least(F.lit(math.pi / 2), 2 * F.sqrt(1 / a + 1 / b))
    narrow = min(math.pi / 2, 2 * math.sqrt(1 / a))
    steps = math.ceil(math.asinh(_TAIL / (min(a, least_b) * narrow)) / _STEP) + 64
    log_beta = lgamma(F.lit(a)) + lgamma(b) - lgamma(b + a)

    def at(total: Column, i: Column) -> Column:
        u = i * F.lit(_STEP)
        y = F.log(a / b) + width * F.sinh(u)
        small = F.log1p(F.exp(-F.abs(y)))
        log_p, log_q = F.least(y, F.lit(0.0)) - small, -F.greatest(y, F.lit(0.0)) - small
        p = F.exp(log_p)
        events = F.when(p > 1e-290, -F.expm1(-s * F.log1p(p * ratio)) / p).otherwise(s * ratio)
        return total + events * F.exp(a * log_p + b * log_q - log_beta) * width * F.cosh(u) * _STEP

    return F.aggregate(F.sequence(F.lit(-steps), F.lit(steps)), F.lit(0.0), at)


def mean_events(a: float, b: Column, least_b: float, s: Column, ratio: Column) -> Column:
    """Mean of (1 - (1 + p ratio)^-s) / p for p drawn from Beta(a, b), for any a, b, s and ratio above 0.

    These are the events of a gamma-mixed Poisson process that ends after each
    event with probability p. ``least_b`` is a lower bound of ``b``.
    """
    fast = (ratio < SERIES_BELOW / (1 - SERIES_BELOW)) & (s - b < a - 1 + MOST_CANCELLING)
    return F.when(fast, _by_series(a, b, s, ratio)).otherwise(_by_integral(a, b, least_b, s, ratio))
