"""Statistical helper functions: Student's t tail probability and Poisson bootstrap weights."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t distribution with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised two-sided p-value of a t statistic (null in, null out)."""
    out = [None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b)) for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


def poisson_one_cdf(k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(X <= k), k = 0..k_max, of a Poisson variable with mean 1."""
    probs = [math.exp(-1.0) / math.factorial(k) for k in range(k_max + 1)]
    return list(np.cumsum(probs))


def poisson_weight(uniform: Column) -> Column:
    """A Poisson(1) draw from a uniform [0, 1) column by inverting the CDF."""
    return sum((F.when(uniform >= F.lit(c), 1).otherwise(0) for c in poisson_one_cdf()), F.lit(0))


def uniform_hash(*cols: Column) -> Column:
    """A reproducible uniform [0, 1) value from the hash of ``cols``."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
