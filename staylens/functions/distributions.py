"""Distribution tails as Spark columns, plus a Student-t quantile helper.

Spark ships Apache Commons Math, whose special functions are reachable
through ``java_method``; the tails below therefore run on executors with no
Python round trip.  The reflective call returns text, hence the casts.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x.cast("double")
    if isinstance(x, str):
        return F.col(x).cast("double")
    return F.lit(float(x))


def pearson(x, y) -> Column:
    """Pearson correlation as an aggregate; null (not an error) when either side is constant."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _call(cls: str, method: str, *args) -> Column:
    return F.call_function("java_method", F.lit(cls), F.lit(method), *args).cast("double")


def normal_sf(z) -> Column:
    """Upper tail of the standard normal at z."""
    z = _c(z)
    return F.when(z.isNotNull() & ~F.isnan(z),
                  _call(_ERF, "erfc", z / F.lit(math.sqrt(2.0))) / F.lit(2.0))


def chi2_sf(x, dof) -> Column:
    """Upper tail of chi-square with ``dof`` degrees of freedom."""
    x, dof = _c(x), _c(dof)
    ok = x.isNotNull() & dof.isNotNull() & ~F.isnan(x) & (dof > 0)
    return F.when(ok & (x <= 0), F.lit(1.0)).when(
        ok, _call(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), x / F.lit(2.0)))


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F(d1, d2) distribution."""
    f, d1, d2 = _c(f), _c(d1), _c(d2)
    ok = f.isNotNull() & d1.isNotNull() & d2.isNotNull() & ~F.isnan(f) & (d1 > 0) & (d2 > 0)
    return F.when(ok & (f <= 0), F.lit(1.0)).when(
        ok, _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / F.lit(2.0), d1 / F.lit(2.0)))


def f_tail(f: float, d1: float, d2: float) -> float:
    """Upper tail of F(d1, d2) for one value on the driver, by the same routine as ``f_sf``; NaN where undefined."""
    if not (f == f and d1 > 0 and d2 > 0):
        return float("nan")
    beta = SparkContext._active_spark_context._jvm.org.apache.commons.math3.special.Beta
    return 1.0 if f <= 0 else float(beta.regularizedBeta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


#: From this many degrees of freedom on, the quantile's expansion is exact to about 13 digits.
_MANY = 400


def t_cdf(t: float, dof: int) -> float:
    """Student's t distribution for a whole number of degrees of freedom, as a finite sum in the angle of t."""
    angle = math.atan(t / math.sqrt(dof))
    sine, square = math.sin(angle), math.cos(angle) ** 2
    odd = dof % 2
    term, total = (math.cos(angle) if odd else 1.0), 0.0
    for k in range(odd, dof - 1, 2):
        total += term
        term *= square * (k + 1) / (k + 2)
    return 0.5 + ((angle + sine * total) / math.pi if odd else sine * total / 2)


def t_ppf(q: float, dof: int) -> float:
    """Quantile of Student's t; its cost has a fixed bound, whatever the degrees of freedom."""
    if not dof or dof < 1 or not 0.0 < q < 1.0:
        return float("nan")
    if q < 0.5:
        return -t_ppf(1 - q, dof)
    z = NormalDist().inv_cdf(q)
    if dof >= _MANY:  # expansion around the normal quantile in powers of 1 / dof
        terms = ((z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96, (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
                 (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160)
        return z + sum(g / dof ** (k + 1) for k, g in enumerate(terms))
    low, high = z, 2 * z + 1
    while t_cdf(high, dof) < q:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if t_cdf(middle, dof) < q else (low, middle)
    return (low + high) / 2


def t_quantile(q: float):
    """A pandas UDF mapping degrees of freedom to the t quantile at ``q``."""

    from pyspark.sql import SparkSession

    from staylens.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @F.pandas_udf(T.DoubleType())
    def _tq(dof: pd.Series) -> pd.Series:
        return dof.map(lambda d: t_ppf(q, int(d)) if pd.notna(d) and d > 0 else None).astype("float64")

    return _tq
