"""Ordinary least squares on Spark: design matrix, fit, diagnostics and VIF.

The fit needs only the Gram matrix X'X, X'y and y'y, which one aggregation
builds on the executors (p is about ten, so p(p+1)/2 sums).  The p x p
solve happens on the driver.  Residual moments, and the Durbin-Watson sum
over rows in key order, are a second pass with the coefficients as
literals; the ordered differences are taken inside key-range buckets and
the few bucket boundaries are stitched together afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.distributions import f_tail, t_ppf
from staylens.operators.ordering import bucket_of, cut_points, default_buckets


@dataclass
class Design:
    """Complete-case rows with the response and named term columns."""

    rows: DataFrame          # key, y, and one column per term
    key: str
    terms: list[str]


def build_design(df: DataFrame, key: str, response: Column, numeric: list[str], flags: list[str],
                 category: str | None, prefix: str = "room_") -> Design:
    """Complete rows; intercept, numeric terms, 0/1 flags and dummies for every level but the first.

    Category levels are found after incomplete rows are dropped (a handful of
    values, collected to name the columns); the first in code-point order is
    the reference level.
    """
    needed = numeric + flags + ([category] if category else [])
    base = df.select(key, response.alias("y"), *needed).dropna(subset=["y", *needed])
    levels = []
    if category:
        levels = sorted(r[0] for r in base.select(category).distinct().collect())
    cols = {"const": F.lit(1.0)}
    for c in numeric:
        cols[c] = F.col(c).cast("double")
    for c in flags:
        cols[c] = F.col(c).cast("boolean").cast("double")
    for lv in levels[1:]:
        cols[prefix + lv] = (F.col(category) == F.lit(lv)).cast("double")
    rows = base.select(key, "y", *[v.alias(k) for k, v in cols.items()])
    return Design(rows, key, list(cols))


def gram(design: Design) -> tuple[int, np.ndarray, np.ndarray, float, float]:
    """n, X'X, X'y, y'y and sum(y) in one distributed aggregation."""
    t = design.terms
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy"), F.sum("y").alias("sy")]
    for i, a in enumerate(t):
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"xy{i}"))
        for j in range(i, len(t)):
            aggs.append(F.sum(F.col(a) * F.col(t[j])).alias(f"xx{i}_{j}"))
    r = design.rows.agg(*aggs).collect()[0]
    p = len(t)
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
    xy = np.array([r[f"xy{i}"] or 0.0 for i in range(p)])
    return int(r["n"]), xx, xy, float(r["yy"] or 0.0), float(r["sy"] or 0.0)


@dataclass
class OLSFit:
    terms: list[str]
    beta: np.ndarray
    cov_unscaled: np.ndarray
    n: int
    ssr: float
    sst: float
    xx: np.ndarray


def ols(design: Design) -> OLSFit:
    n, xx, xy, yy, sy = gram(design)
    inv = np.linalg.pinv(xx)
    beta = inv @ xy
    pred = design.rows.select("y", _linear(design.terms, beta).alias("_f"))
    r = pred.agg(F.sum((F.col("y") - F.col("_f")) ** 2).alias("ssr"),
                 F.sum((F.col("y") - F.lit(sy / max(n, 1))) ** 2).alias("sst")).collect()[0]
    return OLSFit(design.terms, beta, inv, n, float(r["ssr"] or 0.0), float(r["sst"] or 0.0), xx)


def _linear(terms: list[str], beta: np.ndarray) -> Column:
    expr = F.lit(0.0)
    for name, b in zip(terms, beta):
        expr = expr + F.col(name) * F.lit(float(b))
    return expr


def coefficient_rows(fit: OLSFit, confidence: float = 0.95) -> list[tuple]:
    p = len(fit.terms)
    dof = fit.n - p
    sigma2 = fit.ssr / dof if dof > 0 else float("nan")
    tq = t_ppf(0.5 + confidence / 2.0, dof) if dof > 0 else float("nan")
    rows = []
    for i, name in enumerate(fit.terms):
        b = float(fit.beta[i])
        se = math.sqrt(max(fit.cov_unscaled[i, i] * sigma2, 0.0)) if dof > 0 else float("nan")
        t = b / se if se and se == se else float("nan")
        pv = f_tail(t * t, 1, dof) if dof > 0 and t == t else float("nan")
        rows.append((name, _nn(b), _nn(se), _nn(t), _nn(pv), _nn(b - tq * se), _nn(b + tq * se)))
    return rows


def _nn(x: float):
    return None if x is None or x != x or math.isinf(float(x)) else float(x)


def fit_stats_row(fit: OLSFit) -> tuple:
    n, p = fit.n, len(fit.terms)
    r2 = 1.0 - fit.ssr / fit.sst if fit.sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p) if n > p else float("nan")
    f = (r2 / (p - 1)) / ((1.0 - r2) / (n - p)) if p > 1 and n > p and r2 < 1 else float("nan")
    fp = f_tail(f, p - 1, n - p) if f == f else float("nan")
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.ssr / n) + 1) if n > 0 and fit.ssr > 0 else float("nan")
    return (n, p - 1, n - p, _nn(r2), _nn(adj), _nn(f), _nn(fp), _nn(ll), _nn(2 * p - 2 * ll),
            _nn(p * math.log(n) - 2 * ll) if n > 0 else None)


def omnibus(skew: float, kurtosis: float, n: int) -> float:
    """D'Agostino and Pearson's omnibus statistic: squared normal scores of skewness and kurtosis, added up.

    The score of skewness fits a Johnson SU curve to its distribution (D'Agostino 1970); that of kurtosis fits a
    cube root of a chi-square variable (Anscombe and Glynn 1983).  NaN for fewer than eight values.
    """
    if n < 8 or skew != skew or kurtosis != kurtosis:
        return float("nan")
    spread = 6 * (n - 2) / ((n + 1) * (n + 3))
    fourth = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    curve = math.sqrt(2 * fourth - 2) - 1
    skew_score = math.asinh(skew * math.sqrt((curve - 1) / (2 * spread))) / math.sqrt(math.log(curve) / 2)

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standard = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    lean = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / lean * (2 / lean + math.hypot(1, 2 / lean))
    share = 2 / (9 * dof)
    ratio = (1 - 2 / dof) / (1 + standard * math.sqrt(2 / (dof - 4)))
    return skew_score**2 + (1 - share - math.cbrt(ratio)) ** 2 / share


def diagnostics_row(design: Design, fit: OLSFit) -> tuple:
    """Residual skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson (key order) and condition number."""
    e = design.rows.select(design.key, (F.col("y") - _linear(design.terms, fit.beta)).alias("e"))
    m = e.agg(F.count(F.lit(1)).alias("n"), F.avg("e").alias("mu")).collect()[0]
    n, mu = int(m["n"]), float(m["mu"] or 0.0)
    c = F.col("e") - F.lit(mu)
    mom = e.agg(F.avg(c ** 2).alias("m2"), F.avg(c ** 3).alias("m3"), F.avg(c ** 4).alias("m4"),
                F.sum(F.col("e") ** 2).alias("see")).collect()[0]
    m2, m3, m4 = float(mom["m2"]), float(mom["m3"]), float(mom["m4"])
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / m2 ** 2 if m2 > 0 else float("nan")
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    jbp = math.exp(-jb / 2.0) if jb == jb else float("nan")
    try:
        k2 = omnibus(skew, kurt, n)
    except ZeroDivisionError:
        k2 = float("nan")
    k2p = math.exp(-k2 / 2.0) if k2 == k2 else float("nan")
    dw = _ordered_diff_sq(e, design.key, "e") / float(mom["see"]) if mom["see"] else float("nan")
    sv = np.sqrt(np.clip(np.linalg.eigvalsh(fit.xx), 0.0, None))
    cond = float(sv.max() / sv.min()) if sv.min() > 0 else float("inf")
    return (n, _nn(skew), _nn(kurt), _nn(jb), _nn(jbp), _nn(k2), _nn(k2p), _nn(dw), _nn(cond))


def _ordered_diff_sq(df: DataFrame, key: str, col: str) -> float:
    """Sum of squared differences of consecutive rows in key order, without one global sort."""
    cuts = cut_points(df, key, default_buckets(df))
    d = df.withColumn("_b", bucket_of(F.col(key), cuts))
    w = Window.partitionBy("_b").orderBy(key)
    d = d.withColumn("_prev", F.lag(col).over(w))
    per = d.groupBy("_b").agg(F.sum((F.col(col) - F.col("_prev")) ** 2).alias("_within"),
                              F.min_by(col, key).alias("_first"), F.max_by(col, key).alias("_last"))
    rows = sorted(per.collect(), key=lambda r: r["_b"])
    total, prev_last = 0.0, None
    for r in rows:
        total += float(r["_within"] or 0.0)
        if prev_last is not None:
            total += (float(r["_first"]) - prev_last) ** 2
        prev_last = float(r["_last"])
    return total


def vif_rows(fit: OLSFit) -> list[tuple]:
    """VIF of each non-constant term from the Gram matrix: 1 / (1 - R^2 of that term on the rest)."""
    xx, n = fit.xx, fit.n
    terms = fit.terms
    ci = terms.index("const")
    out = []
    for j, name in enumerate(terms):
        if j == ci:
            continue
        others = [k for k in range(len(terms)) if k != j]
        a = xx[np.ix_(others, others)]
        b = xx[others, j]
        coef = np.linalg.pinv(a) @ b
        ssr = xx[j, j] - b @ coef
        mean = xx[ci, j] / n
        sst = xx[j, j] - n * mean * mean
        r2 = 1.0 - ssr / sst if sst > 0 else float("nan")
        v = float(1.0 / (1.0 - r2)) if r2 == r2 and r2 < 1.0 - 1e-15 else None
        out.append((name, v, bool(v > 5.0) if v is not None else None))
    return out
