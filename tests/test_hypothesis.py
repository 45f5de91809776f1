import math

import pytest

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from staylens.functions.distributions import chi2_sf, f_sf, t_ppf
from staylens.operators import hypothesis as H
from staylens.operators.shapiro import shapiro_wilk


def brute_mw(a, b):
    allv = np.concatenate([a, b])
    ranks = pd.Series(allv).rank(method="average").to_numpy()
    r1 = ranks[: len(a)].sum()
    u = r1 - len(a) * (len(a) + 1) / 2
    _, t = np.unique(allv, return_counts=True)
    n = len(allv)
    sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (u - len(a) * len(b) / 2 - 0.5) / sigma
    return u, 0.5 * math.erfc(z / math.sqrt(2))


def frame(spark, a, b):
    rows = [(float(v), True) for v in a] + [(float(v), False) for v in b]
    return spark.createDataFrame(rows, "x double, g boolean")


def test_mann_whitney_small_case(spark):
    r = H.mann_whitney(frame(spark, [2, 3, 3], [1, 3]), "x", F.col("g")).collect()[0]
    assert r.u_statistic == 4.0 and abs(r.rank_biserial_r - 1 / 3) < 1e-12


def test_mann_whitney_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 30, 300).astype(float)
    b = rng.integers(3, 33, 200).astype(float)
    r = H.mann_whitney(frame(spark, a, b), "x", F.col("g"), "greater").collect()[0]
    u, p = brute_mw(a, b)
    assert abs(r.u_statistic - u) < 1e-9 and abs(r.p_value - p) < 1e-12
    assert r.median1 == float(np.median(a)) and r.median2 == float(np.median(b))
    pooled = math.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2))
    assert abs(r.cohens_d - (a.mean() - b.mean()) / pooled) < 1e-9
    swapped = H.mann_whitney(frame(spark, b, a), "x", F.col("g")).collect()[0]
    assert abs(swapped.u_statistic + r.u_statistic - len(a) * len(b)) < 1e-9


def test_empty_group_gives_nulls(spark):
    r = H.mann_whitney(frame(spark, [1.0, 2.0], []), "x", F.col("g")).collect()[0]
    assert r.n2 == 0 and r.u_statistic is None and r.p_value is None


def test_kruskal_matches_formula(spark):
    rng = np.random.default_rng(4)
    groups = {f"g{i}": rng.integers(0, 20 + 5 * i, 30 + i).astype(float) for i in range(4)}
    groups["tiny"] = np.array([1.0, 2.0])
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    r = H.kruskal_levene(spark.createDataFrame(rows, "g string, x double"), "x", "g", 10).collect()[0]
    kept = {k: v for k, v in groups.items() if len(v) >= 10}
    allv = np.concatenate(list(kept.values()))
    ranks = pd.Series(allv).rank().to_numpy()
    n, pos, s = len(allv), 0, 0.0
    for v in kept.values():
        s += ranks[pos:pos + len(v)].sum() ** 2 / len(v)
        pos += len(v)
    _, t = np.unique(allv, return_counts=True)
    h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - (t ** 3 - t).sum() / (n ** 3 - n))
    assert r.n_groups_tested == 4 and r.n_groups_excluded == 1 and abs(r.h_statistic - h) < 1e-9
    z = [np.abs(v - np.median(v)) for v in kept.values()]
    zall = np.concatenate(z)
    k = len(z)
    w = (n - k) / (k - 1) * sum(len(zi) * (zi.mean() - zall.mean()) ** 2 for zi in z) / \
        sum(((zi - zi.mean()) ** 2).sum() for zi in z)
    assert abs(r.levene_statistic - w) < 1e-9


def test_published_tail_values(spark):
    row = spark.range(1).select(
        f_sf(F.lit(0.8504305361413829), 88, 4696).alias("levene_p"),
        chi2_sf(F.lit(749.7402279653911), 88).alias("kw_p")).collect()[0]
    assert abs(row.levene_p - 0.8384506120410053) < 1e-9
    assert abs(row.kw_p / 1.3946038887919045e-105 - 1) < 1e-6
    eta = (749.7402279653911 - 89 + 1) / (4785 - 89)
    assert abs(eta - 0.14091572145770678) < 1e-12


def test_yates_chi_square_published_counts(spark):
    # weekend / weekday x available / unavailable counts behind a published result
    rows = [(True, True, 228194), (True, False, 290086), (False, True, 589382), (False, False, 693978)]
    cells = spark.createDataFrame(rows, "w boolean, a boolean, n long")
    df = cells.select("w", "a", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_"))
    r = H.chi_square_2x2(df, F.col("w"), F.col("a")).collect()[0]
    assert abs(r.chi_square - 535.2558883138138) < 1e-6
    assert abs(r.p_value / 2.030076304738939e-118 - 1) < 1e-6
    assert abs(r.cramers_v - 0.017236406151752162) < 1e-12


def test_rank_biserial_published():
    assert abs(2 * 4074381.5 / (3535 * 1340) - 1 - 0.7202733855475101) < 1e-12


def test_t_quantile():
    assert abs(t_ppf(0.975, 10) - 2.2281388519649385) < 1e-9
    assert abs(t_ppf(0.975, 1) - 12.706204736174698) < 1e-7


def test_shapiro_properties():
    rng = np.random.default_rng(5)
    w, p = shapiro_wilk(rng.normal(size=500))
    assert 0.98 < w <= 1 and p > 0.01
    w2, p2 = shapiro_wilk(rng.exponential(size=500))
    assert w2 < 0.95 and p2 < 1e-6
    assert shapiro_wilk([1.0, 1.0, 1.0]) == (None, None) and shapiro_wilk([1.0, 2.0]) == (None, None)
    w3, p3 = shapiro_wilk([1.0, 2.0, 3.0])
    assert abs(w3 - 1.0) < 1e-12 and abs(p3 - 1.0) < 1e-9


def test_normality_caps_large_groups(spark):
    rng = np.random.default_rng(9)
    big = rng.lognormal(4, 0.6, 6000)
    small = rng.normal(10, 2, 300)
    rows = [("big", int(i), float(v)) for i, v in enumerate(big)] + [("small", int(i), float(v)) for i, v in enumerate(small)]
    df = spark.createDataFrame(rows, "g string, k long, x double")
    out = {r.g: r for r in H.normality(df, ["g"], "x", "k", max_n=5000).collect()}
    assert (out["big"].n_total, out["big"].n_tested, out["big"].capped) == (6000, 5000, True)
    assert abs(out["big"].shapiro_w - shapiro_wilk(big)[0]) < 0.01
    assert (out["small"].n_tested, out["small"].capped) == (300, False)
    assert out["small"].shapiro_w == pytest.approx(shapiro_wilk(small)[0])


def test_shapiro_known_value():
    # W and p of 1, 2, 3, 4, 5 as SciPy reports them for Royston's algorithm
    w, p = shapiro_wilk([1.0, 2.0, 3.0, 4.0, 5.0])
    assert abs(w - 0.9867621) < 1e-6 and abs(p - 0.9671739) < 1e-6
