import numpy as np
import pandas as pd

from staylens.operators import estimation as E


def test_bootstrap_interval_close_to_exact_resampling(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.lognormal(5, 0.5, 400))
    df = spark.createDataFrame(pd.DataFrame({"g": "a", "x": x}))
    r = E.bootstrap_median_ci(df, "g", "x", 1000, 0.95, 42).collect()[0]
    meds = np.median(rng.choice(x, size=(4000, len(x)), replace=True), axis=1)
    lo, hi = np.percentile(meds, [2.5, 97.5])
    assert abs(r.ci_median_lower / lo - 1) < 0.05 and abs(r.ci_median_upper / hi - 1) < 0.05
    assert r.median == float(np.median(x)) and r.ci_median_lower <= r.ci_median_upper


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"k": np.arange(300), "a": rng.integers(0, 10, 300).astype(float)})
    pdf["b"] = pdf["a"] * 2 + rng.normal(size=300)
    pdf["c"] = rng.normal(size=300)
    pdf.loc[5, "c"] = np.nan
    m = E.spearman_matrix(spark.createDataFrame(pdf), ["a", "b", "c"]).toPandas()
    exp = pdf.dropna()[["a", "b", "c"]].corr(method="spearman")
    for r in m.itertuples():
        assert abs(r.rho - exp.loc[r.variable_1, r.variable_2]) < 1e-9 and r.n == 299


def test_mean_interval(spark):
    x = np.array([1.0, 2.0, 3.0, 4.0, 10.0])
    r = E.mean_ci(spark.createDataFrame(pd.DataFrame({"g": "a", "x": x})), "g", "x").collect()[0]
    half = 2.7764451051977987 * x.std(ddof=1) / np.sqrt(5)
    assert abs(r.ci_lower - (x.mean() - half)) < 1e-9 and r.median == 3.0


def test_bootstrap_matches_resampling_at_every_size(spark):
    rng = np.random.default_rng(10)
    groups = {n: np.round(rng.lognormal(5, 0.4, n), 1) for n in (1, 2, 5, 500, 501, 50_000)}
    pdf = pd.concat([pd.DataFrame({"g": n, "x": x}) for n, x in groups.items()])
    out = {r.g: r for r in E.bootstrap_median_ci(spark.createDataFrame(pdf), "g", "x", 1000, 0.95, 42).collect()}
    for n, x in groups.items():
        medians = [np.median(rng.choice(x, size=n)) for _ in range(1000)]
        low, high = np.percentile(medians, [2.5, 97.5])
        assert out[n].n == n and out[n].median == float(np.median(x))
        assert abs(out[n].ci_median_lower / low - 1) < 0.05 and abs(out[n].ci_median_upper / high - 1) < 0.05
