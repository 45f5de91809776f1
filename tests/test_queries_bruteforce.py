"""Analyses checked against direct NumPy/pandas computations over the same Parquet tables."""

import os

import numpy as np
import pandas as pd
import pytest

from staylens.plans import explore, regression


@pytest.fixture(scope="module")
def fact(sf01):
    raw = pd.read_parquet(os.path.join(sf01, "listings.parquet")).drop_duplicates("id")
    price = pd.to_numeric(raw["price"].str.replace(r"[$,]", "", regex=True), errors="coerce")
    text_baths = pd.to_numeric(raw["bathrooms_text"].str.extract(r"([\d.]+)")[0], errors="coerce")
    return pd.DataFrame({
        "listing_id": raw["id"], "host_id": raw["host_id"], "room_type": raw["room_type"], "price": price,
        "sentinel": (price - 9999.0).abs() <= 1e-8 + 1e-5 * 9999.0,
        "accommodates": raw["accommodates"].astype(float), "bedrooms": raw["bedrooms"],
        "bathrooms": raw["bathrooms"].fillna(text_baths), "minimum_nights": raw["minimum_nights"].astype(float),
        "review_scores_rating": raw["review_scores_rating"],
        "host_is_superhost": raw["host_is_superhost"].map({"t": 1.0, "f": 0.0}),
    })


def design(fact):
    d = fact[fact.price.notna() & ~fact.sentinel & (fact.price > 0)].dropna(
        subset=["accommodates", "bedrooms", "bathrooms", "minimum_nights", "review_scores_rating",
                "host_is_superhost", "room_type"]).sort_values("listing_id")
    levels = sorted(d.room_type.unique())
    x = np.column_stack([np.ones(len(d)), d[["accommodates", "bedrooms", "bathrooms", "minimum_nights",
                                             "review_scores_rating", "host_is_superhost"]].to_numpy()] +
                        [(d.room_type == lv).to_numpy(float) for lv in levels[1:]])
    return d, x, np.log(d.price.to_numpy()), levels


def test_regression_matches_lstsq(spark, sf01, fact):
    d, x, y, levels = design(fact)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r for r in regression.price_regression(spark, sf01).collect()}
    names = ["const", "accommodates", "bedrooms", "bathrooms", "minimum_nights", "review_scores_rating",
             "host_is_superhost"] + ["room_" + lv for lv in levels[1:]]
    for name, b in zip(names, beta):
        assert abs(got[name].estimate - b) < 1e-6 * max(1, abs(b))
    e = y - x @ beta
    diag = regression.ols_diagnostics(spark, sf01).collect()[0]
    assert abs(diag.durbin_watson - np.sum(np.diff(e) ** 2) / np.sum(e ** 2)) < 1e-9
    assert abs(diag.condition_number / np.linalg.cond(x) - 1) < 1e-6
    fit = regression.ols_fit_stats(spark, sf01).collect()[0]
    r2 = 1 - np.sum(e ** 2) / np.sum((y - y.mean()) ** 2)
    assert fit.n_obs == len(y) and abs(fit.r_squared - r2) < 1e-9


def test_vif_matches_auxiliary_regressions(spark, sf01, fact):
    d, x, y, levels = design(fact)
    got = [r.vif for r in regression.vif(spark, sf01).collect()]
    for j in range(1, x.shape[1]):
        others = np.delete(x, j, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        resid = x[:, j] - others @ coef
        r2 = 1 - resid @ resid / np.sum((x[:, j] - x[:, j].mean()) ** 2)
        if got[j - 1] is not None:
            assert abs(got[j - 1] - 1 / (1 - r2)) < 1e-6 * (1 / (1 - r2))


def test_concentration_curve(spark, sf01, fact):
    counts = fact.groupby("host_id").size()
    got = explore.host_concentration_curve(spark, sf01).toPandas().sort_values("host_rank")
    assert list(got.n_listings) == sorted(counts.to_list(), reverse=True)
    assert list(got.cum_listings) == list(np.cumsum(sorted(counts.to_list(), reverse=True)))
    assert got.host_rank.tolist() == list(range(1, len(counts) + 1))


def test_box_stats_and_histogram(spark, sf01, fact):
    ordinary = fact[fact.price.notna() & ~fact.sentinel & (fact.price < 1000)]
    got = {r.room_type: r for r in explore.room_type_box_stats(spark, sf01).collect()}
    for room, g in ordinary.groupby("room_type"):
        q1, med, q3 = np.percentile(g.price, [25, 50, 75])
        r = got[room]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        iqr = q3 - q1
        assert r.whisker_low == g.price[g.price >= q1 - 1.5 * iqr].min()
        assert r.n_outliers == int(((g.price < q1 - 1.5 * iqr) | (g.price > q3 + 1.5 * iqr)).sum())
    hist = explore.distribution_histograms(spark, sf01).toPandas()
    counts, edges = np.histogram(ordinary.price, bins=60)
    h = hist[hist.series == "price"].sort_values("bin")
    assert h.n.tolist() == counts.tolist()
    assert np.allclose(h.bin_lower.to_numpy(), edges[:-1])
