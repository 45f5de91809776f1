"""Exploratory analyses checked against direct pandas computations."""

import os

import numpy as np
import pandas as pd
import pytest

from staylens.plans import explore


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(folder):
    df = pd.read_parquet(f"{folder}/listings.parquet").drop_duplicates("id")
    text = df.price.str.replace(r"[$,\s]", "", regex=True)
    df["price"] = pd.to_numeric(text, errors="coerce")
    df["valid"] = df.price.notna() & ~np.isclose(df.price, 9999)
    names = set(pd.read_parquet(f"{folder}/neighbourhoods.parquet").neighbourhood.dropna())
    df["area"] = df.neighbourhood_cleansed.where(df.neighbourhood_cleansed.isin(names))
    return df


def same(got, expected, keys):
    """Equal rows and columns in any order; missing values equal each other."""
    got = got.toPandas()[list(expected.columns)].sort_values(keys).reset_index(drop=True)
    expected = expected.sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-9)


def area_medians(rows):
    m = rows[rows.valid].groupby("area").price.agg(["size", "median"]).reset_index()
    m.columns = ["neighbourhood_name", "n_listings", "median_price"]
    m["reliable"] = m.n_listings >= 10
    m["median_price_reliable"] = m.median_price.where(m.reliable)
    return m


def test_area_medians(spark, folder, rows):
    m = area_medians(rows)
    same(explore.area_price_medians(spark, folder), m, ["neighbourhood_name"])
    top = m[m.reliable].sort_values(["median_price", "neighbourhood_name"], ascending=[False, True]).head(5)
    top = top.assign(area_rank=range(1, len(top) + 1))[["area_rank", "neighbourhood_name", "n_listings", "median_price"]]
    same(explore.top_areas_by_median(spark, folder), top, ["area_rank"])
    shapes = pd.read_parquet(f"{folder}/neighbourhood_shapes.parquet")[["neighbourhood", "geometry"]]
    joined = shapes.merge(m.rename(columns={"neighbourhood_name": "neighbourhood"}), "left", "neighbourhood")
    same(explore.boundary_stats(spark, folder),
         joined[["neighbourhood", "n_listings", "median_price_reliable", "geometry"]], ["neighbourhood", "geometry"])


def test_hosts(spark, folder, rows):
    counts = rows.groupby("host_id").size()
    sizes = counts.value_counts().rename_axis("n_listings").reset_index(name="n_hosts")
    sizes["share_of_hosts"] = sizes.n_hosts / len(counts)
    same(explore.host_portfolio_sizes(spark, folder), sizes, ["n_listings"])
    top = counts.reset_index(name="n_listings").sort_values(["n_listings", "host_id"], ascending=[False, True]).head(10)
    same(explore.top_hosts(spark, folder), top.assign(host_rank=range(1, len(top) + 1)), ["host_rank"])
    curve = explore.host_concentration_curve(spark, folder).toPandas().sort_values("host_rank")
    ordered = np.sort(counts)[::-1]
    assert curve.n_listings.tolist() == ordered.tolist() and curve.cum_listings.tolist() == ordered.cumsum().tolist()


def test_ratings_and_prices(spark, folder, rows):
    score = rows.review_scores_rating.dropna()
    shares = pd.DataFrame({"threshold": ["ge_4.8", "ge_4.5", "lt_4.0"], "n_rated": len(score),
                           "pct": [100 * (score >= 4.8).mean(), 100 * (score >= 4.5).mean(), 100 * (score < 4).mean()]})
    same(explore.rating_threshold_shares(spark, folder), shares, ["threshold"])
    usual = rows[rows.valid & (rows.price < 1000)]
    rooms = usual.groupby("room_type", dropna=False).price.agg(["size", "median", "mean"]).reset_index()
    rooms.columns = ["room_type", "n", "median_price", "mean_price"]
    same(explore.room_type_summary(spark, folder), rooms.assign(overall_median=usual.price.median()), ["room_type"])
    seen = usual[usual.review_scores_rating.notna() & (usual.number_of_reviews >= 1)]
    bins = pd.DataFrame({"x_bin": np.floor(4 * np.log10(seen.number_of_reviews)), "y_bin": seen.price // 50})
    same(explore.reviews_price_density(spark, folder), bins.groupby(["x_bin", "y_bin"]).size().reset_index(name="n"),
         ["x_bin", "y_bin"])


def test_segments(spark, folder, rows):
    mix = rows[rows.area.notna()].groupby(["area", "room_type"], dropna=False).size().reset_index(name="n")
    mix["share"] = mix.n / mix.groupby("area").n.transform("sum")
    same(explore.room_type_area_mix(spark, folder), mix.rename(columns={"area": "neighbourhood_name"}),
         ["neighbourhood_name", "room_type"])
    got = explore.segment_means(spark, folder).toPandas()
    areas = got[got.segment_type == "area"].set_index("segment")
    known = rows[rows.area.notna()]
    for name, group in known.groupby("area"):
        assert areas.n[name] == len(group) and np.isclose(areas.mean_value[name], group.accommodates.mean())
    assert len(areas) == known.area.nunique() and np.allclose(areas.overall_mean, known.accommodates.mean())
    hosts, rated = got[got.segment_type == "superhost"].set_index("segment"), rows[rows.review_scores_rating.notna()]
    assert np.isclose(hosts.mean_value["true"], rated[rated.host_is_superhost == "t"].review_scores_rating.mean())
    assert hosts.n.sum() == len(rated) and np.allclose(hosts.overall_mean, rated.review_scores_rating.mean())
