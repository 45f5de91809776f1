"""Market analyses checked against direct computations in pandas and plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from math import log

import pandas as pd
import pytest

from staylens.plans import activity, market


@pytest.fixture(scope="module")
def rows(sf01):
    df = pd.read_parquet(f"{sf01}/listings.parquet").drop_duplicates("id")
    names = set(pd.read_parquet(f"{sf01}/neighbourhoods.parquet").neighbourhood.dropna())
    return df[df.neighbourhood_cleansed.isin(names)]


def test_area_revenue(spark, sf01, rows):
    rows = rows[rows.estimated_revenue_l365d.notna() & (rows.price != "$9,999.00")]
    expected = rows.groupby(["neighbourhood_cleansed", "room_type"]).agg(
        n=("id", "size"), total=("estimated_revenue_l365d", "sum"), median=("estimated_revenue_l365d", "median"),
        nights=("estimated_occupancy_l365d", "median"))
    got = market.area_revenue(spark, sf01).toPandas().set_index(["neighbourhood_name", "room_type"]).sort_index()
    assert list(got.index) == list(expected.index) and abs(got.revenue_share.sum() - 1) < 1e-9
    for column, wanted in (("n_listings", "n"), ("total_revenue", "total"), ("median_revenue", "median"),
                           ("median_occupied_nights", "nights")):
        pd.testing.assert_series_equal(got[column], expected[wanted], check_names=False, check_dtype=False)
    assert (got.is_reliable == (got.n_listings >= 10)).all()


def test_area_profile(spark, sf01, rows):
    nights = pd.read_parquet(f"{sf01}/calendar.parquet").drop_duplicates(["listing_id", "date"])
    nights = nights.merge(rows[["id", "neighbourhood_cleansed"]], left_on="listing_id", right_on="id")
    free = (nights.available == "t").groupby(nights.neighbourhood_cleansed).mean() * 100
    per = rows.groupby("neighbourhood_cleansed").agg(n=("id", "size"), hosts=("host_id", "nunique"))
    price = pd.to_numeric(rows.price.str.replace(r"[$,]", "", regex=True), errors="coerce").where(lambda p: p != 9999)
    prices = price.groupby(rows.neighbourhood_cleansed).agg(["count", "median"])
    got = activity.area_profile(spark, sf01).toPandas().set_index("neighbourhood_name").sort_index()
    assert len(got) == 112 and (got[~got.index.isin(per.index)].n_listings == 0).all()
    got = got.loc[per.index]
    assert (got.n_listings == per.n).all() and (got.n_hosts == per.hosts).all() and (got.n_priced == prices["count"]).all()
    pd.testing.assert_series_equal(got.median_price, prices["median"].where(prices["count"] >= 10), check_names=False)
    pd.testing.assert_series_equal(got.pct_available, free.reindex(per.index), check_names=False)


def test_approximate_summaries(spark, sf01, rows):
    reviews = pd.read_parquet(f"{sf01}/reviews.parquet")
    exact = reviews.groupby(pd.to_datetime(reviews.date).dt.to_period("M")).agg(
        n=("id", "size"), reviewers=("reviewer_id", "nunique"), listings=("listing_id", "nunique"))
    got = activity.approx_monthly_reviewers(spark, sf01).toPandas()
    got = got.set_index(pd.to_datetime(got.month).dt.to_period("M")).sort_index()
    assert (got.n_rows == exact.n).all()
    for column, wanted in ((got.n_reviewers_approx, exact.reviewers), (got.n_listings_approx, exact.listings)):
        assert ((column - wanted).abs() <= (0.05 * wanted).clip(lower=2)).all()
    share = reviews.listing_id.value_counts(normalize=True)
    hot = {r.listing_id: r.share_approx for r in activity.approx_hot_listings(spark, sf01).collect()}
    assert set(share[share >= 0.01].index) <= set(hot) <= set(share[share >= 0.005].index)
    assert all(abs(share[k] - v) < 0.001 for k, v in hot.items())
    price = pd.to_numeric(rows.price.str.replace(r"[$,]", "", regex=True), errors="coerce").where(lambda p: p != 9999)
    groups = {k: v.dropna() for k, v in price.groupby(rows.neighbourhood_cleansed) if v.notna().any()}
    found = activity.approx_area_price_quantiles(spark, sf01).collect()
    assert {r.neighbourhood_name: r.n for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        values = groups[r.neighbourhood_name]
        for q, v in zip((0.1, 0.25, 0.5, 0.75, 0.9), (r.p10, r.p25, r.p50, r.p75, r.p90), strict=True):
            slack = 0.01 * r.n + 1
            assert (values == v).any() and (values < v).sum() + 1 - slack <= q * r.n <= (values <= v).sum() + slack


def stays(nights):
    """All possible stays of one listing, tried one by one: sets of dates."""
    for first, (free, low, high) in nights.items():
        stay, day = [], first
        while nights.get(day, ("f",))[0] == "t" and len(stay) < high:
            stay.append(day)
            day += dt.timedelta(1)
            if len(stay) >= low:
                yield list(stay)


def test_bookable_nights(spark, tmp_path):
    # Calendars made up for the test: "t" and "f" are nights, "-" a missing date; limits change by night.
    made = [(1, "tttttf", [7] * 6, 30), (2, "tttfttttt-tt", [4, 2, 3, 1, 9, 3, 3, 1, 1, 1, 3, 2], 4), (3, "fff", [1] * 3, 9),
            (4, "ttttt", [9, 9, 2, 9, 9], 2), (5, "tt", [0, 0], 1)]
    start, table = dt.date(2026, 3, 14), []
    for listing, marks, low, high in made:
        table += [(listing, start + dt.timedelta(k), m, low[k], high) for k, m in enumerate(marks) if m != "-"]
    spark.createDataFrame(table + table[:3], "listing_id long, date date, available string, minimum_nights long, "
                          "maximum_nights long").write.parquet(str(tmp_path / "calendar.parquet"))
    got = {r.listing_id: tuple(r)[1:] for r in market.bookable_nights(spark, str(tmp_path)).collect()}
    for listing, *_ in made:
        nights = {d: (a, low, high) for i, d, a, low, high in table if i == listing}
        found = list(stays(nights))
        assert got[listing] == (sum(a == "t" for a, *_ in nights.values()), len({d for s in found for d in s}),
                                max(map(len, found), default=0), min((s[0] for s in found), default=None))


def test_area_review_terms(spark, sf01, rows):
    reviews = pd.read_parquet(f"{sf01}/reviews.parquet").drop_duplicates("id").dropna(subset="comments")
    area = dict(zip(rows.id, rows.neighbourhood_cleansed))
    sizes, counts, city = Counter(), defaultdict(Counter), Counter()
    for listing, text in zip(reviews.listing_id, reviews.comments):
        if listing in area:
            terms = {w.lower() for w in re.findall(r"[^\W\d_]+", re.sub("<[^>]*>", " ", text))}
            sizes[area[listing]] += 1
            counts[area[listing]].update(terms)
            city.update(terms)
    expected = {}
    for name, found in counts.items():
        scored = [(-n / sizes[name] * log(n / sizes[name] / (city[t] / sizes.total())), t) for t, n in found.items()
                  if n >= 10 and n / sizes[name] > city[t] / sizes.total()]
        expected |= {(name, k): (t, -s) for k, (s, t) in enumerate(sorted(scored)[:10], 1)}
    got = {(r.neighbourhood_name, r.term_rank): (r.term, r.score) for r in market.area_review_terms(spark, sf01).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    assert all(abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)
    assert sum(got[k][0] == expected[k][0] for k in got) >= 0.98 * len(got)  # equal scores may round apart
