"""More analyses checked against direct pandas computations on the sf0.01 tables."""

import ast
import json
import os

import numpy as np
import pandas as pd
import pytest

from staylens.config import AMENITY_KEYWORDS, NA_TOKENS
from staylens.plans import activity, explore, quality, stats


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def load(sf01, name):
    return pd.read_parquet(os.path.join(sf01, f"{name}.parquet"))


def parse_list(text):
    if text is None:
        return []
    t = text.strip()
    try:
        v = json.loads(t)
    except ValueError:
        try:
            v = ast.literal_eval(t) if t.startswith("['") else None
        except (ValueError, SyntaxError):
            v = None
    return [x for x in v if isinstance(x, str)] if isinstance(v, list) else []


def test_column_profiles(spark, folder):
    sf01 = folder
    got = quality.column_profiles(spark, sf01).toPandas().set_index(["table_name", "column_name"])
    for table in ("listings", "reviews", "neighbourhoods"):
        df = load(sf01, table)
        for c in df.columns:
            s = df[c]
            missing = s.isna()
            if table != "reviews" and s.dtype == object:
                missing |= s.isin(NA_TOKENS)
            r = got.loc[(table, c)]
            assert r.n_rows == len(df) and r.n_missing == int(missing.sum()), (table, c)
            assert r.n_distinct == s[~missing].nunique(), (table, c)


def test_profile_samples(spark, folder):
    sf01 = folder
    got = quality.profile_samples(spark, sf01).toPandas()
    df = load(sf01, "listings")
    for c in ("name", "host_response_time", "amenities"):
        vals = sorted(df[c].dropna().unique(), key=lambda v: [ord(ch) for ch in v])[:3]
        assert got[(got.table_name == "listings") & (got.column_name == c)].sort_values("sample_rank") \
            .sample_text.tolist() == vals


def test_amenities(spark, folder):
    sf01 = folder
    df = load(sf01, "listings").drop_duplicates("id")
    lists = df.set_index("id")["amenities"].map(parse_list)
    feats = activity.amenity_features(spark, sf01).toPandas().set_index("listing_id")
    for lid, items in lists.items():
        assert feats.loc[lid, "amenity_count"] == len(items)
        for name, kw in AMENITY_KEYWORDS:
            assert feats.loc[lid, name] == any(kw in x.lower() for x in items)
    prev = activity.amenity_prevalence(spark, sf01).toPandas().set_index("amenity")
    counts = pd.Series([a for items in lists for a in set(items)]).value_counts()
    assert len(prev) == len(counts)
    for a, n in counts.items():
        assert prev.loc[a, "n_listings"] == n and abs(prev.loc[a, "share"] - n / len(lists)) < 1e-12


def test_cleaning_audit_and_skewness(spark, folder):
    sf01 = folder
    raw = load(sf01, "listings")
    price = pd.to_numeric(raw["price"].str.replace(r"[$,]", "", regex=True), errors="coerce")
    got = {r.metric: r.value for r in quality.cleaning_audit(spark, sf01).collect()}
    assert got["rows"] == len(raw)
    assert got["price_sentinel"] == int(((price - 9999).abs() <= 0.09999001).sum())
    assert got["price_unreadable"] == int((raw["price"].notna() & price.isna()).sum())
    dedup = raw.drop_duplicates("id")
    p = pd.to_numeric(dedup["price"].str.replace(r"[$,]", "", regex=True), errors="coerce")
    p = p[p.notna() & ((p - 9999).abs() > 0.09999001) & (p > 0)]
    sk = {r.series: r for r in explore.price_skewness(spark, sf01).collect()}
    for name, x in (("price", p), ("log_price", np.log(p))):
        m2, m3 = ((x - x.mean()) ** 2).mean(), ((x - x.mean()) ** 3).mean()
        assert sk[name].n == len(x) and abs(sk[name].skewness_population - m3 / m2 ** 1.5) < 1e-9
        assert abs(sk[name].skewness_adjusted - x.skew()) < 1e-9


def test_room_price_test_on_real_rows(spark, folder):
    sf01 = folder
    raw = load(sf01, "listings").drop_duplicates("id")
    p = pd.to_numeric(raw["price"].str.replace(r"[$,]", "", regex=True), errors="coerce")
    ok = p.notna() & ((p - 9999).abs() > 0.09999001)
    a = p[ok & (raw.room_type == "Entire home/apt")].to_numpy()
    b = p[ok & (raw.room_type == "Private room")].to_numpy()
    r = stats.compare_room_prices(spark, sf01).collect()[0]
    ranks = pd.Series(np.concatenate([a, b])).rank().to_numpy()
    u = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    assert (r.n1, r.n2) == (len(a), len(b)) and abs(r.u_statistic - u) < 1e-9
    assert r.median1 == pytest.approx(np.median(a)) and r.median2 == pytest.approx(np.median(b))


def test_key_audit(spark, folder):
    got = {r.table_name: r for r in quality.key_audit(spark, folder).collect()}
    for table, keys in (("listings", ["id"]), ("calendar", ["listing_id", "date"]), ("reviews", ["id"])):
        df = load(folder, table)
        keyed = df.dropna(subset=keys)
        sizes = keyed.groupby(keys).size()
        variants = keyed.drop_duplicates().groupby(keys).size()
        r = got[table]
        assert (r.n_rows, r.n_null_keys) == (len(df), len(df) - len(keyed))
        assert (r.n_distinct_keys, r.n_repeated_keys, r.n_conflicting_keys) == (
            len(sizes), int((sizes > 1).sum()), int((variants > 1).sum()))


def test_host_conflicts_and_collisions(spark, folder):
    df = load(folder, "listings").drop_duplicates()
    df = df[df.host_id.notna()]
    got = {(r.host_id, r.attribute): r for r in quality.host_attribute_conflicts(spark, folder).collect()}
    expected = {}
    for a in ("host_name", "host_since", "host_location", "host_response_time", "host_response_rate",
              "host_acceptance_rate", "host_is_superhost", "host_listings_count", "host_identity_verified"):
        for h, g in df.groupby("host_id"):
            nv, nn = g[a].dropna().nunique(), int(g[a].isna().sum())
            if nv >= 2 or (nv >= 1 and nn >= 1):
                expected[(h, a)] = (g.id.nunique(), nv, nn)
    assert {k: (v.n_listings, v.n_values, v.n_null) for k, v in got.items()} == expected
    pts = df.dropna(subset=["latitude", "longitude"])
    groups = pts.groupby(["host_id", "latitude", "longitude"]).id.apply(lambda s: sorted(set(s)))
    groups = groups[groups.map(len) >= 2]
    got_c = {(r.host_id, r.latitude, r.longitude): list(r.listing_ids) for r in
             quality.collision_groups(spark, folder).collect()}
    assert got_c == groups.to_dict()


def test_review_reconcile_and_spread(spark, folder):
    lst = load(folder, "listings").drop_duplicates("id").set_index("id")
    rev = load(folder, "reviews").drop_duplicates("id")
    obs = rev.groupby("listing_id").agg(n=("id", "nunique"), first=("date", "min"), last=("date", "max"))
    got = {r.listing_id: r for r in activity.review_count_reconcile(spark, folder).collect()}
    assert set(got) == set(lst.index) | set(obs.index)
    for lid, r in got.items():
        if lid not in lst.index:
            assert r.status == "no_listing"
            continue
        n = int(obs.n.get(lid, 0))
        assert r.n_reviews == n
        if lst.loc[lid, "number_of_reviews"] != n:
            assert r.status == "count_mismatch"
    areas = set(load(folder, "neighbourhoods").neighbourhood.dropna())
    spread = {r.host_id: r for r in explore.host_area_spread(spark, folder).collect()}
    for h, g in lst.reset_index().groupby("host_id"):
        matched = g[g.neighbourhood_cleansed.isin(areas)]
        r = spread[h]
        assert r.n_listings == len(g) and r.n_areas == matched.neighbourhood_cleansed.nunique()
        if len(matched):
            counts = matched.neighbourhood_cleansed.value_counts()
            best = sorted(counts[counts == counts.max()].index, key=lambda v: [ord(c) for c in v])[0]
            assert r.main_area == best and abs(r.main_area_share - counts.max() / len(g)) < 1e-12
        else:
            assert r.main_area is None


def test_area_price_per_guest(spark, folder):
    raw = load(folder, "listings").drop_duplicates("id")
    p = pd.to_numeric(raw["price"].str.replace(r"[$,]", "", regex=True), errors="coerce")
    areas = set(load(folder, "neighbourhoods").neighbourhood.dropna())
    ok = p.notna() & ((p - 9999).abs() > 0.09999001) & raw.neighbourhood_cleansed.isin(areas) & (raw.accommodates > 0)
    d = raw[ok].assign(ppg=(p[ok] / raw[ok].accommodates))
    exp = d.groupby("neighbourhood_cleansed").ppg.agg(["size", "median"])
    exp = exp[exp["size"] >= 10]
    got = {r.neighbourhood_name: r for r in explore.area_price_per_guest(spark, folder).collect()}
    assert set(got) == set(exp.index)
    for name, row in exp.iterrows():
        assert got[name].n_listings == row["size"] and abs(got[name].median_price_per_guest - row["median"]) < 1e-9


def test_area_price_per_guest_with_reliable_areas(spark, data_root):
    # the larger folder has areas with at least ten priced listings
    test_area_price_per_guest(spark, os.path.join(data_root, "sf0.1"))
