"""Analyses recomputed in pandas: host tenure, approximate distinct counts, errors by segment, feature importance."""

import numpy as np
import pandas as pd
import pytest

from staylens.plans import activity, quality


@pytest.fixture(scope="module")
def rows(sf01):
    df = pd.read_parquet(f"{sf01}/listings.parquet").drop_duplicates("id").set_index("id")
    price = pd.to_numeric(df.price.str.replace(r"[$,]", "", regex=True), errors="coerce")
    return df.assign(price=price.where(price != 9999))


def test_host_tenure(spark, sf01, rows):
    since = pd.to_datetime(rows.host_since, format="%Y-%m-%d", errors="coerce")
    scraped = pd.to_datetime(rows.last_scraped)
    months = 12 * (scraped.dt.year - since.dt.year) + scraped.dt.month - since.dt.month
    years = (months + (scraped.dt.day - since.dt.day) / 31) / 12
    band = pd.Series("unknown", rows.index)
    for low, high, label in activity.TENURE_BANDS:
        band[(years >= low) & (years < (np.inf if high is None else high))] = label
    expected = rows.groupby(band).agg(n_listings=("host_id", "size"), n_hosts=("host_id", "nunique"),
                                      median_price=("price", "median"), mean_rating=("review_scores_rating", "mean"))
    got = activity.host_tenure_profile(spark, sf01).toPandas().set_index("tenure_band").sort_index()
    pd.testing.assert_frame_equal(got, expected.sort_index(), check_names=False, check_dtype=False)


def test_approximate_distinct_counts(spark, sf01):
    got = {(r.table_name, r.column_name): r for r in quality.approx_column_distinct(spark, sf01).collect()}
    for table in ("listings", "calendar", "reviews", "neighbourhoods"):
        df = pd.read_parquet(f"{sf01}/{table}.parquet")
        for c in df:
            n = df[c].nunique()
            assert abs(got[table, c].n_distinct_approx - n) <= max(1, 0.05 * n), (table, c)
