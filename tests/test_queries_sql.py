"""Analyses compared with their reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from staylens.plans import activity, explore, model, quality

CASES = [
    (explore.weekday_availability, explore.WEEKDAY_AVAILABILITY_SQL),
    (explore.weekend_availability_crosstab, explore.WEEKEND_AVAILABILITY_CROSSTAB_SQL),
    (explore.area_parking_prevalence, explore.AREA_PARKING_PREVALENCE_SQL),
    (explore.daily_availability, explore.DAILY_AVAILABILITY_SQL),
    (model.dim_date, model.DIM_DATE_SQL),
    (model.dim_neighbourhood, model.DIM_NEIGHBOURHOOD_SQL),
    (model.calendar_ingest, model.CALENDAR_INGEST_SQL),
    (quality.validate_rules, quality.VALIDATE_RULES_SQL),
    (quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (activity.monthly_review_volume, activity.MONTHLY_REVIEW_VOLUME_SQL),
    (activity.top_reviewers, activity.TOP_REVIEWERS_SQL),
    (activity.listing_calendar_reconcile, activity.LISTING_CALENDAR_RECONCILE_SQL),
]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "date") and callable(v.date):
        return v.date()
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder, sql):
    con = duckdb.connect()
    for t in ("listings", "calendar", "reviews", "neighbourhoods", "neighbourhood_shapes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, fn, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), folder_name)
    got = fn(spark, folder)
    expected = duck(folder, sql)
    assert rows_of([tuple(r) for r in got.collect()]) == rows_of(expected)
