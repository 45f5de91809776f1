"""What analyses store and publish, read back and compared with what they return."""

import csv
import glob
import json

import pandas as pd
import pytest

from staylens.plans import estimation, model, quality, regression, stats
from staylens.plans.common import warehouse
from staylens.sources.sinks import current_table


def document(folder):
    (path,) = glob.glob(f"{folder}/part-*.json")
    return json.loads(open(path).read())


def table(folder):
    (path,) = glob.glob(f"{folder}/part-*.csv")
    return list(csv.DictReader(open(path)))


def rows(df):
    return sorted((r.asDict() for r in df.collect()), key=str)


def close(found, expected):
    """Equal up to rounding in number text; JSON keeps nulls."""
    assert len(found) == len(expected)
    for a, b in zip(sorted(found, key=str), sorted(expected, key=str)):
        assert a.keys() == b.keys()
        for k in a:
            assert a[k] == (pytest.approx(b[k], rel=1e-12) if isinstance(b[k], float) else b[k]), k


def test_tables_are_stored_and_replaced(spark, sf01):
    for _ in range(2):
        for name, build in (("dim_host", model.dim_host), ("dim_neighbourhood", model.dim_neighbourhood),
                            ("dim_date", model.dim_date), ("calendar", model.calendar_ingest),
                            ("fact_listing", model.star_schema)):
            built = build(spark, sf01)
            assert rows(current_table(spark, warehouse(spark, sf01), name)) == rows(built) != []


def test_published_results(spark, sf01):
    folder = warehouse(spark, sf01)
    found = rows(stats.hypothesis_suite(spark, sf01))
    said = document(f"{folder}/hypothesis_test_results")
    close(said["hypotheses"], found)
    close(said["normality"], rows(stats.normality_checks(spark, sf01)))
    found = rows(regression.price_regression(spark, sf01))
    said = document(f"{folder}/regression_results")
    close(said["coefficients"], found)
    close(said["fit"], rows(regression.ols_fit_stats(spark, sf01)))
    close(said["vif"], rows(regression.vif(spark, sf01)))
    found = {r.room_type: r for r in estimation.price_intervals_by_room_type(spark, sf01).collect()}
    said = table(f"{folder}/ci_by_room_type")
    assert len(said) == len(found)
    for r in said:
        assert float(r["mean_price"]) == pytest.approx(found[r["room_type"]].mean_price, abs=0.006)
        assert float(r["ci_median_lower"]) <= float(r["median_price"]) <= float(r["ci_median_upper"])
    rho = {(r.variable_1, r.variable_2): r.rho for r in estimation.price_correlations(spark, sf01).collect()}
    said = table(f"{folder}/correlation_matrix")
    assert [r["variable"] for r in said] == estimation.CORRELATION_COLUMNS
    assert all(float(r[c]) == pytest.approx(rho[r["variable"], c]) for r in said for c in estimation.CORRELATION_COLUMNS)


def test_quality_report_is_published(spark, sf01):
    found = rows(quality.quality_report(spark, sf01))
    said = document(f"{warehouse(spark, sf01)}/data_quality_report")
    close(said["profiles"], found)
    close(said["rules"], rows(quality.validate_rules(spark, sf01)))
    assert said["snapshot_date"] == "2026-03-14"


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_first_samples(spark, request, name):
    folder = request.getfixturevalue(name)
    missing = {"", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
    expected = set()
    for t, key in (("listings", "id"), ("neighbourhoods", "neighbourhood")):
        ordered = pd.read_parquet(f"{folder}/{t}.parquet").sort_values(key, kind="stable")
        for c in ordered:
            values = [v for v in ordered[c] if not pd.isna(v) and v not in missing][:3]
            if t == "listings" and ordered[c].dtype == float and c not in prediction_longs(spark, folder):
                values = [format(v, "f").rstrip("0") + "0" * float(v).is_integer() for v in values]
            expected |= {(t, c, k, str(int(v)) if isinstance(v, float) else str(v)) for k, v in enumerate(values, 1)}
    assert {tuple(r) for r in quality.profile_samples_head(spark, folder).collect()} == expected


def prediction_longs(spark, folder):
    """Whole-number columns, which pandas reads as floats where values are missing."""
    return {c for c, kind in spark.read.parquet(f"{folder}/listings.parquet").dtypes if kind == "bigint"}


def test_numbers_show_all_digits(spark):
    from staylens.operators.quality import head_samples

    df = spark.createDataFrame([(1, 1e-5), (2, float("nan")), (3, 1.5e22), (4, -0.1), (5, 7.0)], "id long, x double")
    found = {r.sample_rank: r.sample_text for r in head_samples(df, "t", ["id"]).where("column_name = 'x'").collect()}
    assert found == {1: "0.00001", 2: "15000000000000000000000.0", 3: "-0.1"}
