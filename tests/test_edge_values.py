"""Values at the edges: nulls against values, constant groups, empty groups and text that only looks like numbers."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.functions.distributions import f_tail, t_ppf
from staylens.functions.parsing import parse_currency
from staylens.operators.hypothesis import mann_whitney
from staylens.operators.quality import key_audit
from staylens.operators.regression import omnibus
from staylens.plans import model


def test_rows_that_differ_in_which_column_is_null_conflict(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None), (2, "y", None), (2, "y", None), (3, "z", "z")],
                               "id long, a string, b string")
    r = key_audit(df, "t", ["id"]).first()
    assert (r.n_repeated_keys, r.n_conflicting_keys) == (2, 1)


@pytest.mark.parametrize("rows, counts", [
    ([(0.1, True)] * 7 + [(0.3, False)] * 9, (7, 9)), ([], (0, 0)), ([(4.87, True)] * 3, (3, 0))])
def test_constant_and_empty_groups_have_no_effect_size(spark, rows, counts):
    r = mann_whitney(spark.createDataFrame(rows, "x double, g boolean"), "x", F.col("g")).first()
    assert (r.n1, r.n2) == counts and r.cohens_d is None and r.d_label is None


def test_effect_size_of_close_values(spark):
    rows = [(1e6 + k / 100, True) for k in range(5)] + [(1e6 + k / 100 + 0.01, False) for k in range(5)]
    r = mann_whitney(spark.createDataFrame(rows, "x double, g boolean"), "x", F.col("g")).first()
    assert r.cohens_d == pytest.approx(-0.01 / (0.00025 ** 0.5), rel=1e-4) and r.d_label == "medium"


def test_only_plain_numbers_are_prices(spark):
    texts = ["$1,250.00", "12d", "12f", "0x1p3", "Infinity", "NaN", "", None, " 7 ", "-3.5"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = [r.p for r in df.orderBy("k").select(parse_currency("t").alias("p")).collect()]
    assert found == [1250.0, None, None, None, None, None, None, None, 7.0, -3.5]


def test_tails_cost_the_same_at_any_size(spark):
    """Quantiles as in published tables; the two-sided tail of a quantile gives its level back."""
    published = {1: 12.7062047364, 2: 4.30265272975, 10: 2.22813885196, 30: 2.04227245630, 120: 1.97993040508}
    for dof, wanted in published.items():
        assert t_ppf(0.975, dof) == pytest.approx(wanted, rel=1e-10) and t_ppf(0.025, dof) == -t_ppf(0.975, dof)
    f_tail(1.0, 2, 3)
    began = time.perf_counter()
    for dof in (10, 399, 400, 10_000, 10**6, 10**9):
        for level in (0.9, 0.95, 0.999):
            assert f_tail(t_ppf((1 + level) / 2, dof) ** 2, 1, dof) == pytest.approx(1 - level, rel=1e-6)
    assert time.perf_counter() - began < 18 * 0.02
    assert f_tail(4.10282101, 2, 10) == pytest.approx(0.05, rel=1e-6)


def test_omnibus_of_symmetric_and_skewed_values():
    symmetric = omnibus(0.0, 3.0, 200)
    assert symmetric == pytest.approx(omnibus(1e-12, 3.0, 200)) and symmetric < 0.2
    assert omnibus(0.5, 3.0, 200) == omnibus(-0.5, 3.0, 200) > 7
    # Under normality the statistic is a chi-square with two degrees of freedom, whose mean is 2.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 100))
    x -= x.mean(axis=1, keepdims=True)
    m2, m3, m4 = ((x**k).mean(axis=1) for k in (2, 3, 4))
    found = np.array([omnibus(s, k, 100) for s, k in zip(m3 / m2**1.5, m4 / m2**2, strict=True)])
    assert found.mean() == pytest.approx(2, abs=0.2) and (found > 5.99).mean() == pytest.approx(0.055, abs=0.015)


def test_star_schema_stores_its_tables(spark, sf01):
    fact = model.star_schema(spark, sf01)
    assert spark.table("fact_listing").count() == fact.count() == fact.select("listing_id").distinct().count()
    assert spark.table("dim_date").count() == spark.read.parquet(f"{sf01}/calendar.parquet").select("date").distinct().count()
    hosts = spark.table("dim_host")
    assert fact.join(hosts, "host_key", "left_anti").count() == 0
    cleaned = model.clean_listings_table(spark, sf01)
    assert cleaned.select("id").distinct().count() == fact.count()
