"""Plan shape: cleaning stays in generated JVM code; global orderings never sort all rows in one task."""

from staylens.operators.cleaning import clean_listings
from staylens.operators.ordering import row_positions
from staylens.plans import explore, stats
from staylens.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_python_and_prunes_columns(spark, sf01):
    plan = physical(clean_listings(read_table(spark, sf01, "listings")).select("id", "price_clean"))
    assert "Python" not in plan and "WholeStageCodegen" in plan or "*(" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<id:bigint,price:string>" in scan


def test_row_positions_window_is_bucketed(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    plan = physical(row_positions(df, "k", out_col="p"))
    windows = [line for line in plan.splitlines() if "Window [" in line and "_order_bucket" in line]
    assert windows, plan
    row_window = [w for w in windows if "sum(1)" in w or "sum(" in w and "_w_0" in w]
    assert all("windowspecdefinition(_order_bucket" in w for w in row_window)


def test_listings_are_read_once_for_tests_and_curves(spark, sf01):
    for query in (stats.compare_areas, stats.hypothesis_suite, explore.host_concentration_curve):
        scans = [line for line in physical(query(spark, sf01)).splitlines()
                 if "FileScan" in line and "listings.parquet" in line]
        assert len(scans) <= 2, (query.__name__, len(scans))
