"""Stage entry points: ingest, profile, model, analyse and predict.

Each stage is its own process, reads what the previous stage stored and
replaces its own outputs on a rerun::

    python -m staylens.plans.jobs ingest   --source RAW --warehouse WH
    python -m staylens.plans.jobs profile  --source RAW --out REPORTS --city NAME --snapshot 2026-03-14
    python -m staylens.plans.jobs model    --source RAW --warehouse WH
    python -m staylens.plans.jobs analyse  --warehouse WH --out REPORTS
    python -m staylens.plans.jobs predict  --warehouse WH --out REPORTS

``RAW`` holds ``<table>.parquet`` folders, or the CSV exports when
``--csv`` is given (``listings.csv``, ``calendar.csv``, ``reviews.csv``,
``neighbourhoods.csv``).
"""

from __future__ import annotations

import argparse
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DatasetConfig
from staylens.operators import dimensions as D
from staylens.operators import prediction as M
from staylens.operators import quality as Q
from staylens.operators.amenities import amenity_flags
from staylens.plans import estimation as EP
from staylens.plans import regression as RP
from staylens.plans import stats as ST
from staylens.plans.common import valid_price
from staylens.session import build_session
from staylens.sources import files
from staylens.sources.sinks import read_stored, register_tables, store_table, write_json_document
from staylens.sources.tables import RAW_TABLES, read_table

log = logging.getLogger("staylens")


def raw(spark: SparkSession, source: str, name: str, csv: bool) -> DataFrame:
    if not csv:
        return read_table(spark, source, name)
    path = f"{source.rstrip('/')}/{name}.csv"
    return {"listings": files.read_listings_csv, "calendar": files.read_calendar_csv,
            "reviews": files.read_reviews_csv, "neighbourhoods": files.read_lookup_csv}[name](spark, path)


def ingest(spark: SparkSession, source: str, warehouse: str, csv: bool = False) -> dict:
    """Store the typed calendar and the reviews; return the stored row counts."""
    counts = {"calendar": store_table(files.type_calendar(raw(spark, source, "calendar", csv)), warehouse, "calendar"),
              "reviews": store_table(raw(spark, source, "reviews", csv), warehouse, "reviews")}
    log.info("stored rows: %s", counts)
    return counts


def profile(spark: SparkSession, source: str, out: str, cfg: DatasetConfig, csv: bool = False) -> None:
    """Profile the four raw tables, count duplicates and rule violations, publish one JSON report."""
    tables = {t: raw(spark, source, t, csv) for t in RAW_TABLES}
    profiles = reduce(lambda a, b: a.unionByName(b), [
        Q.profile_columns(df, t, na_tokens=t in ("listings", "neighbourhoods")) for t, df in tables.items()])
    dups = reduce(lambda a, b: a.unionByName(b), [
        Q.duplicate_summary(df).select(F.lit(t).alias("table_name"), "*") for t, df in tables.items()])
    order = {"listings": ["id"], "calendar": ["listing_id", "date"], "reviews": ["id"],
             "neighbourhoods": ["neighbourhood"]}
    samples = reduce(lambda a, b: a.unionByName(b), [Q.head_samples(df, t, order[t]) for t, df in tables.items()])
    table_sizes = profiles.groupBy("table_name").agg(F.max("n_rows").alias("n_rows"),
                                                     F.count(F.lit(1)).alias("n_columns"))
    write_json_document({"tables": table_sizes, "profiles": profiles, "samples": samples, "duplicates": dups,
                         "rules": Q.validate_rules(tables["listings"])},
                        f"{out.rstrip('/')}/data_quality_report", {"city": cfg.city, "snapshot_date": cfg.snapshot_date})


def model(spark: SparkSession, source: str, warehouse: str, cfg: DatasetConfig, csv: bool = False) -> dict:
    """Clean listings, build and store the star schema; the calendar comes from the ingest stage."""
    calendar = read_stored(spark, warehouse, "calendar")
    st = D.build_star_schema(raw(spark, source, "listings", csv), raw(spark, source, "neighbourhoods", csv),
                             calendar, cfg)
    counts = {}
    for name, df in (("dim_neighbourhood", st.dim_neighbourhood), ("dim_host", st.dim_host),
                     ("dim_date", st.dim_date), ("fact_listing", st.fact)):
        counts[name] = store_table(df, warehouse, name)
    register_tables(spark, warehouse, list(counts))
    fact = read_stored(spark, warehouse, "fact_listing")
    counts.update(D.orphan_counts(fact))
    log.info("star schema: %s", counts)
    store_table(amenity_flags(raw(spark, source, "listings", csv)), warehouse, "amenity_features")
    return counts


def analyse(spark: SparkSession, warehouse: str, out: str) -> None:
    """Hypothesis tests, intervals, correlations and the regression, from the stored star schema."""
    fact = read_stored(spark, warehouse, "fact_listing")
    out = out.rstrip("/")
    ST.publish_suite(fact, read_stored(spark, warehouse, "dim_neighbourhood"), read_stored(spark, warehouse, "calendar"),
                     f"{out}/hypothesis_test_results")
    EP.publish_intervals(valid_price(fact), f"{out}/ci_by_room_type")
    EP.publish_correlations(valid_price(fact), f"{out}/correlation_matrix")
    RP.publish_regression(RP.design_of(fact), f"{out}/regression_results")


def predict(spark: SparkSession, warehouse: str, out: str) -> None:
    """Cross-validate the three models, keep out-of-fold predictions, save the models fitted on all rows."""
    fact = read_stored(spark, warehouse, "fact_listing")
    matrix = M.feature_matrix(fact, read_stored(spark, warehouse, "amenity_features"))
    preds = M.cv_predictions(matrix)
    store_table(preds, warehouse, "cv_predictions")
    preds = read_stored(spark, warehouse, "cv_predictions")
    write_json_document({"models": M.compare_models(preds),
                         "segments": M.residual_segments(preds, fact)}, f"{out.rstrip('/')}/model_comparison")
    for name in M.MODELS:
        M.fit(name, matrix).write().overwrite().save(f"{warehouse.rstrip('/')}/models/{name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="staylens")
    ap.add_argument("stage", choices=["ingest", "profile", "model", "analyse", "predict"])
    ap.add_argument("--source")
    ap.add_argument("--warehouse")
    ap.add_argument("--out")
    ap.add_argument("--csv", action="store_true")
    ap.add_argument("--city", default="city")
    ap.add_argument("--snapshot", default="2026-03-14")
    ap.add_argument("--master")
    a = ap.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(a.master)
    cfg = DatasetConfig(city=a.city, snapshot_date=a.snapshot)
    if a.stage == "ingest":
        ingest(spark, a.source, a.warehouse, a.csv)
    elif a.stage == "profile":
        profile(spark, a.source, a.out, cfg, a.csv)
    elif a.stage == "model":
        model(spark, a.source, a.warehouse, cfg, a.csv)
    elif a.stage == "analyse":
        analyse(spark, a.warehouse, a.out)
    else:
        predict(spark, a.warehouse, a.out)


if __name__ == "__main__":
    main()
