"""Star schema, dimensions and typed ingestion of the calendar."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import dimensions as D
from staylens.operators.cleaning import clean_listings
from staylens.plans.common import keep, snapshot
from staylens.sources.files import type_calendar

log = logging.getLogger(__name__)


def dim_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Area dimension: one row per distinct area name, keys in code-point order; stored."""
    return keep(spark, base, "dim_neighbourhood", D.dim_neighbourhood(snapshot(spark, base).neighbourhoods))


def dim_host(spark: SparkSession, base: str) -> DataFrame:
    """Host dimension: one row per host, each attribute its first non-null value by listing id; stored."""
    return keep(spark, base, "dim_host", D.dim_host(clean_listings(snapshot(spark, base).listings)))


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension over the calendar's distinct dates; stored."""
    return keep(spark, base, "dim_date", D.dim_date(snapshot(spark, base).calendar))


def star_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Build the star schema on the stored calendar, store its four tables and register them for SQL.

    Orphans (fact rows without a host or area key) are logged.
    """
    snap = snapshot(spark, base)
    built = D.build_star_schema(snap.listings, snap.neighbourhoods, calendar_ingest(spark, base))
    tables = {"dim_host": built.dim_host, "dim_neighbourhood": built.dim_neighbourhood, "dim_date": built.dim_date,
              "fact_listing": built.fact}
    tables = {name: keep(spark, base, name, table) for name, table in tables.items()}
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    log.info("orphans: %s", D.orphan_counts(tables["fact_listing"]))
    return tables


def star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the star schema; returns the fact table."""
    return star_tables(spark, base)["fact_listing"]


def clean_listings_table(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned listings, stored so that later stages can read them."""
    return keep(spark, base, "clean_listings", clean_listings(snapshot(spark, base).listings))


def calendar_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The raw calendar typed, with boolean availability and repeated rows kept; stored, its row count logged."""
    calendar = keep(spark, base, "calendar", type_calendar(snapshot(spark, base).calendar))
    log.info("stored %d calendar rows", calendar.count())
    return calendar


# Reference SQL (DuckDB dialect) for the dimensions and the typed calendar.
DIM_DATE_SQL = """
SELECT date AS date_key, CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       CAST(dayofweek(date) AS BIGINT) AS day_of_week, dayofweek(date) IN (0, 6) AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       month(date) = 8 AS is_festival_month
FROM (SELECT DISTINCT date FROM calendar WHERE date IS NOT NULL)
"""

DIM_NEIGHBOURHOOD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY neighbourhood) AS BIGINT) AS neighbourhood_key,
       neighbourhood AS neighbourhood_name, neighbourhood_group
FROM (SELECT neighbourhood, min(neighbourhood_group) AS neighbourhood_group FROM neighbourhoods
      WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood)
"""

CALENDAR_INGEST_SQL = """
SELECT listing_id, date, CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
       price, adjusted_price, minimum_nights, maximum_nights
FROM calendar
"""
