"""Shared building blocks of the named analyses."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT, DatasetConfig
from staylens.operators.cleaning import clean_listings
from staylens.operators.dimensions import StarSchema, build_star_schema, dim_neighbourhood, listing_rows
from staylens.session import checkpoint_dir
from staylens.sources.sinks import replace_table
from staylens.sources.tables import Snapshot


def warehouse(spark: SparkSession, base: str) -> str:
    """The folder for stored tables and reports of the snapshot at ``base``, the same one on every run."""
    key = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse/{key}"


def keep(spark: SparkSession, base: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as a table of the snapshot, in place of what an earlier run stored, and return the table."""
    return replace_table(df, warehouse(spark, base), name)


def snapshot(spark: SparkSession, base: str) -> Snapshot:
    return Snapshot(spark, base)


def star(spark: SparkSession, base: str, cfg: DatasetConfig = DEFAULT, with_dates: bool = False) -> StarSchema:
    snap = Snapshot(spark, base)
    return build_star_schema(snap.listings, snap.neighbourhoods, snap.calendar if with_dates else None, cfg)


def valid_price(df: DataFrame, price_col: str = "price", sentinel_col: str = "price_is_sentinel") -> DataFrame:
    """Rows with a readable price that is not the placeholder value."""
    return df.where(F.col(price_col).isNotNull() & ~F.col(sentinel_col))


def ordinary_price(df: DataFrame, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """Valid prices below the ordinary-price limit, used by distribution views."""
    return valid_price(df).where(F.col("price") < cfg.ordinary_price_limit)


def calendar_nights(calendar: DataFrame) -> DataFrame:
    """Calendar rows, one per (listing_id, date); repeated deliveries collapse."""
    return calendar.dropDuplicates(["listing_id", "date"])


def listings(spark: SparkSession, base: str, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """The fact table's rows (one per distinct listing id) without surrogate keys."""
    return listing_rows(clean_listings(Snapshot(spark, base).listings, cfg))


def listings_with_area(spark: SparkSession, base: str, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """Listing rows whose area name matches the lookup exactly, with the area key and name."""
    return match_areas(listings(spark, base, cfg), Snapshot(spark, base).neighbourhoods)


def match_areas(rows: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Those of the listing rows whose area name matches the lookup, with the area key and name."""
    areas = dim_neighbourhood(neighbourhoods)
    return rows.join(
        areas.select(F.col("neighbourhood_name").alias("neighbourhood_cleansed"), "neighbourhood_key",
                     "neighbourhood_name"), "neighbourhood_cleansed", "inner")
