"""Data-quality analyses over the raw snapshot tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT
from staylens.operators import quality as Q
from staylens.operators.cleaning import cleaning_audit as _cleaning_audit
from staylens.operators.dimensions import orphan_counts
from staylens.plans.common import keep, snapshot, star, warehouse
from staylens.sources.sinks import write_json_document
from staylens.sources.tables import RAW_TABLES

log = logging.getLogger(__name__)

_NA_TABLES = ("listings", "neighbourhoods")

KEYS = (("listings", ("id",)), ("calendar", ("listing_id", "date")), ("reviews", ("id",)),
        ("neighbourhoods", ("neighbourhood",)), ("neighbourhood_shapes", ("neighbourhood",)))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Type, missing and distinct counts for every column of the four raw tables."""
    snap = snapshot(spark, base)
    return _union([Q.profile_columns(snap.table(t), t, na_tokens=t in _NA_TABLES) for t in RAW_TABLES])


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Column profiles with each table's duplicate-row counts repeated on its rows.

    They are stored, and published with the counts of broken rules as the JSON document ``data_quality_report``.
    """
    snap = snapshot(spark, base)
    dups = _union([Q.duplicate_summary(snap.table(t)).withColumn("table_name", F.lit(t)) for t in RAW_TABLES])
    prof = column_profiles(spark, base)
    report = keep(spark, base, "column_profiles", prof.join(
        dups.select("table_name", "duplicate_surplus", "duplicate_members"), "table_name", "left"))
    write_json_document({"profiles": report, "rules": validate_rules(spark, base)},
                        f"{warehouse(spark, base)}/data_quality_report",
                        {"city": DEFAULT.city, "snapshot_date": DEFAULT.snapshot_date})
    return report


def duplicate_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeated rows per raw table: surplus copies, group members and the largest group."""
    snap = snapshot(spark, base)
    tables = (*RAW_TABLES, "neighbourhood_shapes")
    return _union([Q.duplicate_summary(snap.table(t)).select(F.lit(t).alias("table_name"), "*") for t in tables])


def validate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Listings rows breaking the price, coordinate and minimum-night rules."""
    return Q.validate_rules(snapshot(spark, base).listings)


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Area names missing from the lookup and listing ids missing from listings.

    The number of listings that stay without a host or area key for it is logged.
    """
    snap = snapshot(spark, base)
    listings = snap.listings
    log.info("orphans: %s", orphan_counts(star(spark, base).fact))
    return _union([
        Q.orphan_values(listings, "neighbourhood_cleansed", snap.neighbourhoods, "neighbourhood",
                        "listings.neighbourhood_cleansed"),
        Q.orphan_values(snap.calendar, "listing_id", listings, "id", "calendar.listing_id"),
        Q.orphan_values(snap.reviews, "listing_id", listings, "id", "reviews.listing_id"),
    ])


def key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Natural-key presence, uniqueness and agreement for each table."""
    snap = snapshot(spark, base)
    return _union([Q.key_audit(snap.table(t), t, list(k)) for t, k in KEYS])


def host_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Hosts whose attributes disagree or are missing across their listings."""
    listings = snapshot(spark, base).listings.distinct()
    return Q.attribute_conflicts(listings.where(F.col("host_id").isNotNull()), "host_id", "id",
                                 list(DEFAULT.host_attributes))


def collision_groups(spark: SparkSession, base: str) -> DataFrame:
    """Listings sharing one host and identical coordinates, reported not removed."""
    return Q.collision_groups(snapshot(spark, base).listings, ["host_id", "latitude", "longitude"], "id")


def profile_samples(spark: SparkSession, base: str) -> DataFrame:
    """Up to three smallest distinct values of every text column of the raw tables."""
    snap = snapshot(spark, base)
    rows = []
    for t in RAW_TABLES:
        df = snap.table(t)
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for c, vals in Q.first_distinct_values(df, text, 3).items():
            rows += [(t, c, i + 1, v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "table_name string, column_name string, sample_rank int, sample_text string")


def profile_samples_head(spark: SparkSession, base: str) -> DataFrame:
    """The first three values of every column of listings and of the area lookup, repeats kept."""
    snap = snapshot(spark, base)
    return _union([Q.head_samples(snap.listings, "listings", ["id"]),
                   Q.head_samples(snap.neighbourhoods, "neighbourhoods", ["neighbourhood"])])


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """What listings cleaning changed, counted over all rows."""
    return _cleaning_audit(snapshot(spark, base).listings)


def approx_column_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counts of every raw column (HyperLogLog++, 1% error)."""
    snap = snapshot(spark, base)
    return _union([Q.approx_distinct_columns(snap.table(t), t) for t in RAW_TABLES])


# Reference SQL (DuckDB dialect) for the rule and orphan counts.
VALIDATE_RULES_SQL = """
WITH l AS (SELECT TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DOUBLE) AS p, latitude, longitude,
                  minimum_nights FROM listings)
SELECT 'price_negative' AS rule, COUNT(*) FILTER (WHERE p < 0) AS n_violations, COUNT(*) AS n_rows FROM l
UNION ALL
SELECT 'latitude_out_of_range', COUNT(*) FILTER (WHERE latitude IS NULL OR latitude NOT BETWEEN -90 AND 90),
       COUNT(*) FROM l
UNION ALL
SELECT 'longitude_out_of_range', COUNT(*) FILTER (WHERE longitude IS NULL OR longitude NOT BETWEEN -180 AND 180),
       COUNT(*) FROM l
UNION ALL
SELECT 'minimum_nights_below_1', COUNT(*) FILTER (WHERE minimum_nights < 1), COUNT(*) FROM l
"""

ORPHAN_KEYS_SQL = """
SELECT 'listings.neighbourhood_cleansed' AS source, neighbourhood_cleansed AS key_value, COUNT(*) AS n_rows
FROM listings WHERE neighbourhood_cleansed IS NOT NULL
  AND neighbourhood_cleansed NOT IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'calendar.listing_id', CAST(listing_id AS VARCHAR), COUNT(*) FROM calendar
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL) GROUP BY listing_id
UNION ALL
SELECT 'reviews.listing_id', CAST(listing_id AS VARCHAR), COUNT(*) FROM reviews
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL) GROUP BY listing_id
"""
