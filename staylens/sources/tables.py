"""Declared schemas and Parquet readers for the raw snapshot tables.

Every raw table is read with an explicit schema, so a file with a drifting
type fails loudly instead of silently changing the profile.  Callers pass
the folder that holds ``<table>.parquet`` files; nothing here names a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()

_LISTING_COLUMNS = [
    ("id", _L), ("listing_url", _S), ("scrape_id", _L), ("last_scraped", _S), ("source", _S),
    ("name", _S), ("description", _S), ("neighborhood_overview", _S), ("picture_url", _S),
    ("host_id", _L), ("host_url", _S), ("host_name", _S), ("host_since", _S),
    ("host_location", _S), ("host_about", _S), ("host_response_time", _S),
    ("host_response_rate", _S), ("host_acceptance_rate", _S), ("host_is_superhost", _S),
    ("host_thumbnail_url", _S), ("host_picture_url", _S), ("host_neighbourhood", _S),
    ("host_listings_count", _D), ("host_total_listings_count", _D), ("host_verifications", _S),
    ("host_has_profile_pic", _S), ("host_identity_verified", _S), ("neighbourhood", _S),
    ("neighbourhood_cleansed", _S), ("neighbourhood_group_cleansed", _S), ("latitude", _D),
    ("longitude", _D), ("property_type", _S), ("room_type", _S), ("accommodates", _L),
    ("bathrooms", _D), ("bathrooms_text", _S), ("bedrooms", _D), ("beds", _D),
    ("amenities", _S), ("price", _S), ("minimum_nights", _L), ("maximum_nights", _L),
    ("minimum_minimum_nights", _D), ("maximum_minimum_nights", _D),
    ("minimum_maximum_nights", _D), ("maximum_maximum_nights", _D),
    ("minimum_nights_avg_ntm", _D), ("maximum_nights_avg_ntm", _D), ("calendar_updated", _S),
    ("has_availability", _S), ("availability_30", _L), ("availability_60", _L),
    ("availability_90", _L), ("availability_365", _L), ("calendar_last_scraped", _S),
    ("number_of_reviews", _L), ("number_of_reviews_ltm", _L), ("number_of_reviews_l30d", _L),
    ("availability_eoy", _L), ("number_of_reviews_ly", _L), ("estimated_occupancy_l365d", _L),
    ("estimated_revenue_l365d", _D), ("first_review", _S), ("last_review", _S),
    ("review_scores_rating", _D), ("review_scores_accuracy", _D),
    ("review_scores_cleanliness", _D), ("review_scores_checkin", _D),
    ("review_scores_communication", _D), ("review_scores_location", _D),
    ("review_scores_value", _D), ("license", _S), ("instant_bookable", _S),
    ("calculated_host_listings_count", _L), ("calculated_host_listings_count_entire_homes", _L),
    ("calculated_host_listings_count_private_rooms", _L),
    ("calculated_host_listings_count_shared_rooms", _L), ("reviews_per_month", _D),
]


def _schema(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS = {
    "listings": _schema(_LISTING_COLUMNS),
    "calendar": _schema([("listing_id", _L), ("date", _DT), ("available", _S), ("price", _S),
                         ("adjusted_price", _S), ("minimum_nights", _L), ("maximum_nights", _L)]),
    "reviews": _schema([("listing_id", _L), ("id", _L), ("date", _DT), ("reviewer_id", _L),
                        ("reviewer_name", _S), ("comments", _S)]),
    "neighbourhoods": _schema([("neighbourhood_group", _S), ("neighbourhood", _S)]),
    "neighbourhood_shapes": _schema([("neighbourhood", _S), ("neighbourhood_group", _S),
                                     ("geometry", _S)]),
}

RAW_TABLES = ("listings", "calendar", "reviews", "neighbourhoods")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``<base>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Snapshot:
    """Lazy handles on the raw tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
