"""Star schema: area, host and date dimensions and the listing fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT, DatasetConfig
from staylens.operators.cleaning import clean_listings
from staylens.operators.ordering import row_positions

HOST_DIM_COLUMNS = ("host_name", "host_since", "host_location", "host_response_time",
                    "host_response_rate", "host_acceptance_rate", "host_is_superhost",
                    "host_listings_count", "host_identity_verified")

FACT_COLUMNS = (
    "listing_id", "host_key", "neighbourhood_key", "room_type", "property_category",
    "accommodates", "bedrooms", "bathrooms", "bathroom_is_shared", "price", "price_is_sentinel",
    "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
    "number_of_reviews_ltm", "review_scores_rating", "review_scores_cleanliness",
    "review_scores_location", "review_scores_value", "estimated_occupancy_l365d",
    "estimated_revenue_l365d", "host_is_superhost", "instant_bookable", "has_reviews",
    "license_disclosed", "first_review", "last_review", "host_since",
)


def dim_neighbourhood(neighbourhoods: DataFrame) -> DataFrame:
    """One row per distinct area name, keyed 1..n in code-point order of the name.

    The area lookup is a fixed, small table (about a hundred names per city),
    so a plain ordered window is the right tool here.
    """
    names = (neighbourhoods.where(F.col("neighbourhood").isNotNull())
             .groupBy("neighbourhood").agg(F.min("neighbourhood_group").alias("neighbourhood_group")))
    w = Window.orderBy("neighbourhood")
    return names.select(F.row_number().over(w).cast("bigint").alias("neighbourhood_key"),
                        F.col("neighbourhood").alias("neighbourhood_name"),
                        F.col("neighbourhood_group").cast("string").alias("neighbourhood_group"))


def dim_host(clean: DataFrame, order_col: str = "id", columns=HOST_DIM_COLUMNS) -> DataFrame:
    """One row per host; each attribute is its first non-null value in ``order_col`` order.

    ``min_by(value, when(value is not null, order))`` picks, per column
    independently, the value on the earliest row that has one.  It is a
    partial aggregate, so a host with thousands of listings is combined on
    the map side.  Host keys are dense 1..n in ascending host id.
    """
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in columns]
    hosts = clean.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(*aggs)
    keyed = row_positions(hosts, "host_id", out_col="host_key")
    return keyed.select("host_key", "host_id", *columns)


def dim_date(calendar: DataFrame, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """One row per distinct calendar date with weekday (0 = Sunday), weekend, season and festival flags."""
    dates = calendar.select(F.col("date").alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
    return dates.select("date_key", *date_flags("date_key", cfg))


def date_flags(date_col: str, cfg: DatasetConfig = DEFAULT, with_year: bool = True) -> list:
    d = F.col(date_col)
    month = F.month(d).cast("bigint")
    dow = (F.dayofweek(d) - 1).cast("bigint")
    season = (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
              .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn"))
    cols = []
    if with_year:
        cols.append(F.year(d).cast("bigint").alias("year"))
    cols += [month.alias("month"), dow.alias("day_of_week"),
             dow.isin(*cfg.weekend_days).alias("is_weekend"), season.alias("season"),
             month.isin(*cfg.festival_months).alias("is_festival_month")]
    return cols


def listing_rows(clean: DataFrame) -> DataFrame:
    """Fact-table rows without surrogate keys: one per distinct listing id, fact column names.

    Keeps ``host_id`` and ``neighbourhood_cleansed`` so analyses that only
    group by host or area can skip the key lookups (host keys map one-to-one
    onto host ids, area keys onto matched area names).
    """
    rows = clean.dropDuplicates(["id"]).withColumnsRenamed({"id": "listing_id"}) \
        .drop("price", "bathrooms") \
        .withColumnsRenamed({"price_clean": "price", "bathrooms_filled": "bathrooms"})
    keep = [c for c in FACT_COLUMNS if c not in ("host_key", "neighbourhood_key")]
    return rows.select(*keep, "host_id", "neighbourhood_cleansed")


def fact_listing(clean: DataFrame, hosts: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per distinct listing id, joined to its host and area keys.

    Both joins are left joins so a listing whose area is missing from the
    lookup keeps its row with a null key.  The dimensions are small next to
    the listings, and adaptive execution broadcasts them once their measured
    size is under the broadcast threshold.
    """
    listings = clean.dropDuplicates(["id"])
    joined = (listings
              .join(hosts.select("host_id", "host_key"), "host_id", "left")
              .join(areas.select(F.col("neighbourhood_name").alias("neighbourhood_cleansed"),
                                 "neighbourhood_key"), "neighbourhood_cleansed", "left"))
    renamed = joined.withColumnsRenamed({"id": "listing_id"}) \
        .drop("price", "bathrooms") \
        .withColumnsRenamed({"price_clean": "price", "bathrooms_filled": "bathrooms"})
    return renamed.select(*FACT_COLUMNS)


def orphan_counts(fact: DataFrame) -> dict[str, int]:
    """Fact rows without a host key and without an area key."""
    return fact.agg(F.count_if(F.col("host_key").isNull()).alias("null_host_key"),
                    F.count_if(F.col("neighbourhood_key").isNull()).alias("null_neighbourhood_key")).first().asDict()


@dataclass
class StarSchema:
    clean: DataFrame
    fact: DataFrame
    dim_host: DataFrame
    dim_neighbourhood: DataFrame
    dim_date: DataFrame | None


def build_star_schema(listings: DataFrame, neighbourhoods: DataFrame,
                      calendar: DataFrame | None = None, cfg: DatasetConfig = DEFAULT) -> StarSchema:
    clean = clean_listings(listings, cfg)
    hosts = dim_host(clean)
    areas = dim_neighbourhood(neighbourhoods)
    dates = dim_date(calendar, cfg) if calendar is not None else None
    return StarSchema(clean, fact_listing(clean, hosts, areas), hosts, areas, dates)
