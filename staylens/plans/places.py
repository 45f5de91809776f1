"""Analyses by place: areas that hold a listing, and prices around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.cleaning import clean_listings
from staylens.operators.spatial import locate, nearby_prices, on_earth, shape_index
from staylens.plans.common import snapshot

#: Fewest comparable listings for a median to count as reliable.
MIN_COMPARABLES = 10


def listing_boundary_check(spark: SparkSession, base: str) -> DataFrame:
    """The boundary polygons that hold each listing, compared with the area that it states.

    ``status`` is match, mismatch, outside (in no polygon) or no_location (coordinates missing or off the earth).
    """
    snap = snapshot(spark, base)
    rows = snap.listings.select("id", "neighbourhood_cleansed", "latitude", "longitude").dropDuplicates(["id"])
    found = locate(rows, shape_index(snap.neighbourhood_shapes, "neighbourhood"))
    status = (F.when(~on_earth(), "no_location").when(F.size("located") == 0, "outside")
              .when(F.array_contains("located", F.col("neighbourhood_cleansed")), "match").otherwise("mismatch"))
    return found.select(F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("stated_area"),
                        F.col("located").alias("located_areas"), status.alias("status"))


def price_comparables(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's nightly price against similar listings within a kilometre.

    Similar listings have a usable price, the same room type and room for one guest more or less at most.
    """
    usable = F.when(~F.col("price_is_sentinel"), F.col("price_clean"))
    rows = clean_listings(snapshot(spark, base).listings).dropDuplicates(["id"]).select(
        F.col("id").alias("listing_id"), "latitude", "longitude", F.col("room_type").alias("kind"),
        F.col("accommodates").alias("size"), usable.alias("price"))
    found = rows.select("listing_id", "price").join(nearby_prices(rows), "listing_id", "left")
    n = F.coalesce("n_near", F.lit(0).cast("long"))
    return found.select(
        "listing_id", "price", n.alias("n_comparables"), F.col("median_near").alias("median_price"),
        F.when(F.col("median_near") != 0, 100 * (F.col("price") / F.col("median_near") - 1)).alias("price_gap_pct"),
        (n >= MIN_COMPARABLES).alias("is_reliable"))
