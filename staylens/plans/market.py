"""Market analyses for hosts and investors: revenue by area, nights that can be booked, and what guests write."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT, DatasetConfig
from staylens.functions.parsing import is_t
from staylens.operators.forecast import forecast_months, month_number, month_start
from staylens.operators.overlap import most_alike
from staylens.operators.prediction import materialize
from staylens.operators.segments import nearer_to, two_means
from staylens.plans.common import calendar_nights, listings_with_area, snapshot

#: Fewest listings, or reviews with a word, for a figure to count as reliable.
MIN_SUPPORT = 10


def area_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Estimated yearly revenue and occupied nights by area and room type, with each one's share of the city."""
    rows = listings_with_area(spark, base).where(~F.col("price_is_sentinel")).select(
        "neighbourhood_name", "room_type", F.col("estimated_revenue_l365d").alias("revenue"),
        F.col("estimated_occupancy_l365d").alias("occupied")).where("revenue is not null")
    found = rows.groupBy("neighbourhood_name", "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum("revenue").cast("double").alias("total_revenue"),
        F.median("revenue").alias("median_revenue"), F.median("occupied").alias("median_occupied_nights"))
    # One row for each area and room type is left to add up.
    city = F.sum("total_revenue").over(Window.partitionBy())
    return found.select("neighbourhood_name", "room_type", "n_listings", "total_revenue",
                        F.when(city != 0, F.col("total_revenue") / city).alias("revenue_share"), "median_revenue",
                        "median_occupied_nights", (F.col("n_listings") >= MIN_SUPPORT).alias("is_reliable"))


def bookable_nights(spark: SparkSession, base: str) -> DataFrame:
    """Per listing, the free nights that lie in a stay which the calendar's minimum and maximum allow.

    The first night of a stay sets its limits; a night without limits starts none.
    """
    nights = calendar_nights(snapshot(spark, base).calendar).select(
        "listing_id", "date", "minimum_nights", "maximum_nights", is_t("available").alias("free"), F.unix_date("date").alias("day"))
    # Consecutive free days keep the same distance to their row number.
    same_kind = Window.partitionBy("listing_id", "free").orderBy("day")
    run = Window.partitionBy("listing_id", "free", "run")
    nights = nights.withColumn("run", F.col("day") - F.row_number().over(same_kind))
    nights = nights.withColumn("stay", F.least("maximum_nights", F.max("day").over(run) - F.col("day") + 1))
    possible = (F.col("free") & F.col("maximum_nights").isNotNull() & (F.col("stay") >= 1)
                & (F.col("stay") >= F.col("minimum_nights")))
    nights = nights.withColumn("stay", F.when(possible, F.col("stay")))
    reached = F.max(F.col("day") + F.col("stay")).over(run.orderBy("day"))
    return nights.withColumn("booked", reached > F.col("day")).groupBy("listing_id").agg(
        F.count_if("free").alias("available_nights"), F.count_if("booked").alias("bookable_nights"),
        F.coalesce(F.max("stay"), F.lit(0)).cast("bigint").alias("longest_stay"),
        F.min(F.when(F.col("stay").isNotNull(), F.col("date"))).alias("first_arrival"))


def area_review_terms(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The words that most set each area's reviews apart from the city's.

    A word's score is its share of the area's reviews times the log of how far that exceeds its share of all.
    """
    areas = listings_with_area(spark, base).select("listing_id", "neighbourhood_name")
    reviews = (snapshot(spark, base).reviews.dropDuplicates(["id"]).where("comments is not null")
               .select("listing_id", "comments").join(areas, "listing_id"))
    words = F.regexp_extract_all(F.regexp_replace("comments", "<[^>]*>", " "), F.lit(r"(\p{L}+)"))
    # The empty word stands in every review once, so its counts are the numbers of reviews.
    terms = F.explode(F.array_append(F.array_distinct(F.transform(words, F.lower)), F.lit("")))
    counts = materialize(reviews.select("neighbourhood_name", terms.alias("term"))
                         .groupBy("neighbourhood_name", "term").agg(F.count(F.lit(1)).alias("n_reviews")))
    sizes = counts.where("term = ''").select("neighbourhood_name", F.col("n_reviews").alias("area_size"))
    city_size = sizes.agg(F.sum("area_size")).first()[0]
    scored = (counts.where("term <> ''")
              .withColumn("in_city", F.sum("n_reviews").over(Window.partitionBy("term")))
              .where(F.col("n_reviews") >= MIN_SUPPORT).join(sizes, "neighbourhood_name")
              .withColumn("share_area", F.col("n_reviews") / F.col("area_size"))
              .withColumn("share_city", F.col("in_city") / F.lit(city_size).cast("double"))
              .where("share_area > share_city")
              .withColumn("score", F.col("share_area") * F.log(F.col("share_area") / F.col("share_city"))))
    best = Window.partitionBy("neighbourhood_name").orderBy(F.col("score").desc(), "term")
    return scored.withColumn("term_rank", F.row_number().over(best)).where(F.col("term_rank") <= top).select(
        "neighbourhood_name", "term_rank", "term", "n_reviews", "share_area", "share_city", "score")


def guests_also_stayed(spark: SparkSession, base: str) -> DataFrame:
    """For every listing the ten others whose guests overlap most with its own."""
    found = most_alike(snapshot(spark, base).reviews, "listing_id", "reviewer_id")
    return found.select(F.col("group").alias("listing_id"), F.col("rank").alias("similar_rank"),
                        F.col("other").alias("other_listing_id"), F.col("shared").alias("shared_guests"), "overlap")


def area_demand_forecast(spark: SparkSession, base: str, cfg: DatasetConfig = DEFAULT) -> DataFrame:
    """Reviews expected per area and month for the year from the snapshot's month on.

    The year before is forecast as well, from older reviews only, beside what was counted.
    """
    taken = date.fromisoformat(cfg.snapshot_date)
    start = taken.year * 12 + taken.month - 1
    areas = listings_with_area(spark, base).select("listing_id", "neighbourhood_name")
    # Counted per listing before areas are looked up, so a listing with very many reviews is a few rows.
    months = (snapshot(spark, base).reviews.select("id", "listing_id", month_number("date").alias("month"))
              .dropDuplicates(["id"]).groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("n")))
    counts = materialize(months.join(areas, "listing_id").groupBy("neighbourhood_name", "month")
                         .agg(F.sum("n").alias("n")))
    return forecast_months(counts, "neighbourhood_name", start).select(
        "neighbourhood_name", month_start("month").alias("month"), (F.col("month") >= start).alias("is_future"),
        F.col("counted").alias("n_reviews"), F.col("expected").alias("expected_reviews"))


def host_segments(spark: SparkSession, base: str) -> DataFrame:
    """Professional and casual hosts, by the number of their listings and the share of those at a shared address.

    Both measures weigh the same; one that is the same for all hosts is left out.  Without any, all are casual.
    """
    places = (snapshot(spark, base).listings.select("id", "host_id", "latitude", "longitude").dropDuplicates(["id"])
              .groupBy("host_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))
    together = (F.col("n") > 1) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    hosts = materialize(places.groupBy("host_id").agg(
        F.sum("n").alias("n_listings"), F.coalesce(F.sum(F.when(together, F.col("n"))), F.lit(0)).alias("n_together"))
        .withColumn("colocated_share", F.col("n_together") / F.col("n_listings"))
        .withColumn("size", F.log("n_listings")))
    measures = ("size", "colocated_share")
    spread = hosts.agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(m) for m in measures]).first()
    scaled = hosts.select("*", *[(F.col(m) / spread[m] if spread[m] else F.lit(0.0)).alias(c)
                                 for m, c in zip(measures, ("x", "y"), strict=True)])
    segment = F.lit("casual")
    if any(spread):
        # Hosts with equal measures are one weighted point, so there are far fewer points than hosts.
        one, other = two_means(scaled.groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight")))
        professional, casual = sorted((one, other), key=lambda mean: [round(v, 9) for v in mean], reverse=True)
        segment = F.when(nearer_to(professional, casual), "professional").otherwise("casual")
    return scaled.select("host_id", "n_listings", "colocated_share", segment.alias("segment"))
