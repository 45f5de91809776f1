"""Review activity, reconciliation between tables, area profiles and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.operators.amenities import amenity_flags, amenity_prevalence as _prevalence
from staylens.operators.summaries import top_k
from staylens.plans.common import calendar_nights, listings, snapshot, valid_price


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, one per review id (repeated deliveries are identical copies)."""
    return snapshot(spark, base).reviews.dropDuplicates(["id"])


def monthly_review_volume(spark: SparkSession, base: str) -> DataFrame:
    """Reviews, reviewed listings, reviewers and the busiest listing's share per month."""
    r = _reviews(spark, base).withColumn("month", F.trunc("date", "month"))
    per_listing = r.groupBy("month", "listing_id").agg(F.count(F.lit(1)).alias("_n"))
    by_listing = per_listing.groupBy("month").agg(F.sum("_n").alias("n_reviews"), F.count(F.lit(1)).alias("n_listings"),
                                                  F.max("_n").alias("_hot"))
    reviewers = r.groupBy("month").agg(F.count_distinct("reviewer_id").alias("n_reviewers"))
    out = by_listing.join(reviewers, "month")
    return out.select("month", F.col("n_reviews").cast("bigint"), F.col("n_listings").cast("bigint"),
                      F.col("n_reviewers").cast("bigint"), (F.col("_hot") / F.col("n_reviews")).alias("hot_share"))


def top_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most active reviewers with listings reviewed and active period."""
    r = _reviews(spark, base)
    per = r.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                       F.count_distinct("listing_id").alias("n_listings"),
                                       F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    top = top_k(per, 20, [F.col("n_reviews").desc(), F.col("reviewer_id").asc()], "reviewer_rank")
    return top.select(F.col("reviewer_rank").cast("int"), "reviewer_id", F.col("n_reviews").cast("bigint"),
                      F.col("n_listings").cast("bigint"), "first_date", "last_date")


def listing_calendar_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Stated 365-day availability against calendar rows, per listing id on either side."""
    snap = snapshot(spark, base)
    stated = snap.listings.dropDuplicates(["id"]).select(F.col("id").alias("listing_id"), "availability_365",
                                                         F.lit(True).alias("_has_listing"))
    cal = calendar_nights(snap.calendar).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("calendar_nights"), F.count_if(F.col("available") == "t").alias("calendar_available"))
    j = stated.join(cal.withColumn("_has_cal", F.lit(True)), "listing_id", "full_outer")
    nights = F.coalesce("calendar_nights", F.lit(0)).cast("bigint")
    avail = F.coalesce("calendar_available", F.lit(0)).cast("bigint")
    status = (F.when(F.col("_has_listing").isNull(), "no_listing").when(F.col("_has_cal").isNull(), "no_calendar")
              .when(avail == F.col("availability_365"), "match").otherwise("mismatch"))
    diff = F.when(F.col("_has_listing") & F.col("_has_cal"), avail - F.col("availability_365"))
    return j.select("listing_id", "availability_365", nights.alias("calendar_nights"), avail.alias("calendar_available"),
                    diff.cast("bigint").alias("difference"), status.alias("status"))


def review_count_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Stated review count and first/last review dates against the review rows."""
    snap = snapshot(spark, base)
    stated = snap.listings.dropDuplicates(["id"]).select(
        F.col("id").alias("listing_id"), "number_of_reviews", P.parse_iso_date("first_review").alias("listed_first"),
        P.parse_iso_date("last_review").alias("listed_last"), F.lit(True).alias("_has_listing"))
    obs = _reviews(spark, base).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.min("date").alias("observed_first"), F.max("date").alias("observed_last"))
    j = stated.join(obs, "listing_id", "full_outer")
    n = F.coalesce("n_reviews", F.lit(0)).cast("bigint")
    dates_differ = ~(F.col("listed_first").eqNullSafe(F.col("observed_first")) &
                     F.col("listed_last").eqNullSafe(F.col("observed_last")))
    status = (F.when(F.col("_has_listing").isNull(), "no_listing")
              .when(F.col("number_of_reviews") != n, "count_mismatch")
              .when(dates_differ, "date_mismatch").otherwise("match"))
    return j.select("listing_id", "number_of_reviews", n.alias("n_reviews"), "listed_first", "observed_first",
                    "listed_last", "observed_last", status.alias("status"))


def amenity_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Share of listings offering each distinct amenity, with the 20-60% model band marked."""
    return _prevalence(snapshot(spark, base).listings)


def amenity_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-listing amenity keyword flags and amenity count."""
    return amenity_flags(snapshot(spark, base).listings)


def area_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per area: listings, hosts, reliable median price, parking share and calendar availability."""
    from staylens.operators.dimensions import dim_neighbourhood

    snap = snapshot(spark, base)
    areas = dim_neighbourhood(snap.neighbourhoods)
    fact = listings(spark, base).join(areas.select(F.col("neighbourhood_name").alias("neighbourhood_cleansed"),
                                                   "neighbourhood_key"), "neighbourhood_cleansed")
    flags = amenity_flags(snap.listings).select("listing_id", "has_parking")
    f = fact.join(flags, "listing_id", "left")
    priced = F.col("price").isNotNull() & ~F.col("price_is_sentinel")
    per_area = f.groupBy("neighbourhood_key").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("host_id").alias("n_hosts"),
        F.count_if(priced).alias("n_priced"), F.median(F.when(priced, F.col("price"))).alias("_median"),
        F.avg(F.coalesce(F.col("has_parking"), F.lit(False)).cast("double")).alias("parking_share"))
    nights = calendar_nights(snap.calendar).join(fact.select("listing_id", "neighbourhood_key"), "listing_id")
    avail = nights.groupBy("neighbourhood_key").agg(
        (F.lit(100.0) * F.avg(P.is_t("available").cast("double"))).alias("pct_available"))
    out = areas.join(per_area, "neighbourhood_key", "left").join(avail, "neighbourhood_key", "left")
    n = F.coalesce("n_listings", F.lit(0)).cast("bigint")
    return out.select("neighbourhood_name", n.alias("n_listings"), F.coalesce("n_hosts", F.lit(0)).cast("bigint").alias("n_hosts"),
                      F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"),
                      F.when(F.col("n_priced") >= 10, F.col("_median")).alias("median_price"),
                      F.when(n > 0, F.col("parking_share")).alias("parking_share"), "pct_available")


def approx_area_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price deciles and quartiles per area (Greenwald-Khanna sketches)."""
    from staylens.plans.common import listings_with_area

    f = valid_price(listings_with_area(spark, base))
    q = f.groupBy("neighbourhood_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.1, 0.25, 0.5, 0.75, 0.9], 10000).alias("_q"))
    return q.select("neighbourhood_name", F.col("n").cast("bigint"),
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p25", "p50", "p75", "p90"))])


def approx_monthly_reviewers(spark: SparkSession, base: str) -> DataFrame:
    """Exact rows and approximate distinct reviewers and listings per month over all review rows."""
    r = snapshot(spark, base).reviews.withColumn("month", F.trunc("date", "month"))
    return r.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                                  F.approx_count_distinct("reviewer_id", 0.01).cast("bigint").alias("n_reviewers_approx"),
                                  F.approx_count_distinct("listing_id", 0.01).cast("bigint").alias("n_listings_approx"))


def approx_hot_listings(spark: SparkSession, base: str, min_share: float = 0.0075) -> DataFrame:
    """Listings holding a large share of all review rows (default cut 0.75%).

    Counting per listing is a partial aggregate, so even a listing with a
    tenth of all rows is combined inside each map task before any shuffle;
    the counts are therefore exact, well inside the allowed error.
    """
    r = snapshot(spark, base).reviews
    per = r.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    total = r.agg(F.count(F.lit(1)).alias("t")).collect()[0]["t"]
    if not total:
        return per.limit(0).select("listing_id", F.col("n").cast("bigint").alias("n_reviews_approx"),
                                   F.lit(0.0).alias("share_approx"))
    share = F.col("n") / F.lit(float(total))
    return per.where(share >= min_share).select("listing_id", F.col("n").cast("bigint").alias("n_reviews_approx"),
                                                 share.alias("share_approx"))


# Reference SQL (DuckDB dialect) for the review-activity analyses.
MONTHLY_REVIEW_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reviews),
per AS (SELECT date_trunc('month', date) AS month, listing_id, COUNT(*) AS n FROM r GROUP BY 1, 2)
SELECT p.month, SUM(n) AS n_reviews, COUNT(*) AS n_listings,
       (SELECT COUNT(DISTINCT reviewer_id) FROM r WHERE date_trunc('month', r.date) = p.month) AS n_reviewers,
       MAX(n) / SUM(n) AS hot_share
FROM per p GROUP BY p.month
"""

TOP_REVIEWERS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reviews),
per AS (SELECT reviewer_id, COUNT(*) AS n_reviews, COUNT(DISTINCT listing_id) AS n_listings,
               MIN(date) AS first_date, MAX(date) AS last_date FROM r GROUP BY reviewer_id)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, reviewer_id) AS INT) AS reviewer_rank, *
FROM per ORDER BY n_reviews DESC, reviewer_id LIMIT 20
"""

LISTING_CALENDAR_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT ON (id) id AS listing_id, availability_365 FROM listings),
c AS (SELECT listing_id, COUNT(*) AS calendar_nights, COUNT(*) FILTER (WHERE available = 't') AS calendar_available
      FROM (SELECT DISTINCT ON (listing_id, date) * FROM calendar) GROUP BY listing_id)
SELECT coalesce(l.listing_id, c.listing_id) AS listing_id, l.availability_365,
       coalesce(c.calendar_nights, 0) AS calendar_nights, coalesce(c.calendar_available, 0) AS calendar_available,
       CASE WHEN l.listing_id IS NOT NULL AND c.listing_id IS NOT NULL
            THEN c.calendar_available - l.availability_365 END AS difference,
       CASE WHEN l.listing_id IS NULL THEN 'no_listing' WHEN c.listing_id IS NULL THEN 'no_calendar'
            WHEN c.calendar_available = l.availability_365 THEN 'match' ELSE 'mismatch' END AS status
FROM l FULL OUTER JOIN c ON l.listing_id = c.listing_id
"""


def cancellation_notes(spark: SparkSession, base: str) -> DataFrame:
    """Automatic host-cancellation notes per listing and month, their share of reviews and notice days."""
    from staylens.operators.review_text import cancellation_days, is_cancellation_note

    r = _reviews(spark, base).withColumn("month", F.trunc("date", "month"))
    note = is_cancellation_note(F.col("comments"))
    g = r.groupBy("listing_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(note).alias("n_cancellations"),
        F.avg(cancellation_days(F.col("comments"))).alias("mean_days_notice"))
    return g.select("listing_id", "month", F.col("n_reviews").cast("bigint"), F.col("n_cancellations").cast("bigint"),
                    (F.col("n_cancellations") / F.col("n_reviews")).alias("cancellation_share"), "mean_days_notice")


def review_language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Reviews per month by the script of the comment: plain, accented Latin, CJK, blank or automatic note."""
    from staylens.operators.review_text import script_class

    classes = ("plain", "accented_latin", "cjk", "blank", "auto_note")
    r = _reviews(spark, base).select(F.trunc("date", "month").alias("month"),
                                     script_class(F.col("comments")).alias("_c"))
    g = r.groupBy("month").agg(F.count(F.lit(1)).alias("n_reviews"),
                               *[F.count_if(F.col("_c") == c).alias(f"n_{c}") for c in classes])
    return g.select("month", F.col("n_reviews").cast("bigint"), *[F.col(f"n_{c}").cast("bigint") for c in classes],
                    (F.col("n_cjk") / F.col("n_reviews")).alias("cjk_share"),
                    (F.col("n_accented_latin") / F.col("n_reviews")).alias("accented_share"))


TENURE_BANDS = ((0, 1, "<1y"), (1, 3, "1-3y"), (3, 5, "3-5y"), (5, 10, "5-10y"), (10, None, "10y+"))


def host_tenure_profile(spark: SparkSession, base: str) -> DataFrame:
    """Listings, hosts and median valid price by host tenure band (years from host_since to the listing's scrape)."""
    scraped = (snapshot(spark, base).listings
               .groupBy(F.col("id").alias("listing_id")).agg(F.max(P.parse_iso_date("last_scraped")).alias("scraped")))
    years = F.months_between(F.col("scraped"), F.col("host_since")) / 12.0
    band = None
    for lo, hi, label in TENURE_BANDS:
        cond = years >= lo if hi is None else (years >= lo) & (years < hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    rows = listings(spark, base).join(scraped, "listing_id", "left").withColumn("tenure_band", F.coalesce(band, F.lit("unknown")))
    priced = F.col("price").isNotNull() & ~F.col("price_is_sentinel")
    g = rows.groupBy("tenure_band").agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("host_id").alias("n_hosts"),
        F.median(F.when(priced, F.col("price"))).alias("median_price"),
        F.avg("review_scores_rating").alias("mean_rating"))
    return g.select("tenure_band", F.col("n_listings").cast("bigint"), F.col("n_hosts").cast("bigint"),
                    "median_price", "mean_rating")


def calendar_min_nights_drift(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose calendar minimum stay changes across dates, with the distinct values and range."""
    cal = calendar_nights(snapshot(spark, base).calendar)
    g = cal.groupBy("listing_id").agg(F.count_distinct("minimum_nights").alias("n_values"),
                                      F.min("minimum_nights").alias("min_nights"),
                                      F.max("minimum_nights").alias("max_nights"),
                                      F.count(F.lit(1)).alias("n_nights"))
    return g.where(F.col("n_values") > 1).select("listing_id", F.col("n_values").cast("bigint"), "min_nights",
                                                 "max_nights", F.col("n_nights").cast("bigint"))
