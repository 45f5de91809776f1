"""Exploratory analyses of listings, hosts, areas and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.config import DEFAULT
from staylens.functions import parsing as P
from staylens.operators import summaries as S
from staylens.operators.dimensions import date_flags
from staylens.plans.common import (calendar_nights, listings, listings_with_area, ordinary_price, snapshot, star,
                                   valid_price)


def weekday_availability(spark: SparkSession, base: str) -> DataFrame:
    """Percent of listing-nights available per weekday (0 = Sunday); missing counts as unavailable."""
    cal = calendar_nights(snapshot(spark, base).calendar)
    dow = (F.dayofweek("date") - 1).cast("bigint")
    return (cal.groupBy(dow.alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.lit(100.0) * F.avg(P.is_t("available").cast("double"))).alias("pct_available")))


def rating_threshold_shares(spark: SparkSession, base: str) -> DataFrame:
    """Percent of rated listings at or above 4.8 and 4.5, and below 4.0."""
    r = F.col("review_scores_rating")
    return S.threshold_shares(listings(spark, base), "review_scores_rating",
                              [("ge_4.8", r >= 4.8), ("ge_4.5", r >= 4.5), ("lt_4.0", r < 4.0)])


def area_parking_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """Share of raw listings rows offering parking per area, five lowest and highest marked."""
    raw = snapshot(spark, base).listings
    per_area = (raw.groupBy("neighbourhood_cleansed")
                .agg(F.count(F.lit(1)).alias("n_listings"),
                     F.avg(P.contains_ci("amenities", "parking").cast("double")).alias("parking_share")))
    out = S.ranked_extremes(per_area, "neighbourhood_cleansed", "parking_share", 5)
    return out.select("neighbourhood_cleansed", "n_listings", "parking_share",
                      F.col("rank_low").cast("int"), F.col("rank_high").cast("int"), "extreme")


def weekend_availability_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Weekend x available counts over all listing-nights with row percentages."""
    cal = calendar_nights(snapshot(spark, base).calendar)
    flags = cal.select((F.dayofweek("date") - 1).isin(*DEFAULT.weekend_days).alias("is_weekend"),
                       P.is_t("available").alias("is_available"))
    cells = S.contingency_2x2(flags, "is_weekend", "is_available")
    row_total = F.sum("n").over(Window.partitionBy("is_weekend"))
    return cells.select("is_weekend", "is_available", F.col("n").cast("bigint"),
                        F.when(row_total > 0, F.lit(100.0) * F.col("n") / row_total).alias("row_pct"))


def reviews_price_density(spark: SparkSession, base: str) -> DataFrame:
    """2-D counts of log10 review count (quarter decades) against price (50-unit bins)."""
    f = ordinary_price(listings(spark, base))
    f = f.where(F.col("review_scores_rating").isNotNull() & (F.col("number_of_reviews") >= 1))
    return (f.groupBy(F.floor(4 * F.log10(F.col("number_of_reviews").cast("double"))).cast("int").alias("x_bin"),
                      F.floor(F.col("price") / 50.0).cast("int").alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def price_skewness(spark: SparkSession, base: str) -> DataFrame:
    """Population and sample-adjusted skewness of price and of log price."""
    f = valid_price(listings(spark, base)).where(F.col("price") > 0)
    long = f.select(F.explode(F.array(
        F.struct(F.lit("price").alias("series"), F.col("price").alias("x")),
        F.struct(F.lit("log_price").alias("series"), F.log(F.col("price")).alias("x")))).alias("s")).select("s.*")
    m = long.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.skewness("x").alias("g1"),
                                   F.var_pop("x").alias("m2"))
    g1 = F.when(F.col("m2") > 0, F.col("g1"))
    n = F.col("n").cast("double")
    adj = F.when(F.col("n") >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    return m.select("series", F.col("n").cast("bigint"), g1.alias("skewness_population"),
                    adj.alias("skewness_adjusted"))


def segment_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating by superhost status and mean capacity per area, each with its overall mean."""
    sup = listings(spark, base).where(F.col("review_scores_rating").isNotNull()).select(
        F.lit("superhost").alias("segment_type"),
        F.coalesce(F.col("host_is_superhost").cast("string"), F.lit("unknown")).alias("segment"),
        F.col("review_scores_rating").cast("double").alias("v"))
    area = listings_with_area(spark, base).select(F.lit("area").alias("segment_type"),
                                     F.col("neighbourhood_name").alias("segment"),
                                     F.col("accommodates").cast("double").alias("v"))
    both = sup.unionByName(area)
    agg = (both.rollup("segment_type", "segment")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean_value"), F.grouping_id().alias("_g")))
    agg = agg.where(F.col("segment_type").isNotNull() | (F.col("_g") == 0))
    overall = F.max(F.when(F.col("_g") == 1, F.col("mean_value"))).over(Window.partitionBy("segment_type"))
    return (agg.withColumn("overall_mean", overall).where(F.col("_g") == 0)
            .select("segment_type", "segment", F.col("n").cast("bigint"), "mean_value", "overall_mean"))


def _host_counts(spark: SparkSession, base: str) -> DataFrame:
    """Listings per host; host keys map one-to-one onto non-null host ids."""
    return S.count_by(listings(spark, base), "host_id")


def host_concentration_curve(spark: SparkSession, base: str) -> DataFrame:
    """Hosts by portfolio size (descending) with the cumulative percent of listings held."""
    return S.concentration_curve(S.count_by(star(spark, base).fact, "host_key"), "host_key") \
        .select("host_key", "host_rank", "n_listings", "cum_listings", "cum_pct")


def top_host_share(spark: SparkSession, base: str) -> DataFrame:
    """Percent of listings held by the largest tenth of hosts, and the single-listing share."""
    return S.top_share(_host_counts(spark, base))


def host_portfolio_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Hosts per portfolio size, with shares of all hosts."""
    return S.size_distribution(_host_counts(spark, base)) \
        .select(F.col("n_listings").cast("bigint"), F.col("n_hosts").cast("bigint"), "share_of_hosts", "total_hosts")


def top_hosts(spark: SparkSession, base: str) -> DataFrame:
    """The ten hosts with the most listings."""
    st = star(spark, base)
    counts = S.count_by(st.fact, "host_key").join(st.dim_host.select("host_key", "host_id", "host_name"), "host_key")
    top = S.top_k(counts, 10, [F.col("n_listings").desc(), F.col("host_id").asc()], "host_rank")
    return top.select(F.col("host_rank").cast("int"), "host_id", "host_name", F.col("n_listings").cast("bigint"))


def room_type_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, median and mean of ordinary prices per room type, with the overall median."""
    s = S.group_summary(ordinary_price(listings(spark, base)), "room_type", "price")
    return s.select("room_type", F.col("n").cast("bigint"), F.col("median_value").alias("median_price"),
                    F.col("mean_value").alias("mean_price"), "overall_median")


def distribution_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Histograms of ordinary price (60 bins), host portfolio size (50) and review score (40)."""
    fact = listings(spark, base)
    price = ordinary_price(fact).select(F.lit("price").alias("series"), F.col("price").alias("x"))
    hosts = S.count_by(fact, "host_id").select(F.lit("host_portfolio").alias("series"),
                                                F.col("n_listings").cast("double").alias("x"))
    score = fact.select(F.lit("review_score").alias("series"), F.col("review_scores_rating").alias("x"))
    return S.histogram(price.unionByName(hosts).unionByName(score), "series", "x",
                       {"price": 60, "host_portfolio": 50, "review_score": 40})


def room_type_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of ordinary prices per room type, ordered by median."""
    b = S.box_stats(ordinary_price(listings(spark, base)), "room_type", "price")
    return b.select("room_type", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr", "whisker_low",
                    "whisker_high", F.col("n_outliers").cast("bigint"), F.col("plot_order").cast("int"))


def area_price_medians(spark: SparkSession, base: str) -> DataFrame:
    """Priced listings and median price per area; the median hidden below 10 listings."""
    return _area_medians(spark, base)


def _area_medians(spark: SparkSession, base: str) -> DataFrame:
    priced = valid_price(listings_with_area(spark, base))
    m = priced.groupBy("neighbourhood_name").agg(F.count(F.lit(1)).alias("n_listings"),
                                                 F.median("price").alias("median_price"))
    reliable = F.col("n_listings") >= DEFAULT.reliable_min_listings
    return m.select("neighbourhood_name", F.col("n_listings").cast("bigint"), "median_price",
                    reliable.alias("reliable"), F.when(reliable, F.col("median_price")).alias("median_price_reliable"))


def top_areas_by_median(spark: SparkSession, base: str) -> DataFrame:
    """The five reliable areas with the highest median price."""
    m = _area_medians(spark, base).where(F.col("reliable"))
    top = S.top_k(m, 5, [F.col("median_price").desc(), F.col("neighbourhood_name").asc()], "area_rank")
    return top.select(F.col("area_rank").cast("int"), "neighbourhood_name", "n_listings", "median_price")


def boundary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Every area polygon with its listing count and reliable median price (nulls when absent)."""
    shapes = snapshot(spark, base).neighbourhood_shapes
    m = _area_medians(spark, base).select(F.col("neighbourhood_name").alias("neighbourhood"),
                                                "n_listings", "median_price_reliable")
    return shapes.join(m, "neighbourhood", "left").select("neighbourhood", "n_listings", "median_price_reliable",
                                                          "geometry")


def daily_availability(spark: SparkSession, base: str) -> DataFrame:
    """Available share of listings per date with date flags and a centred 7-date mean."""
    cal = calendar_nights(snapshot(spark, base).calendar)
    per_day = cal.groupBy("date").agg(F.count_if(F.col("available") == "t").alias("n_available"),
                                      F.count(F.lit(1)).alias("n_total"))
    per_day = per_day.withColumn("pct_available", F.lit(100.0) * F.col("n_available") / F.col("n_total"))
    flags = [c for c in date_flags("date", DEFAULT, with_year=False)]
    per_day = per_day.select("*", *flags)
    rolled = S.centred_rolling_mean(per_day, "date", "pct_available", 7, "rolling_7d")
    return rolled.select("date", "month", "is_weekend", "is_festival_month", F.col("n_available").cast("bigint"),
                         F.col("n_total").cast("bigint"), "pct_available", "rolling_7d")


def room_type_area_mix(spark: SparkSession, base: str) -> DataFrame:
    """Room-type counts and shares within each area."""
    f = listings_with_area(spark, base)
    c = f.groupBy("neighbourhood_name", "room_type").agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("neighbourhood_name")))


def host_area_spread(spark: SparkSession, base: str) -> DataFrame:
    """Per host: listings, distinct areas and the share of listings in the main area."""
    snap = snapshot(spark, base)
    from staylens.operators.dimensions import dim_neighbourhood
    areas = dim_neighbourhood(snap.neighbourhoods).select(
        F.col("neighbourhood_name").alias("neighbourhood_cleansed"), "neighbourhood_name")
    f = listings(spark, base).where(F.col("host_id").isNotNull()).join(areas, "neighbourhood_cleansed", "left")
    per_area = f.groupBy("host_id", "neighbourhood_name").agg(F.count(F.lit(1)).alias("n"))
    name = F.col("neighbourhood_name")
    # Most rows first, then the smaller name: the minimum of (-n, name).
    pick = F.when(name.isNotNull(), F.struct((-F.col("n")).alias("neg_n"), name.alias("name")))
    hosts = per_area.groupBy("host_id").agg(
        F.sum("n").alias("n_listings"), F.count(name).alias("n_areas"),
        F.min_by(name, pick).alias("main_area"), F.min_by(F.col("n"), pick).alias("_main_n"))
    return hosts.select("host_id", F.col("n_listings").cast("bigint"), F.col("n_areas").cast("bigint"),
                        "main_area", (F.col("_main_n") / F.col("n_listings")).alias("main_area_share"))


# Reference SQL (DuckDB dialect) stating what some of the analyses above return.
WEEKDAY_AVAILABILITY_SQL = """
SELECT CAST(dayofweek(date) AS BIGINT) AS day_of_week, COUNT(*) AS n_rows,
       100.0 * AVG(CASE WHEN available = 't' THEN 1.0 ELSE 0.0 END) AS pct_available
FROM (SELECT DISTINCT ON (listing_id, date) * FROM calendar) c
GROUP BY 1
"""

WEEKEND_AVAILABILITY_CROSSTAB_SQL = """
WITH c AS (SELECT DISTINCT ON (listing_id, date) listing_id, date, available FROM calendar),
f AS (SELECT dayofweek(date) IN (0, 6) AS is_weekend, coalesce(available = 't', false) AS is_available FROM c),
cells AS (SELECT w.is_weekend, a.is_available FROM (VALUES (false), (true)) w(is_weekend),
          (VALUES (false), (true)) a(is_available)),
cnt AS (SELECT is_weekend, is_available, COUNT(*) AS n FROM f GROUP BY ALL),
j AS (SELECT cells.is_weekend, cells.is_available, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
      FROM cells LEFT JOIN cnt USING (is_weekend, is_available))
SELECT is_weekend, is_available, n,
       CASE WHEN sum(n) OVER (PARTITION BY is_weekend) > 0
            THEN 100.0 * n / sum(n) OVER (PARTITION BY is_weekend) END AS row_pct
FROM j
"""

AREA_PARKING_PREVALENCE_SQL = """
WITH a AS (SELECT neighbourhood_cleansed, COUNT(*) AS n_listings,
                  AVG(CASE WHEN coalesce(contains(lower(amenities), 'parking'), false) THEN 1.0 ELSE 0.0 END)
                    AS parking_share
           FROM listings GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY parking_share ASC NULLS LAST,
                                         neighbourhood_cleansed ASC NULLS LAST) AS INT) AS rank_low,
                CAST(row_number() OVER (ORDER BY parking_share DESC NULLS LAST,
                                         neighbourhood_cleansed ASC NULLS LAST) AS INT) AS rank_high
      FROM a)
SELECT *, CASE WHEN rank_low <= 5 THEN 'lowest' WHEN rank_high <= 5 THEN 'highest' END AS extreme FROM r
"""

DAILY_AVAILABILITY_SQL = """
WITH c AS (SELECT DISTINCT ON (listing_id, date) * FROM calendar),
d AS (SELECT date, COUNT(*) FILTER (WHERE available = 't') AS n_available, COUNT(*) AS n_total
      FROM c GROUP BY date)
SELECT date, CAST(month(date) AS BIGINT) AS month, dayofweek(date) IN (0, 6) AS is_weekend,
       month(date) = 8 AS is_festival_month, n_available, n_total, 100.0 * n_available / n_total AS pct_available,
       CASE WHEN COUNT(*) OVER w = 7 THEN AVG(100.0 * n_available / n_total) OVER w END AS rolling_7d
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""


def area_price_per_guest(spark: SparkSession, base: str) -> DataFrame:
    """Median valid price per accommodated guest per area, for areas with at least 10 priced listings."""
    priced = valid_price(listings_with_area(spark, base)).where(F.col("accommodates") > 0)
    g = priced.groupBy("neighbourhood_name").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.median(F.col("price") / F.col("accommodates")).alias("median_price_per_guest"),
        F.median("price").alias("median_price"))
    return g.where(F.col("n_listings") >= DEFAULT.reliable_min_listings) \
        .select("neighbourhood_name", F.col("n_listings").cast("bigint"), "median_price_per_guest", "median_price")
