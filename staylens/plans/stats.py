"""Hypothesis tests on listing prices, ratings and calendar availability."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import parsing as P
from staylens.operators import hypothesis as H
from staylens.operators.ordering import value_ranks
from staylens.plans.common import (calendar_nights, listings, listings_with_area, snapshot, valid_price,
                                   warehouse)
from staylens.plans.model import star_tables
from staylens.session import settled, small_side
from staylens.sources.sinks import current_table, write_json_document

ENTIRE, PRIVATE = "Entire home/apt", "Private room"


def _room_prices(fact: DataFrame) -> DataFrame:
    return valid_price(fact).where(F.col("room_type").isin(ENTIRE, PRIVATE)) \
        .withColumn("_first", F.col("room_type") == ENTIRE)


def _ratings(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("review_scores_rating").isNotNull() & F.col("host_is_superhost").isNotNull()) \
        .withColumn("_first", F.col("host_is_superhost"))


def _cohorts(fact: DataFrame) -> DataFrame:
    return valid_price(fact).withColumn("_first", F.coalesce(F.col("number_of_reviews") > 10, F.lit(False)))


def compare_room_prices(spark: SparkSession, base: str) -> DataFrame:
    """Are entire homes priced above private rooms? One-sided Mann-Whitney U with d and r."""
    return H.mann_whitney(_room_prices(listings(spark, base)), "price", F.col("_first"), "greater")


def compare_host_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Do superhost listings score higher? One-sided Mann-Whitney U with Cohen's d."""
    r = H.mann_whitney(_ratings(listings(spark, base)), "review_scores_rating", F.col("_first"), "greater")
    return r.select("n1", "n2", "median1", "median2", "u_statistic", "p_value", "cohens_d", "d_label")


def compare_review_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Do prices differ between listings with more than ten reviews and the rest? Two-sided U test."""
    return H.mann_whitney(_cohorts(listings(spark, base)), "price", F.col("_first"), "two-sided")


def compare_areas(spark: SparkSession, base: str) -> DataFrame:
    """Do prices differ across areas with at least ten priced listings? Kruskal-Wallis and Levene."""
    f = valid_price(listings_with_area(spark, base))
    return H.kruskal_levene(f, "price", "neighbourhood_name", 10)


def _weekend_rate(cal: DataFrame) -> DataFrame:
    nights = calendar_nights(cal)
    available = F.col("available") if dict(cal.dtypes)["available"] == "boolean" else P.is_t("available")
    r = H.chi_square_2x2(nights, (F.dayofweek("date") - 1).isin(0, 6), available)
    return r.select("n_total", F.col("pct_first_row").alias("pct_available_weekend"),
                    F.col("pct_second_row").alias("pct_available_weekday"), "chi_square", "dof", "p_value",
                    "cramers_v")


def compare_weekend_rate(spark: SparkSession, base: str) -> DataFrame:
    """Are weekend nights available at a different rate? Chi-square with Yates' correction."""
    return _weekend_rate(snapshot(spark, base).calendar)


def hypothesis_suite(spark: SparkSession, base: str) -> DataFrame:
    """Headline results of the five tests on the star schema, one row per hypothesis.

    They are published with the normality checks as the JSON document ``hypothesis_test_results``.
    """
    tables = star_tables(spark, base)
    return publish_suite(tables["fact_listing"], tables["dim_neighbourhood"],
                         current_table(spark, warehouse(spark, base), "calendar"),
                         f"{warehouse(spark, base)}/hypothesis_test_results")


def publish_suite(fact: DataFrame, areas: DataFrame, calendar: DataFrame, path: str) -> DataFrame:
    """Run the five tests over stored star-schema tables; write them and the normality checks as one document."""
    with_area = fact.join(areas.select("neighbourhood_key", "neighbourhood_name"), "neighbourhood_key")
    found = settled(suite(with_area, fact, calendar))
    write_json_document({"hypotheses": found, "normality": normality_of(fact)}, path)
    return found


def suite(with_area: DataFrame, fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """The five tests over fact rows (with and without a matched area name) and the calendar."""

    def mw(tag, frame, value, alt, effect, measure):
        r = H.mann_whitney(frame, value, F.col("_first"), alt)
        return r.select(F.lit(tag).alias("hypothesis"), F.col("u_statistic").alias("statistic"), "p_value",
                        (F.col("n1") + F.col("n2")).cast("bigint").alias("n_total"),
                        F.col(effect).alias("effect_size"), F.lit(measure).alias("effect_measure"))

    parts = [
        mw("H1", _room_prices(fact), "price", "greater", "rank_biserial_r", "rank_biserial"),
        mw("H2", _ratings(fact), "review_scores_rating", "greater", "cohens_d", "cohens_d"),
        mw("H3", _cohorts(fact), "price", "two-sided", "rank_biserial_r", "rank_biserial"),
    ]
    kw = H.kruskal_levene(valid_price(with_area), "price", "neighbourhood_name", 10)
    parts.append(kw.select(F.lit("H4").alias("hypothesis"), F.col("h_statistic").alias("statistic"), "p_value",
                           "n_total", F.col("eta_squared").alias("effect_size"), F.lit("eta_squared").alias("effect_measure")))
    ch = _weekend_rate(calendar)
    parts.append(ch.select(F.lit("H5").alias("hypothesis"), F.col("chi_square").alias("statistic"), "p_value",
                           "n_total", F.col("cramers_v").alias("effect_size"), F.lit("cramers_v").alias("effect_measure")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("significant", F.col("p_value") < 0.05)


def normality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Shapiro-Wilk per compared group (at most 5,000 values each)."""
    return normality_of(listings(spark, base))


def normality_of(fact: DataFrame) -> DataFrame:

    def groups(tag, frame, value, names):
        return frame.select(F.lit(tag).alias("hypothesis"),
                            F.when(F.col("_first"), names[0]).otherwise(names[1]).alias("group_name"),
                            "listing_id", F.col(value).cast("double").alias("value"))

    long = reduce(lambda a, b: a.unionByName(b), [
        groups("H1", _room_prices(fact), "price", ("entire", "private")),
        groups("H2", _ratings(fact), "review_scores_rating", ("superhost", "non_superhost")),
        groups("H3", _cohorts(fact), "price", ("more_than_10", "at_most_10")),
    ])
    return H.normality(long, ["hypothesis", "group_name"], "value", "listing_id")


def price_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Global tie-averaged ranks of valid listing prices."""
    f = valid_price(listings(spark, base)).select("listing_id", "price")
    ranks, few = small_side(value_ranks(f, "price"))
    return f.join(F.broadcast(ranks) if few else ranks, "price").select("listing_id", "price", F.col("n_ties").cast("bigint"),
                                         F.col("rank").alias("price_rank"))
