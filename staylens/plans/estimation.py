"""Interval estimates and correlations of listing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import estimation as E
from staylens.plans.common import listings, valid_price, warehouse
from staylens.session import settled
from staylens.sources.sinks import write_csv

CORRELATION_COLUMNS = ["price", "accommodates", "bedrooms", "bathrooms", "minimum_nights", "review_scores_rating"]


def publish_intervals(priced: DataFrame, path: str) -> DataFrame:
    """Mean price per room type with its 95% t interval, and the median; also written as CSV to ``path``.

    The CSV adds the bootstrap interval of the median and rounds to two decimals.
    """
    r = settled(E.mean_ci(priced, "room_type", "price", 0.95).select(
        "room_type", "n", F.col("mean").alias("mean_price"), F.col("ci_lower").alias("ci_mean_lower"),
        F.col("ci_upper").alias("ci_mean_upper"), F.col("median").alias("median_price")))
    medians = E.bootstrap_median_ci(priced, "room_type", "price").select("room_type", "ci_median_lower",
                                                                         "ci_median_upper")
    write_csv(r.join(medians, "room_type"), path, round_digits=2)
    return r


def publish_correlations(priced: DataFrame, path: str) -> DataFrame:
    """Spearman matrix of price and five listing features on complete rows; also written as a square CSV."""
    names = CORRELATION_COLUMNS
    found = settled(E.spearman_matrix(priced, names))
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("variable_1"))
    matrix = found.groupBy("variable_1").pivot("variable_2", names).agg(F.first("rho"))
    write_csv(matrix.orderBy(order).withColumnRenamed("variable_1", "variable"), path)
    return found


def price_intervals_by_room_type(spark: SparkSession, base: str) -> DataFrame:
    """Mean price with its 95% t interval, and the median, per room type; published as ``ci_by_room_type``."""
    return publish_intervals(settled(valid_price(listings(spark, base)).select("room_type", "price")),
                             f"{warehouse(spark, base)}/ci_by_room_type")


def bootstrap_median_ci(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap 95% interval of the median price per room type from 1,000 resamples."""
    r = E.bootstrap_median_ci(valid_price(listings(spark, base)), "room_type", "price", 1000, 0.95, 42)
    return r.select("room_type", "n", F.col("median").alias("median_price"), "ci_median_lower", "ci_median_upper")


def price_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Spearman matrix of price and five listing features; published as ``correlation_matrix``."""
    return publish_correlations(valid_price(listings(spark, base)), f"{warehouse(spark, base)}/correlation_matrix")
