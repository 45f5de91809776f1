"""Log-price regression: coefficients, fit statistics, diagnostics, VIF and the design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import regression as R
from staylens.plans.common import listings, valid_price, warehouse
from staylens.session import settled
from staylens.sources.sinks import write_json_document

NUMERIC = ["accommodates", "bedrooms", "bathrooms", "minimum_nights", "review_scores_rating"]
FLAGS = ["host_is_superhost"]


def _price_design(spark: SparkSession, base: str) -> R.Design:
    return design_of(listings(spark, base))


def design_of(fact: DataFrame) -> R.Design:
    """Complete priced rows: log price on capacity, rooms, stay rule, rating, superhost and room type."""
    priced = valid_price(fact).where(F.col("price") > 0)
    return R.build_design(priced, "listing_id", F.log(F.col("price")), NUMERIC, FLAGS, "room_type")


COEFFICIENTS = ("term string, estimate double, std_error double, t_value double, p_value double, ci_lower double, "
                "ci_upper double")
FIT = ("n_obs bigint, df_model bigint, df_resid bigint, r_squared double, adj_r_squared double, f_statistic double, "
       "f_p_value double, log_likelihood double, aic double, bic double")
DIAGNOSTICS = ("n_obs bigint, residual_skew double, residual_kurtosis double, jarque_bera double, jarque_bera_p double, "
               "omnibus double, omnibus_p double, durbin_watson double, condition_number double")
VIF = "term string, vif double, high_vif boolean"


def publish_regression(design: R.Design, path: str) -> DataFrame:
    """Fit the model and write coefficients, fit, diagnostics and VIF as one JSON document; returns coefficients."""
    spark, fit = design.rows.sparkSession, R.ols(design)
    coefficients = spark.createDataFrame(R.coefficient_rows(fit), COEFFICIENTS)
    write_json_document({
        "coefficients": coefficients, "fit": spark.createDataFrame([R.fit_stats_row(fit)], FIT),
        "diagnostics": spark.createDataFrame([R.diagnostics_row(design, fit)], DIAGNOSTICS),
        "vif": spark.createDataFrame(R.vif_rows(fit), VIF)}, path)
    return coefficients


def price_regression(spark: SparkSession, base: str) -> DataFrame:
    """OLS coefficient table of log price: estimate, SE, t, p and 95% interval per term.

    The whole fit is published as the JSON document ``regression_results``.
    """
    design = _price_design(spark, base)
    design.rows = settled(design.rows)
    return publish_regression(design, f"{warehouse(spark, base)}/regression_results")


def ols_fit_stats(spark: SparkSession, base: str) -> DataFrame:
    """R squared, adjusted R squared, F test, log-likelihood, AIC and BIC of the log-price fit."""
    return spark.createDataFrame([R.fit_stats_row(R.ols(_price_design(spark, base)))], FIT)


def ols_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Residual skew, kurtosis, Jarque-Bera, omnibus, Durbin-Watson and condition number."""
    design = _price_design(spark, base)
    return spark.createDataFrame([R.diagnostics_row(design, R.ols(design))], DIAGNOSTICS)


def vif(spark: SparkSession, base: str) -> DataFrame:
    """Variance inflation factor of each predictor, flagged above 5."""
    return spark.createDataFrame(R.vif_rows(R.ols(_price_design(spark, base))), VIF)


def regression_design_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The design matrix in long form: one row per (listing, term) with log price."""
    d = _price_design(spark, base)
    cells = F.array(*[F.struct(F.lit(t).alias("term"), F.col(t).alias("value")) for t in d.terms])
    return d.rows.select(F.col(d.key).alias("listing_id"), F.col("y").alias("log_price"), F.explode(cells).alias("c")) \
        .select("listing_id", "c.term", "log_price", "c.value")
