"""Whether a listing's own words say more about its price than its features do."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.prediction import assign_folds, fit, materialize

#: Places that words are hashed to, the listings a word must be in to count, and how strongly weights are held back.
WORD_PLACES = 1 << 15
MIN_LISTINGS = 3
TEXT_PENALTY = 0.02


def _text_model() -> Pipeline:
    """Ridge regression of ``left_over`` on the words of ``text``, the rarer the heavier."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_PLACES, binary=True),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=MIN_LISTINGS),
        Normalizer(inputCol="weighted", outputCol="direction"),
        LinearRegression(featuresCol="direction", labelCol="left_over", predictionCol="from_text", solver="l-bfgs",
                         regParam=TEXT_PENALTY, standardization=False, maxIter=50),
    ])


def text_predictions(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Log prices predicted for each fold by models that learned on the others, without and with ``text``.

    ``matrix`` holds ``listing_id``, ``log_price``, the price features and ``text``.  The text model learns what the
    feature model leaves over, so words without a say change nothing.  Returns (listing_id, fold, actual_log_price,
    predicted_features_only, predicted_with_text); predictions are null where the other folds are empty.
    """
    folded = materialize(assign_folds(matrix, "listing_id", k))
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}

    def predict(fold: int) -> DataFrame:
        rows = folded.where(F.col("fold") == fold)
        known = ["listing_id", "fold", F.col("log_price").alias("actual_log_price")]
        if sum(sizes.values()) == sizes.get(fold, 0):
            nothing = F.lit(None).cast("double")
            return rows.select(*known, nothing.alias("predicted_features_only"), nothing.alias("predicted_with_text"))
        train = folded.where(F.col("fold") != fold)
        features = fit("ridge", train)
        rest = features.transform(train).select("text", (F.col("log_price") - F.col("prediction")).alias("left_over"))
        words = _text_model().fit(materialize(rest))
        return words.transform(features.transform(rows)).select(
            *known, F.col("prediction").alias("predicted_features_only"),
            (F.col("prediction") + F.col("from_text")).alias("predicted_with_text"))

    with ThreadPoolExecutor(max_workers=k) as pool:
        return reduce(DataFrame.union, pool.map(predict, range(k)))


def text_benefit(predictions: DataFrame) -> DataFrame:
    """Mean absolute log errors without and with text: (n, features_only, with_text)."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_log_price")))
    return predictions.agg(F.count(F.lit(1)).alias("n"), error("predicted_features_only").alias("features_only"),
                           error("predicted_with_text").alias("with_text"))
