"""Interval estimates and rank correlations."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.distributions import pearson, t_quantile
from staylens.operators.ordering import value_ranks
from staylens.session import settled, ship_package, small_side


def mean_ci(df: DataFrame, group_col: str, value_col: str, confidence: float = 0.95) -> DataFrame:
    """Per group: n, mean, t interval of the mean (null when n < 2) and the exact median."""
    g = df.where(F.col(value_col).isNotNull()).groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value_col).alias("mean"),
        F.stddev_samp(value_col).alias("_sd"), F.median(value_col).alias("median"))
    tq = t_quantile(0.5 + confidence / 2.0)
    g = g.withColumn("_t", F.when(F.col("n") >= 2, tq((F.col("n") - 1).cast("double"))))
    half = F.col("_t") * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return g.select(group_col, F.col("n").cast("bigint"), "mean", (F.col("mean") - half).alias("ci_lower"),
                    (F.col("mean") + half).alias("ci_upper"), "median")


def median_draws(n: int, replicates: int, rng: np.random.Generator) -> np.ndarray:
    """Positions, 1 to n, of the one or two middle values of resamples of n rows; one row for each resample.

    The k-th smallest of n draws with replacement is the value at position ceil(U n) of the sorted sample,
    where U is the k-th smallest of n uniform numbers.
    """
    m = n // 2
    if n % 2:
        u = rng.beta(m + 1, m + 1, size=(replicates, 1))
    else:
        low = rng.beta(m, m + 1, size=(replicates, 1))
        u = np.hstack([low, 1 - (1 - low) * rng.random((replicates, 1)) ** (1 / m)])
    return np.clip(np.ceil(u * n), 1, n).astype("int64")


def bootstrap_median_ci(df: DataFrame, group_col: str, value_col: str, replicates: int = 1000,
                        confidence: float = 0.95, seed: int = 42) -> DataFrame:
    """Per group: n, exact median and the bootstrap percentile interval of the median.

    The middle positions of each resample are drawn directly, which is exact resampling at ``replicates``
    draws for a group of any size.  The values at these positions come from the running counts of the group's
    distinct values.
    """
    ship_package(df.sparkSession)
    v = df.where(F.col(value_col).isNotNull()).select(F.col(group_col).alias("g"),
                                                      F.col(value_col).cast("double").alias("x"))
    sizes = v.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.median("x").alias("median"))

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        digest = hashlib.sha256(repr((seed, key[0])).encode()).digest()
        places = median_draws(int(group["n"].iloc[0]), replicates, np.random.default_rng(int.from_bytes(digest[:8])))
        return pd.DataFrame({"g": key[0], "b": np.repeat(np.arange(replicates), places.shape[1]),
                             "place": places.ravel()})

    kind = v.schema["g"].dataType.simpleString()
    draws = sizes.where("g is not null").select("g", "n").groupBy("g").applyInPandas(draw, f"g {kind}, b long, place long")
    counts = v.where("g is not null").groupBy("g", "x").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy("g").orderBy("x")
    ends = counts.select("g", F.sum("c").over(upto).alias("place"), "x")
    # A draw takes the first distinct value whose running count reaches its position.
    above = (Window.partitionBy("g").orderBy(F.desc("place"), F.col("b").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (draws.unionByName(ends, allowMissingColumns=True)
             .withColumn("x", F.last("x", ignorenulls=True).over(above)).where("b is not null"))
    medians = found.groupBy("g", "b").agg(F.avg("x").alias("m"))
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    ci = medians.groupBy("g").agg(F.percentile("m", [lo, hi]).alias("ci"))
    return sizes.join(ci, "g", "left").select(
        F.col("g").alias(group_col), F.col("n").cast("bigint"), "median", F.col("ci")[0].alias("ci_median_lower"),
        F.col("ci")[1].alias("ci_median_upper"))


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman correlation of every ordered pair of ``columns`` on complete rows.

    Each column is ranked on its own (distinct values and counts, then a
    bucketed running total).  Rows stay whole: each column's value is looked
    up in its ranks, which are broadcast while they are few, so a value held
    by most rows fills no task.  One aggregation correlates the ranks.
    """
    complete = settled(df.dropna(subset=columns).select(*[F.col(c).cast("double").alias(c) for c in columns]))
    long = complete.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("v")) for c in columns])).alias("kv")) \
        .select("kv.variable", "kv.v")
    ranks, few = small_side(value_ranks(long, "v", partition_cols=["variable"]).select("variable", "v", "rank"))
    wide = complete
    for c in columns:
        own = ranks.where(F.col("variable") == c).select(F.col("v").alias(c), F.col("rank").alias("_rank"))
        wide = wide.join(F.broadcast(own) if few else own, c).drop(c).withColumnRenamed("_rank", c)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(columns):
        aggs.append(F.stddev_pop(a).alias(f"_sd{i}"))
        for j, b in enumerate(columns):
            if j > i:
                aggs.append(pearson(a, b).alias(f"_c{i}_{j}"))
    stats = wide.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            ok = (F.col(f"_sd{i}") > 0) & (F.col(f"_sd{j}") > 0)
            rho = F.lit(1.0) if i == j else F.col(f"_c{min(i, j)}_{max(i, j)}")
            cells.append(F.struct(F.lit(a).alias("variable_1"), F.lit(b).alias("variable_2"),
                                  F.when(ok, rho).alias("rho")))
    return stats.select(F.col("n").cast("bigint").alias("n"), F.explode(F.array(*cells)).alias("cell")) \
        .select("cell.variable_1", "cell.variable_2", "cell.rho", "n")
