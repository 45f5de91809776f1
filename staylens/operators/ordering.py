"""Global orderings without a single-task window.

An unpartitioned window (``Window.orderBy``) moves every row into one task.
Instead, rows are cut into range buckets at approximate quantiles of the
order column, each bucket is ordered on its own, and a small table of bucket
totals supplies each bucket's offset.  The quantile cut points (a few hundred
numbers at most) are the only values that reach the driver, and they are
embedded in the plan as literals, so a recomputed task sees the same buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import settled

_BUCKET = "_order_bucket"


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(2, min(4096, 4 * parts))


def cut_points(df: DataFrame, col: str, n_buckets: int, rel_err: float = 0.001) -> list[float]:
    """Sorted distinct approximate quantiles splitting ``col`` into ``n_buckets`` ranges."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.select(F.col(col).cast("double").alias(col)).approxQuantile(col, probs, rel_err)
    return sorted({c for c in cuts if c is not None and not math.isnan(c)})


def bucket_of(c: Column, cuts: list[float]) -> Column:
    """Index of the range holding ``c``: a balanced CASE tree over the cut points."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c.cast("double") <= F.lit(cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(cuts)) if cuts else F.lit(0)


def running_total(df: DataFrame, order_col: str, weight_col: str | None = None,
                  partition_cols: tuple | list = (), out_col: str = "running_total",
                  n_buckets: int | None = None, descending: bool = False,
                  weights: dict | None = None) -> DataFrame:
    """Cumulative sums in ``order_col`` order, per ``partition_cols``.

    The order column must be non-null and unique within ``partition_cols``
    (the usual inputs are distinct values with their counts, or unique keys).
    Each row gets the total of its partition's rows up to and including it:
    ``out_col`` sums ``weight_col`` (1 when None); ``weights`` maps further
    output names to weight columns summed the same way.
    """
    part = list(partition_cols)
    df = settled(df)  # cut points, totals and running sums each read it
    n_buckets = n_buckets or default_buckets(df)
    cuts = cut_points(df, order_col, n_buckets)
    sums = {out_col: F.col(weight_col) if weight_col else F.lit(1)}
    for name, w in (weights or {}).items():
        sums[name] = F.col(w) if isinstance(w, str) else w
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    bucket = bucket_of(F.col(order_col), cuts)
    if descending:
        bucket = F.lit(len(cuts)) - bucket
    data = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*part, _BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    tmp = {name: f"_w_{i}" for i, name in enumerate(sums)}
    data = data.withColumns({tmp[n]: F.sum(w).over(within) for n, w in sums.items()})
    totals = data.groupBy(*part, _BUCKET).agg(*[F.sum(w).alias(f"_t_{i}") for i, w in enumerate(sums.values())])
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, _BUCKET, *[
        F.coalesce(F.sum(f"_t_{i}").over(before), F.lit(0)).alias(f"_o_{i}") for i in range(len(sums))])
    out = data.join(offsets, [*part, _BUCKET], "inner")
    out = out.withColumns({n: F.col(f"_o_{i}") + F.col(tmp[n]) for i, n in enumerate(sums)})
    return out.drop(_BUCKET, *tmp.values(), *[f"_o_{i}" for i in range(len(sums))])


def row_positions(df: DataFrame, order_col: str, partition_cols: tuple | list = (),
                  out_col: str = "position", n_buckets: int | None = None,
                  descending: bool = False) -> DataFrame:
    """1-based position of each row in ``order_col`` order (unique values)."""
    return running_total(df, order_col, None, partition_cols, out_col, n_buckets, descending) \
        .withColumn(out_col, F.col(out_col).cast("bigint"))


def value_ranks(df: DataFrame, value_col: str, partition_cols: tuple | list = (),
                count_cols: dict | None = None, weight_col: str | None = None) -> DataFrame:
    """Tie-averaged ranks per distinct value; a row stands for ``weight_col`` rows where that is given.

    Returns one row per (partition, value) with ``n_ties`` and ``rank``: the
    value's rows occupy positions ``below + 1 .. below + n_ties`` and share
    their mean.  ``count_cols`` maps extra output names to boolean columns
    counted per value (e.g. rows of group 1), which is all the rank tests need.
    Collapsing to distinct values first means a value held by a third of the
    rows is a single row here, so heavy ties cost nothing.
    """
    part = list(partition_cols)
    aggs = [(F.sum(weight_col) if weight_col else F.count(F.lit(1))).alias("n_ties")]
    for name, cond in (count_cols or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*part, value_col).agg(*aggs)
    ranked = running_total(counts, value_col, "n_ties", part, "_cum")
    return ranked.withColumn(
        "rank", (F.col("_cum") - F.col("n_ties")).cast("double") + (F.col("n_ties") + 1) / F.lit(2.0)
    ).drop("_cum")
