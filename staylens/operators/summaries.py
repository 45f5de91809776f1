"""Exploratory aggregations: group summaries, histograms, box plots, shares and top-k.

Each operator takes a DataFrame plus column names and returns a small
DataFrame.  Heavy lifting is partial aggregation on the executors; windows
without a partition key are used only on already-reduced, bounded tables
(one row per category, area, date or histogram bin).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.ordering import row_positions, running_total
from staylens.session import settled, small_side


def _all() -> Window:
    return Window.partitionBy()


def group_summary(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count, exact median and mean per group, plus the median over all rows.

    ``rollup`` adds the grand-total row in the same aggregation, so the
    overall median needs no second scan.
    """
    agg = (df.rollup(group_col)
           .agg(F.count(F.lit(1)).alias("n"), F.median(value_col).alias("median_value"),
                F.avg(value_col).alias("mean_value"), F.grouping(group_col).alias("_total")))
    agg = agg.withColumn("overall_median", F.max(F.when(F.col("_total") == 1, F.col("median_value"))).over(_all()))
    return agg.where(F.col("_total") == 0).drop("_total")


def threshold_shares(df: DataFrame, value_col: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Percent of non-null values meeting each named condition, one row per rule."""
    rated = df.where(F.col(value_col).isNotNull())
    wide = rated.agg(F.count(F.lit(1)).alias("n_rated"),
                     *[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(name).alias("threshold"), F.col(f"_r{i}").alias("hits"))
                     for i, (name, _) in enumerate(rules)])
    out = wide.select("n_rated", F.explode(rows).alias("r"))
    return out.select("r.threshold",
                      F.when(F.col("n_rated") > 0, F.lit(100.0) * F.col("r.hits") / F.col("n_rated")).alias("pct"),
                      F.col("n_rated").cast("bigint").alias("n_rated"))


def histogram(df: DataFrame, series_col: str, value_col: str, bins: dict[str, int]) -> DataFrame:
    """Equal-width histogram per series over [min, max]; every bin listed.

    Bin i holds ``lower <= x < upper``; the last also holds the maximum.
    When min = max the range widens to [min - 0.5, max + 0.5].  Only the
    per-series min and max are joined back: a row for each series in
    ``bins``, so they are broadcast.  Other series are left out.
    """
    nb = F.create_map(*[x for k, v in bins.items() for x in (F.lit(k), F.lit(v))])
    vals = df.where(F.col(value_col).isNotNull() & F.col(series_col).isin(*bins)).select(series_col, F.col(value_col).cast("double").alias("x"))
    stats = vals.groupBy(series_col).agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    stats = stats.select(
        series_col, nb[F.col(series_col)].alias("nbins"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("nbins"))
    lower = lambda b: F.col("lo") + b * F.col("width")
    j = vals.join(F.broadcast(stats), series_col)
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.col("nbins") - 1)
    j = j.withColumn("b0", b0)
    b1 = F.when(F.col("x") < lower(F.col("b0")), F.col("b0") - 1).when(
        (F.col("x") >= lower(F.col("b0") + 1)) & (F.col("b0") < F.col("nbins") - 1), F.col("b0") + 1
    ).otherwise(F.col("b0"))
    counts = j.select(series_col, b1.alias("bin")).groupBy(series_col, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(series_col, "lo", "hi", "width", "nbins",
                        F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"))
    out = grid.join(counts, [series_col, "bin"], "left")
    return out.select(
        series_col, F.col("bin").cast("int").alias("bin"), lower(F.col("bin")).alias("bin_lower"),
        F.when(F.col("bin") == F.col("nbins") - 1, F.col("hi")).otherwise(lower(F.col("bin") + 1)).alias("bin_upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def box_stats(df: DataFrame, group_col: str, value_col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per group."""
    v = df.where(F.col(value_col).isNotNull())
    q = v.groupBy(group_col).agg(F.percentile(value_col, [0.25, 0.5, 0.75]).alias("qs"),
                                 F.count(F.lit(1)).alias("n"))
    q = q.select(group_col, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumns({"_lo": F.col("q1") - whisker * F.col("iqr"), "_hi": F.col("q3") + whisker * F.col("iqr")})
    x = F.col(value_col)
    q, few = small_side(q)
    limits = q.select(group_col, "_lo", "_hi")
    w = (v.join(F.broadcast(limits) if few else limits, group_col)
         .groupBy(group_col)
         .agg(F.min(F.when(x >= F.col("_lo"), x)).alias("whisker_low"),
              F.max(F.when(x <= F.col("_hi"), x)).alias("whisker_high"),
              F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_outliers")))
    out = q.join(w, group_col).drop("_lo", "_hi")
    order = Window.orderBy(F.col("median").desc(), F.col(group_col).asc())
    return out.withColumn("plot_order", F.row_number().over(order))


def count_by(df: DataFrame, key: str, out_col: str = "n_listings") -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out_col))


def size_distribution(counts: DataFrame, size_col: str = "n_listings") -> DataFrame:
    """How many entities have each size; share of all entities; total on every row."""
    sizes = counts.groupBy(size_col).agg(F.count(F.lit(1)).alias("n_hosts"))
    sizes = sizes.withColumn("total_hosts", F.sum("n_hosts").over(_all()))
    return sizes.select(size_col, "n_hosts", (F.col("n_hosts") / F.col("total_hosts")).alias("share_of_hosts"),
                        F.col("total_hosts").cast("bigint").alias("total_hosts"))


def concentration_curve(counts: DataFrame, key: str, size_col: str = "n_listings") -> DataFrame:
    """Entities ranked by size (descending, ties by key) with cumulative totals.

    Sizes repeat heavily (most hosts have one listing), so the order is
    split in two levels: blocks of equal size, ordered by a running total
    over the distinct sizes, and positions inside each block by key, both
    computed with bucketed running totals instead of one global sort.
    """
    counts = settled(counts)
    sizes = counts.groupBy(size_col).agg(F.count(F.lit(1)).alias("_c"),
                                         F.sum(size_col).alias("_s"))
    sizes = running_total(sizes, size_col, "_c", out_col="_hosts_upto", descending=True,
                          weights={"_listings_upto": "_s"})
    sizes = sizes.withColumn("_total", F.sum("_s").over(_all()))
    blocks = sizes.select(size_col, (F.col("_hosts_upto") - F.col("_c")).alias("_hosts_before"),
                          (F.col("_listings_upto") - F.col("_s")).alias("_listings_before"), "_total")
    pos = row_positions(counts, key, partition_cols=[size_col], out_col="_pos")
    out = pos.join(blocks, size_col)
    cum = F.col("_listings_before") + F.col(size_col) * F.col("_pos")
    return out.select(key, (F.col("_hosts_before") + F.col("_pos")).cast("bigint").alias("host_rank"),
                      F.col(size_col).cast("bigint").alias(size_col), cum.cast("bigint").alias("cum_listings"),
                      (F.lit(100.0) * cum / F.col("_total")).alias("cum_pct"))


def top_share(counts: DataFrame, size_col: str = "n_listings", fraction: float = 0.1) -> DataFrame:
    """Share of all units held by the largest ``floor(fraction * n)`` entities.

    Works on the distinct-size table only: the k-th entity lies in the block
    of equal sizes that straddles k, and ties inside a block cannot change
    the cumulative total at k.
    """
    sizes = counts.groupBy(size_col).agg(F.count(F.lit(1)).alias("_c"), F.sum(size_col).alias("_s"))
    sizes = running_total(sizes, size_col, "_c", out_col="_hosts_upto", descending=True,
                          weights={"_listings_upto": "_s"})
    # Totals over the distinct-size table (one row per portfolio size, a bounded table).
    w = _all()
    blk = sizes.select(size_col, "_c", "_hosts_upto", "_listings_upto").withColumns({
        "n_hosts": F.sum("_c").over(w), "n_units": F.sum(F.col(size_col) * F.col("_c")).over(w),
        "n_single": F.sum(F.when(F.col(size_col) == 1, F.col("_c")).otherwise(0)).over(w)})
    blk = blk.withColumn("k", F.floor(F.lit(fraction) * F.col("n_hosts")).cast("bigint"))
    hosts_before = F.col("_hosts_upto") - F.col("_c")
    in_block = (hosts_before < F.col("k")) & (F.col("k") <= F.col("_hosts_upto"))
    at_k = (F.col("_listings_upto") - F.col(size_col) * F.col("_c")) + F.col(size_col) * (F.col("k") - hosts_before)
    res = blk.agg(F.max("n_hosts").alias("n_hosts"), F.max("k").alias("k"), F.max("n_units").alias("n_units"),
                  F.max(F.when(in_block, at_k)).alias("_at_k"), F.max("n_single").alias("n_single"))
    return res.select(
        F.coalesce(F.col("n_hosts"), F.lit(0)).cast("bigint").alias("n_hosts"),
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("k"),
        F.when(F.coalesce(F.col("k"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * F.col("_at_k") / F.col("n_units")).alias("pct_listings"),
        F.when(F.col("n_hosts") > 0, F.lit(100.0) * F.col("n_single") / F.col("n_hosts")).alias("single_listing_pct"))


def top_k(df: DataFrame, k: int, order: list, rank_col: str) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank; Spark keeps a per-task top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked_extremes(df: DataFrame, key: str, value_col: str, k: int = 5) -> DataFrame:
    """Rank groups by value from both ends (ties by key, nulls last) and mark the k at each end."""
    low = Window.orderBy(F.col(value_col).asc_nulls_last(), F.col(key).asc_nulls_last())
    high = Window.orderBy(F.col(value_col).desc_nulls_last(), F.col(key).asc_nulls_last())
    out = df.withColumns({"rank_low": F.row_number().over(low), "rank_high": F.row_number().over(high)})
    return out.withColumn("extreme", F.when(F.col("rank_low") <= k, "lowest").when(F.col("rank_high") <= k, "highest"))


def centred_rolling_mean(df: DataFrame, order_col: str, value_col: str, width: int = 7,
                         out_col: str = "rolling") -> DataFrame:
    """Mean over ``width`` rows centred on each row; null where the window is incomplete.

    Meant for one row per date, a bounded table, so one ordered window is fine.
    """
    half = width // 2
    w = Window.orderBy(order_col).rowsBetween(-half, half)
    return df.withColumn(out_col, F.when(F.count(value_col).over(w) == width, F.avg(value_col).over(w)))


def contingency_2x2(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """All four cells of a boolean-by-boolean table with counts, zero cells included."""
    r, c = F.col(row_col), F.col(col_col)
    cells = [(a, b) for a in (False, True) for b in (False, True)]
    wide = df.agg(*[F.count_if((r == F.lit(a)) & (c == F.lit(b))).alias(f"_{int(a)}{int(b)}") for a, b in cells])
    rows = F.array(*[F.struct(F.lit(a).alias(row_col), F.lit(b).alias(col_col), F.col(f"_{int(a)}{int(b)}").alias("n"))
                     for a, b in cells])
    return wide.select(F.explode(rows).alias("cell")).select("cell.*")
