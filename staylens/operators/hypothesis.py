"""Hypothesis tests reduced to sufficient statistics on Spark.

Rank tests need only, per distinct value, how many rows of each group hold
it: the tie-averaged rank of a value follows from a running total of the
counts (see ``ordering.value_ranks``).  Group moments and medians are
partial aggregates.  The final formulas are column expressions over one-row
results, and p-values are computed on executors through Commons Math.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.distributions import chi2_sf, f_sf, normal_sf
from staylens.operators.ordering import value_ranks
from staylens.operators.shapiro import shapiro_wilk
from staylens.session import settled


def magnitude_label(c: Column, cuts: tuple = (0.2, 0.5, 0.8)) -> Column:
    """negligible / small / medium / large by strict ``<`` on the absolute value."""
    a = F.abs(c)
    return (F.when(c.isNull(), F.lit(None)).when(a < cuts[0], "negligible").when(a < cuts[1], "small")
            .when(a < cuts[2], "medium").otherwise("large"))


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Place single-row aggregates with distinct column names side by side.

    The rows are stacked (missing columns null) and folded by one tiny
    aggregate taking each column's non-null value, which avoids a join
    without keys.
    """
    from functools import reduce

    cols = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def mann_whitney(df: DataFrame, value_col: str, is_first: Column, alternative: str = "greater") -> DataFrame:
    """Mann-Whitney U of group 1 (``is_first`` true) against group 2 (false).

    One row: n1, n2, median1, median2, mean1, mean2, var1, var2, u_statistic,
    p_value (normal approximation with tie correction and continuity 0.5),
    cohens_d and rank_biserial_r.  Rows with null value or null group are ignored.
    """
    d = df.select(F.col(value_col).cast("double").alias("x"), is_first.alias("_g1")) \
        .where(F.col("x").isNotNull() & F.col("_g1").isNotNull())
    g1 = F.col("_g1")
    # Everything comes from one row per distinct value: counts per group, the
    # tie-averaged rank, and the value itself (weighted medians and moments).
    ranks = value_ranks(d, "x", count_cols={"_t1": g1, "_t2": ~g1})
    x, t1, t2 = F.col("x"), F.col("_t1"), F.col("_t2")
    t = F.col("n_ties").cast("double")
    j = ranks.agg(
        F.sum(t1).alias("n1"), F.sum(t2).alias("n2"),
        F.percentile(F.when(t1 > 0, x), F.lit(0.5), t1).alias("median1"),
        F.percentile(F.when(t2 > 0, x), F.lit(0.5), t2).alias("median2"),
        F.sum(t1 * x).alias("_s1"), F.sum(t2 * x).alias("_s2"),
        F.sum(t1 * F.col("rank")).alias("_r1"), F.sum(t * t * t - t).alias("_ties"))
    # Centred moments of the rows: sums of squares would lose small variances.
    spread = d.agg(F.var_samp(F.when(g1, x)).alias("var1"), F.var_samp(F.when(~g1, x)).alias("var2"))
    j = combine_rows(j, spread).withColumns({
        "n1": F.coalesce("n1", F.lit(0)), "n2": F.coalesce("n2", F.lit(0)),
        "mean1": F.try_divide(F.col("_s1"), F.col("n1")), "mean2": F.try_divide(F.col("_s2"), F.col("n2"))})
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    u = F.when(both, F.col("_r1") - n1 * (n1 + 1) / 2)
    sigma = F.sqrt(n1 * n2 / 12.0 * (n + 1 - F.try_divide(F.coalesce(F.col("_ties"), F.lit(0.0)), n * (n - 1))))
    mu = n1 * n2 / 2.0
    if alternative == "greater":
        p = normal_sf(F.try_divide(u - mu - 0.5, sigma))
    elif alternative == "less":
        p = normal_sf(F.try_divide(n1 * n2 - u - mu - 0.5, sigma))
    else:
        um = F.greatest(u, n1 * n2 - u)
        p = F.least(F.lit(1.0), 2.0 * normal_sf(F.try_divide(um - mu - 0.5, sigma)))
    p = F.when(both & (sigma > 0), p)
    pooled = F.sqrt(F.try_divide((n1 - 1) * F.col("var1") + (n2 - 1) * F.col("var2"), n - 2))
    d_ = F.when(both & (pooled > 0), F.try_divide(F.col("mean1") - F.col("mean2"), pooled))
    r = F.when(both, F.try_divide(2.0 * u, n1 * n2) - 1.0)
    return j.select(F.col("n1").cast("bigint"), F.col("n2").cast("bigint"), "median1", "median2",
                    u.alias("u_statistic"), p.alias("p_value"), d_.alias("cohens_d"),
                    magnitude_label(d_).alias("d_label"), r.alias("rank_biserial_r"),
                    magnitude_label(r, (0.1, 0.3, 0.5)).alias("r_label"))


def kruskal_levene(df: DataFrame, value_col: str, group_col: str, min_group: int = 10) -> DataFrame:
    """Kruskal-Wallis H (tie-corrected) with eta squared, and Levene's test centred on medians.

    Groups with fewer than ``min_group`` rows are excluded and counted.
    """
    d = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("x")) \
        .where(F.col("x").isNotNull() & F.col("g").isNotNull())
    # One row per group and value, weighted by its count, serves all that follows.
    counts = settled(d.groupBy("g", "x").agg(F.count(F.lit(1)).alias("c")))
    sizes = counts.groupBy("g").agg(F.sum("c").alias("n_i"))
    kept = sizes.where(F.col("n_i") >= min_group)
    excluded = sizes.agg(F.count_if(F.col("n_i") < min_group).alias("n_groups_excluded"))
    gv = counts.join(kept.select("g"), "g", "left_semi")
    # Kruskal-Wallis: per (group, value) counts joined to pooled value ranks.
    ranks = value_ranks(gv, "x", weight_col="c")
    t = F.col("n_ties").cast("double")
    ties = ranks.agg(F.sum(t * t * t - t).alias("_ties"))
    rsum = gv.join(ranks.select("x", "rank"), "x").groupBy("g").agg(
        F.sum(F.col("c") * F.col("rank")).alias("R"), F.sum("c").alias("n_i"))
    kw = rsum.agg(F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("N"),
                  F.sum(F.col("R") * F.col("R") / F.col("n_i")).alias("_s"))
    # Levene (Brown-Forsythe centring): z = |x - group median|.
    med = gv.groupBy("g").agg(F.percentile("x", F.lit(0.5), F.col("c")).alias("_m"))
    z = gv.join(med, "g").select("g", "c", F.abs(F.col("x") - F.col("_m")).alias("z"))
    zg = z.groupBy("g").agg(F.sum("c").alias("n_i"), (F.sum(F.col("c") * F.col("z")) / F.sum("c")).alias("zbar_i"),
                            F.sum(F.col("c") * F.col("z") * F.col("z")).alias("_szz"))
    lev = zg.agg(F.sum(F.col("n_i") * F.col("zbar_i")).alias("_sz"), F.sum("n_i").alias("_n"),
                 F.sum(F.col("_szz") - F.col("n_i") * F.col("zbar_i") * F.col("zbar_i")).alias("_within"),
                 F.collect_list(F.struct("n_i", "zbar_i")).alias("_groups"))
    j = combine_rows(kw, ties, lev, excluded)
    k, n = F.col("k").cast("double"), F.col("N").cast("double")
    h = F.try_divide(F.try_divide(F.lit(12.0), n * (n + 1)) * F.col("_s") - 3.0 * (n + 1),
                     1.0 - F.try_divide(F.col("_ties"), n * n * n - n))
    ok = F.col("k") >= 2
    zbar = F.try_divide(F.col("_sz"), F.col("_n"))
    between = F.aggregate(F.col("_groups"), F.lit(0.0),
                          lambda acc, s: acc + s["n_i"] * (s["zbar_i"] - zbar) * (s["zbar_i"] - zbar))
    w = F.try_divide((n - k) * between, (k - 1) * F.col("_within"))
    return j.select(
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("n_groups_tested"),
        F.col("n_groups_excluded").cast("bigint"), F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n_total"),
        F.when(ok, h).alias("h_statistic"), F.when(ok, chi2_sf(h, k - 1)).alias("p_value"),
        F.when(ok, F.try_divide(h - k + 1, n - k)).alias("eta_squared"),
        F.when(ok, w).alias("levene_statistic"), F.when(ok, f_sf(w, k - 1, n - k)).alias("levene_p"))


def chi_square_2x2(df: DataFrame, row_flag: Column, col_flag: Column) -> DataFrame:
    """Independence test of two boolean flags with Yates' correction and Cramer's V."""
    d = df.select(F.coalesce(row_flag, F.lit(False)).alias("r"), F.coalesce(col_flag, F.lit(False)).alias("c"))
    r, c = F.col("r"), F.col("c")
    cells = d.agg(F.count_if(r & c).alias("o11"), F.count_if(r & ~c).alias("o10"),
                  F.count_if(~r & c).alias("o01"), F.count_if(~r & ~c).alias("o00"))
    o = {k: F.col(k).cast("double") for k in ("o11", "o10", "o01", "o00")}
    n = o["o11"] + o["o10"] + o["o01"] + o["o00"]
    r1, r0 = o["o11"] + o["o10"], o["o01"] + o["o00"]
    c1, c0 = o["o11"] + o["o01"], o["o10"] + o["o00"]
    terms = []
    for key, rt, ct in (("o11", r1, c1), ("o10", r1, c0), ("o01", r0, c1), ("o00", r0, c0)):
        e = F.try_divide(rt * ct, n)
        dev = F.greatest(F.abs(o[key] - e) - 0.5, F.lit(0.0))
        terms.append(F.try_divide(dev * dev, e))
    chi = terms[0] + terms[1] + terms[2] + terms[3]
    ok = (r1 > 0) & (r0 > 0) & (c1 > 0) & (c0 > 0)
    return cells.select(
        n.cast("bigint").alias("n_total"),
        F.when(r1 > 0, F.try_divide(100.0 * o["o11"], r1)).alias("pct_first_row"),
        F.when(r0 > 0, F.try_divide(100.0 * o["o01"], r0)).alias("pct_second_row"),
        F.when(ok, chi).alias("chi_square"), F.lit(1).cast("bigint").alias("dof"),
        F.when(ok, chi2_sf(chi, 1)).alias("p_value"), F.when(ok, F.sqrt(F.try_divide(chi, n))).alias("cramers_v"))


def normality(df: DataFrame, group_cols: list[str], value_col: str, key_col: str,
              max_n: int = 5000, seed: int = 42, salts: int = 16) -> DataFrame:
    """Shapiro-Wilk per group on at most ``max_n`` values.

    Larger groups are sampled uniformly without replacement by ordering on a
    seeded hash of the row key.  The ranking is salted: each group's top
    ``max_n`` are taken within ``salts`` slices first, so no single task sorts
    a whole hot group, and the final ranking sees at most ``salts * max_n``
    candidates per group.
    """
    from pyspark.sql import Window

    from staylens.session import ship_package

    ship_package(df.sparkSession)
    d = df.where(F.col(value_col).isNotNull())
    sizes = d.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_total"))
    # The seeded hash orders each group uniformly at random.  A group may hold a
    # third of all rows, so the top max_n are first taken inside `salts` disjoint
    # slices of each group (spread over many tasks), then among those candidates.
    h = F.xxhash64(F.lit(seed), F.col(key_col))
    keyed = d.select(*group_cols, key_col, F.col(value_col).cast("double").alias("x"), h.alias("_h"),
                     F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key_col)), F.lit(salts)).alias("_salt"))
    per_slice = Window.partitionBy(*group_cols, "_salt").orderBy("_h", key_col)
    candidates = keyed.withColumn("_rn", F.row_number().over(per_slice)).where(F.col("_rn") <= max_n)
    per_group = Window.partitionBy(*group_cols).orderBy("_h", key_col)
    sample = candidates.withColumn("_rn", F.row_number().over(per_group)).where(F.col("_rn") <= max_n) \
        .select(*group_cols, "x")
    out_schema = ", ".join([f"{g} string" for g in group_cols] + ["n_tested bigint", "shapiro_w double",
                                                                     "shapiro_p double"])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        w_, p_ = shapiro_wilk(pdf["x"].to_numpy())
        row = {g: [pdf[g].iloc[0]] for g in group_cols}
        row.update({"n_tested": [len(pdf)], "shapiro_w": [w_], "shapiro_p": [p_]})
        return pd.DataFrame(row)

    tested = sample.groupBy(*group_cols).applyInPandas(test, out_schema)
    out = sizes.join(tested, group_cols, "left")
    return out.select(*group_cols, F.col("n_total").cast("bigint"),
                      F.coalesce(F.col("n_tested"), F.least(F.col("n_total"), F.lit(max_n))).cast("bigint").alias("n_tested"),
                      (F.col("n_total") > max_n).alias("capped"), "shapiro_w", "shapiro_p",
                      (F.col("shapiro_p") > 0.05).alias("is_normal"))
