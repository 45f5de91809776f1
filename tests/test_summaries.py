import numpy as np
import pandas as pd

from staylens.operators import summaries as S


def test_top_share_with_heavy_ties(spark):
    rng = np.random.default_rng(8)
    sizes = np.concatenate([np.ones(790, dtype=int), rng.integers(2, 40, 210), [300, 150]])
    counts = spark.createDataFrame(pd.DataFrame({"host": np.arange(len(sizes)), "n_listings": sizes}))
    r = S.top_share(counts).collect()[0]
    k = len(sizes) // 10
    top = np.sort(sizes)[::-1][:k].sum()
    assert (r.n_hosts, r.k) == (len(sizes), k)
    assert abs(r.pct_listings - 100 * top / sizes.sum()) < 1e-9
    assert abs(r.single_listing_pct - 100 * 790 / len(sizes)) < 1e-9


def test_top_share_fewer_than_ten_hosts(spark):
    counts = spark.createDataFrame([(1, 3), (2, 1)], "host long, n_listings long")
    r = S.top_share(counts).collect()[0]
    assert (r.n_hosts, r.k, r.pct_listings) == (2, 0, 0.0)


def test_histogram_constant_series(spark):
    df = spark.createDataFrame([("a", 5.0)] * 3, "series string, x double")
    h = S.histogram(df, "series", "x", {"a": 4}).orderBy("bin").collect()
    assert [r.n for r in h] == [0, 0, 3, 0]
    assert (h[0].bin_lower, h[-1].bin_upper) == (4.5, 5.5)


def test_centred_rolling_mean(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 9)], "d long, v double")
    r = [x.rolling for x in S.centred_rolling_mean(df, "d", "v", 7).orderBy("d").collect()]
    assert r == [None, None, None, 4.0, 5.0, None, None, None]


def test_reliable_median_mask_and_extremes(spark):
    from pyspark.sql import functions as F
    rows = [("nine", float(i)) for i in range(9)] + [("ten", float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, x double")
    m = {r.g: r for r in df.groupBy("g").agg(F.count("*").alias("n"), F.median("x").alias("m"))
         .withColumn("shown", F.when(F.col("n") >= 10, F.col("m"))).collect()}
    assert m["nine"].shown is None and m["ten"].shown == 4.5
    ext = S.ranked_extremes(spark.createDataFrame([("a", 0.1), ("b", 0.1), (None, 0.5), ("c", None)],
                                                  "k string, v double"), "k", "v", 1).collect()
    by = {r.k: r for r in ext}
    assert by["a"].extreme == "lowest" and by[None].extreme == "highest" and by["c"].rank_low == 4
