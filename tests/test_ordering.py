import numpy as np
import pandas as pd

from staylens.operators.ordering import row_positions, running_total, value_ranks


def test_running_total_matches_cumsum_with_hot_partition(spark):
    rng = np.random.default_rng(1)
    # one group holds a third of the rows
    groups = np.where(rng.random(3000) < 0.34, "hot", rng.choice(["a", "b", "c"], 3000))
    pdf = pd.DataFrame({"g": groups, "k": rng.permutation(3000).astype("int64"), "w": rng.integers(1, 5, 3000)})
    df = spark.createDataFrame(pdf).repartition(7)
    out = running_total(df, "k", "w", ["g"], "cum", n_buckets=16).toPandas()
    exp = pdf.sort_values(["g", "k"]).assign(cum=lambda d: d.groupby("g")["w"].cumsum())
    m = out.merge(exp, on=["g", "k"], suffixes=("", "_exp"))
    assert len(m) == 3000 and (m["cum"] == m["cum_exp"]).all()


def test_positions_descending_and_repartition_invariant(spark):
    df = spark.createDataFrame([(int(i),) for i in range(500)], "k long")
    a = {r.k: r.p for r in row_positions(df.repartition(3), "k", out_col="p", descending=True).collect()}
    b = {r.k: r.p for r in row_positions(df.repartition(11), "k", out_col="p", descending=True).collect()}
    assert a == b and a[499] == 1 and a[0] == 500


def test_value_ranks_match_average_ranks(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([np.full(400, 100.0), rng.integers(1, 300, 800).astype(float), [np.nan] * 0])
    pdf = pd.DataFrame({"x": x})
    r = value_ranks(spark.createDataFrame(pdf), "x").toPandas().set_index("x")["rank"]
    exp = pdf.assign(r=pdf["x"].rank(method="average")).drop_duplicates("x").set_index("x")["r"]
    assert np.allclose(r.sort_index().to_numpy(), exp.sort_index().to_numpy())
