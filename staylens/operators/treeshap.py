"""Exact Shapley values for MLlib tree ensembles, with absent features weighted by training cover.

A leaf asks a row for one condition per feature on its path: a value between two bounds.  Seen alone, the leaf
pays its value when all known features meet their conditions, times the cover share of each unknown one.  A
feature's contribution to that depends only on which conditions the row meets, so each leaf has one small table
for all rows.  The contributions of all leaves add up to those of the ensemble.

The trees come from the saved model's node table (a few thousand rows at most), so every task holds the whole
ensemble while the rows being explained stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb, inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def expected(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.cover[leaves] * self.value[leaves]) / self.cover[0])


def load_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Read a saved MLlib tree-ensemble regression model into node arrays (node 0 is the root)."""
    nodes = spark.read.parquet(model_path.rstrip("/") + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", F.try_element_at(F.col("nodeData.impurityStats"), F.lit(1)).alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold")).collect()
    weights = {r[0]: float(r[2]) for r in spark.read.parquet(model_path.rstrip("/") + "/treesMetadata").collect()}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        left, right, feat = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        thr, val, cov = np.zeros(n), np.zeros(n), np.zeros(n)
        for r in rows:
            i = r["id"]
            left[i], right[i] = r["leftChild"], r["rightChild"]
            feat[i] = r["featureIndex"] if r["featureIndex"] is not None else -1
            thr[i] = r["threshold"] if r["threshold"] is not None else 0.0
            val[i], cov[i] = r["prediction"], r["cover"]
        trees.append(Tree(left, right, feat, thr, val, cov, weights.get(tid, 1.0)))
    return trees


def _leaves(tree: Tree) -> Iterator[tuple[int, dict[int, tuple[float, float, float]]]]:
    """Each leaf with what it asks of each feature: above a bound, up to a bound, and the share of cover let in."""
    open_nodes = [(0, {})]
    while open_nodes:
        node, path = open_nodes.pop()
        if tree.left[node] < 0:
            yield node, path
            continue
        feature, cut = int(tree.feature[node]), tree.threshold[node]
        above, up_to, share = path.get(feature, (-inf, inf, 1.0))
        for child, bounds in ((tree.left[node], (above, min(up_to, cut))), (tree.right[node], (max(above, cut), up_to))):
            taken = share * tree.cover[child] / tree.cover[node]
            open_nodes.append((child, path | {feature: (*bounds, taken)}))


def _pattern_table(shares: list[float]) -> np.ndarray:
    """Shapley values in a leaf worth 1: a row for each pattern of met conditions (as bits), a column per feature."""
    n = len(shares)
    met = np.arange(2**n)[:, None] >> np.arange(n) & 1
    chance = np.array([1 / (n * comb(n - 1, size)) for size in range(n)])
    table = np.empty(met.shape)
    for i in range(n):
        by_size = np.zeros((2**n, n))  # what coalitions of each size, without i, let through
        by_size[:, 0] = 1
        for j in set(range(n)) - {i}:
            joined = by_size[:, :-1] * met[:, j, None]
            by_size *= shares[j]
            by_size[:, 1:] += joined
        table[:, i] = (met[:, i] - shares[i]) * (by_size @ chance)
    return table


def contributions(trees: list[Tree], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contributions (rows by features) and predictions of the weighted ensemble for the rows of ``x``."""
    shap, predicted = np.zeros(x.shape), np.zeros(len(x))
    for tree in trees:
        for leaf, path in _leaves(tree):
            worth, pattern = tree.weight * tree.value[leaf], np.zeros(len(x), np.int64)
            for bit, (feature, (above, up_to, _)) in enumerate(path.items()):
                pattern |= ((x[:, feature] > above) & (x[:, feature] <= up_to)).astype(np.int64) << bit
            predicted += worth * (pattern == 2 ** len(path) - 1)
            if path:
                shap[:, list(path)] += worth * _pattern_table([share for *_, share in path.values()])[pattern]
    return shap, predicted


def explain(rows: DataFrame, key: str, features: list[str], trees: list[Tree]) -> DataFrame:
    """Long table (key, feature, feature_value, contribution, base_value, prediction) via mapInPandas."""
    import pandas as pd

    from staylens.session import ship_package

    ship_package(rows.sparkSession)
    base = float(sum(t.weight * t.expected() for t in trees))
    schema = (f"{key} bigint, feature string, feature_value double, contribution double, "
              "base_value double, prediction double")

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            shap, predicted = contributions(trees, x)
            yield pd.DataFrame({key: pdf[key].repeat(len(features)).to_numpy(), "feature": features * len(x),
                                "feature_value": x.ravel(), "contribution": shap.ravel(), "base_value": base,
                                "prediction": predicted.repeat(len(features))})

    return rows.select(key, *features).mapInPandas(run, schema)
