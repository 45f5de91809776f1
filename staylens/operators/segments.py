"""Two groups of weighted points in the plane, close to the least possible sum of squared distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import ship_package

#: Directions in which the points are cut; each cut is then improved until no point changes sides.
DIRECTIONS = 64


def _cut(points: pd.DataFrame) -> pd.DataFrame:
    """Best cut of the points across one direction, improved by moving each point to its nearer mean."""
    xy, weight = points[["x", "y"]].to_numpy(float), points["weight"].to_numpy(float)
    angle = points["direction"].iloc[0] * np.pi / DIRECTIONS
    order = np.lexsort((xy[:, 1], xy[:, 0], np.round(xy @ [np.cos(angle), np.sin(angle)], 12)))
    xy, weight = xy[order], weight[order]
    centre = weight @ xy / weight.sum()
    xy = xy - centre
    # With the mean at 0, the squared distances shrink by |sum|^2 (1 / left weight + 1 / right weight).
    left = weight.cumsum()[:-1]
    gain = (np.square((weight[:, None] * xy).cumsum(axis=0)[:-1]).sum(axis=1)) * (1 / left + 1 / (weight.sum() - left))
    first = np.arange(len(xy)) <= gain.argmax()
    while True:
        means = np.array([np.average(xy[side], axis=0, weights=weight[side]) for side in (first, ~first)])
        distances = np.square(xy[:, None] - means).sum(axis=2)
        nearer = distances[:, 0] <= distances[:, 1]
        cost = weight @ distances.min(axis=1)
        if (nearer == first).all() or cost >= weight @ np.where(first, distances[:, 0], distances[:, 1]) * (1 - 1e-12):
            break
        first = nearer
    (x1, y1), (x2, y2) = means + centre
    return pd.DataFrame([{"cost": cost, "x1": x1, "y1": y1, "x2": x2, "y2": y2}])


def two_means(points: DataFrame) -> tuple[tuple[float, float], tuple[float, float]]:
    """Means of the two groups of ``points`` (x, y, weight), which must be distinct and two at least.

    The best two groups can always be told apart by a straight line, so lines across many directions are tried,
    each direction in a task of its own.
    """
    ship_package(points.sparkSession)
    turned = points.withColumn("direction", F.explode(F.sequence(F.lit(0), F.lit(DIRECTIONS - 1))))

    best = turned.groupBy("direction").applyInPandas(_cut, "cost double, x1 double, y1 double, x2 double, y2 double")
    row = best.orderBy("cost", "x1", "y1").first()
    return (row.x1, row.y1), (row.x2, row.y2)


def nearer_to(one: tuple[float, float], other: tuple[float, float], x: str = "x", y: str = "y") -> Column:
    """Whether a point is at least as near to ``one`` as to ``other``."""
    def squared(mean: tuple[float, float]) -> Column:
        return (F.col(x) - mean[0]) * (F.col(x) - mean[0]) + (F.col(y) - mean[1]) * (F.col(y) - mean[1])

    return squared(one) <= squared(other)
