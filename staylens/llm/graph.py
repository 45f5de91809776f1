"""Connected components of an edge list, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.support import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` (a, b) with the smallest vertex it can reach.

    Returns (id, component) for vertices that have an edge.  Each pass points every vertex at the smallest
    label around it and then at that label's own label, so the passes grow with the logarithm of the longest
    path.  Labels are stored between passes.  Edges with a null end are left out.
    """
    # Both directions come from one evaluation of the edges, so they always agree.
    ends = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    links = stored(edges.where("a <> b").select(ends).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        around = (links.join(labels, links.b == labels.id).groupBy(F.col("a").alias("id"))
                  .agg(F.min("component").alias("around")))
        nearer = labels.join(around, "id").select(
            "id", F.least("component", "around").alias("target"), F.col("component").alias("old"))
        hop = labels.select(F.col("id").alias("target"), F.col("component").alias("beyond"))
        moved = stored(nearer.join(hop, "target", "left").select(
            "id", F.least("target", "beyond").alias("component"), "old"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
