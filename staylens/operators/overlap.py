"""Groups that share the most members, such as listings with the same guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import settled, small_side


def most_alike(members: DataFrame, group: str, member: str, top: int = 10, busy: int = 200) -> DataFrame:
    """For each group the ``top`` others with the highest overlap: shared members / members of either.

    Ties go to the smaller group id; groups without a common member are never listed.  Repeated rows count once,
    and rows without a group or member don't count.  Returns (group, rank, other, shared, overlap).

    Members of up to ``busy`` groups are expanded to pairs of groups.  A busier member would make pairs with the
    square of its groups.  Its pairs are found the other way round: of groups that share the same number of busy
    members with a given set of them, and nothing else, the smallest overlap most, so ``top`` + 1 of those are
    enough to hold every one that can be listed.  The result is exact for any ``busy``.
    """
    rows = settled(members.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct())
    often, small = small_side(rows.groupBy("m").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy).select("m"))
    often = F.broadcast(often) if small else often

    sets = rows.join(often, "m", "left_semi").groupBy("g").agg(F.array_sort(F.collect_list("m")).alias("often"))
    groups = settled(rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")).join(sets, "g", "left"))

    lists = (rows.join(often, "m", "left_anti").groupBy("m").agg(F.array_sort(F.collect_list("g")).alias("gs"))
             .where(F.size("gs") > 1).select("gs", F.posexplode("gs").alias("at", "a")))
    pairs = (lists.select("a", F.explode(F.slice("gs", F.col("at") + 2, F.size("gs"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))

    pairs = pairs.union(_busy_pairs(groups.where("often is not null"), top + 1))
    pairs = pairs.groupBy("a", "b").agg(F.sum("common").alias("common"))
    sides = [groups.select(F.col("g").alias(s), F.col("n").alias(f"n_{s}"), F.col("often").alias(f"often_{s}"))
             for s in ("a", "b")]
    shared = F.col("common") + F.coalesce(F.size(F.array_intersect("often_a", "often_b")), F.lit(0))
    scored = (pairs.join(sides[0], "a").join(sides[1], "b")
              .withColumn("shared", F.when(F.col("often_a").isNull() | F.col("often_b").isNull(), F.col("common"))
                          .otherwise(shared))
              .withColumn("overlap", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))))
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("g"), F.col("b").alias("other")),
                                           F.struct(F.col("b").alias("g"), F.col("a").alias("other")))).alias("p"),
                         "shared", "overlap").select("p.*", "shared", "overlap")
    best = Window.partitionBy("g").orderBy(F.col("overlap").desc(), "other")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("g").alias("group"), "rank", "other", "shared", "overlap")


def _busy_pairs(groups: DataFrame, keep: int) -> DataFrame:
    """Pairs (a < b, common = 0) of groups that may be listed for the busy members they share alone."""
    smallest = Window.partitionBy("often").orderBy("n", "g")
    few = groups.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= keep).drop("place")
    sets = groups.select("often").distinct()
    met = (sets.select("often", F.explode("often").alias("m"))
           .join(few.select("g", "n", F.explode("often").alias("m")), "m")
           .groupBy("often", "g", "n").agg(F.count(F.lit(1)).alias("same")))
    nearest = Window.partitionBy("often", "same").orderBy("n", "g")
    met = met.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= keep)
    found = groups.select("often", F.col("g").alias("one")).join(met.select("often", "g"), "often").where("one <> g")
    return found.select(F.least("one", "g").alias("a"), F.greatest("one", "g").alias("b"),
                        F.lit(0).cast("long").alias("common")).distinct()
