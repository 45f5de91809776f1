"""Changes between two calendar snapshots: runs of nights that guests took or gave back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import is_t


def changed_runs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Unbroken runs of nights that changed the same way between two snapshots of a calendar.

    A night is free if ``available`` is ``t``, else taken.  Nights that only one snapshot holds are left out, and
    they end a run, as unchanged nights do.  Returns (listing_id, first_night, nights, change); ``change`` is taken
    or freed.  Snapshots are stacked and grouped rather than joined, so repeated rows collapse before the shuffle,
    and only changed nights are brought together by listing.
    """
    def side(rows: DataFrame, before: bool) -> DataFrame:
        free = F.coalesce(is_t("available"), F.lit(False))
        return rows.select("listing_id", "date", F.when(F.lit(before), free).alias("was_free"),
                           F.when(F.lit(not before), free).alias("is_free"))

    nights = (side(earlier, True).union(side(later, False)).groupBy("listing_id", "date")
              .agg(F.bool_or("was_free").alias("was_free"), F.bool_or("is_free").alias("is_free")))
    changed = nights.where("was_free <> is_free").select(
        "listing_id", "date", F.when(F.col("was_free"), "taken").otherwise("freed").alias("change"))
    # Consecutive dates keep the same distance to their row number.
    order = Window.partitionBy("listing_id", "change").orderBy("date")
    run = F.unix_date("date") - F.row_number().over(order)
    return (changed.withColumn("run", run).groupBy("listing_id", "change", "run")
            .agg(F.min("date").alias("first_night"), F.count(F.lit(1)).alias("nights"))
            .select("listing_id", "first_night", "nights", "change"))
