"""The stored history of a listing table: one row for each period in which a listing kept the same values."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.sinks import current_table, replace_table

#: Columns whose changes begin a new period.
TRACKED = ("host_id", "room_type", "price", "minimum_nights", "license")


def merge(history: DataFrame | None, snapshot: DataFrame, date: dt.date, key: str = "listing_id",
          tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Bring a snapshot of ``date`` into a history (key, tracked columns, valid_from, valid_to).

    What a listing shows unchanged goes on; what changed or is gone ends at ``date`` (exclusive), and new values
    begin there.  Values are compared as they are, and null equals null.  Merging the same date again replaces what
    was merged for it, so a repeated delivery changes nothing.  Rows of the snapshot with equal keys are copies.
    Dates must not go back behind the latest one merged.
    """
    day = F.lit(date)
    rows = snapshot.where(F.col(key).isNotNull()).select(key, *tracked).dropDuplicates([key])
    if history is None:
        return rows.withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest and latest > date:
        raise ValueError(f"a snapshot of {latest} is merged already; {date} comes before it")
    before = history.where(F.col("valid_from") < day).withColumn(
        "valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    closed, running = before.where("valid_to is not null"), before.where("valid_to is null")
    old, new = running.alias("old"), rows.withColumn("_there", F.lit(True)).alias("new")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in tracked])
    pairs = old.join(new, key, "full")

    def period(side: str, begin, end):
        return F.struct(F.col(key), *[F.col(f"{side}.{c}").alias(c) for c in tracked], begin.alias("valid_from"),
                        end.cast("date").alias("valid_to"))

    goes_on = F.col("_there").isNotNull() & F.col("valid_from").isNotNull() & same
    kept = F.when(F.col("valid_from").isNotNull(), period("old", F.col("valid_from"), F.when(~goes_on, day)))
    begun = F.when(F.col("_there") & ~goes_on, period("new", day, F.lit(None)))
    found = pairs.select(F.explode(F.array_compact(F.array(kept, begun))).alias("row")).select("row.*")
    return closed.unionByName(found)


def merge_into_table(snapshot: DataFrame, date: dt.date, warehouse: str, name: str = "listing_history") -> DataFrame:
    """Merge a snapshot into the stored history and return it; a merge that fails leaves the table as it was."""
    return replace_table(merge(current_table(snapshot.sparkSession, warehouse, name), snapshot, date), warehouse, name)
