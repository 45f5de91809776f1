"""Incremental ingestion and aggregation of review and calendar files.

Each job reads a folder of Parquet files as a stream (in arrival order, the
files that wait in at most four micro-batches), deduplicates repeated deliveries with Spark's
stateful ``dropDuplicates`` (RocksDB state, kept in the checkpoint) and
never drops late rows: there is no watermark, so a review dated years ago
still updates its own month.  Progress, state and sink commits live under
the checkpoint folder, so a stopped job resumes after its last committed
batch without losing or repeating rows.

Aggregating jobs run in update mode and store each batch's changed rows with
the batch id.  Every few batches these changes are merged into a table with
the latest row per key, and their folders are used again, so reading the
current result costs the same after any number of batches.  A batch replayed
after a crash overwrites its own folder, and merging it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.sinks import current_table, replace_table
from staylens.sources.tables import SCHEMAS

#: Batches whose changes are kept apart before they are merged into the table of latest rows.
MERGE_EVERY = 20
#: Micro-batches in which a run takes the files that wait for it.  Each has a fixed cost for its state, so there are
#: few however many files wait, and several, so that a stopped run keeps most of its progress.
BATCHES_PER_RUN = 4


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` (sub-folders included), oldest first.

    Without ``files_per_batch``, the files there now make at most ``BATCHES_PER_RUN`` micro-batches.
    """
    if files_per_batch is None:
        files = (spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(source_dir)
                 .inputFiles())
        files_per_batch = max(1, -(-len(files) // BATCHES_PER_RUN))
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").option("latestFirst", "false").parquet(source_dir))


def _run(writer, once: bool = True):
    q = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        q.awaitTermination()
    return q


def ingest_reviews(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                   files_per_batch: int | None = None):
    """Append newly arrived reviews to a stored table, one row per review id.

    The file sink commits each batch exactly once, and the dedup state makes
    a review id delivered again, in any later batch or after a restart, a no-op.
    """
    s = read_stream(spark, source_dir, "reviews", files_per_batch).dropDuplicates(["id"])
    w = (s.writeStream.format("parquet").option("path", table_dir)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(w)


def _latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Latest stored row per key, with the ``batch_id`` that it comes from."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/changes").drop("slot")
    merged = current_table(spark, out_dir, "merged")
    if merged is not None:
        rows = rows.unionByName(merged)
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values])


def store_changes(batch: DataFrame, batch_id: int, out_dir: str, keys: list[str],
                  merge_every: int = MERGE_EVERY) -> None:
    """Store the changed rows of a batch; every ``merge_every`` batches, merge them into the latest rows.

    There are folders for twice as many batches, so one is only used again long after its rows were merged.
    """
    slot = batch_id % (2 * merge_every)
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/changes/slot={slot}")
    if (batch_id + 1) % merge_every == 0:
        replace_table(_latest(batch.sparkSession, out_dir, keys), out_dir, "merged")


def run_update_stream(agg: DataFrame, keys: list[str], out_dir: str, checkpoint: str,
                      merge_every: int = MERGE_EVERY):
    """Keep the latest row per key of a running aggregate under ``out_dir``; ``current_rows`` reads them."""
    w = (agg.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: store_changes(batch, batch_id, out_dir, keys, merge_every))
         .option("checkpointLocation", checkpoint))
    return _run(w)


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Latest row per key that ``run_update_stream`` stored."""
    return _latest(spark, out_dir, keys).drop("batch_id")


def monthly_review_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Reviews and distinct reviewers per (listing, month), updated as batches arrive.

    Two stateful streams share the source: one deduplicates review ids and
    counts reviews, the other deduplicates (listing, month, reviewer) and
    counts reviewers; their results are joined on read.
    """
    base = read_stream(spark, source_dir, "reviews", files_per_batch).withColumn("month", F.trunc("date", "month"))
    # Deduplication shuffles whole rows, so only the columns that are counted go there.
    reviews = (base.select("id", "listing_id", "month").dropDuplicates(["id"])
               .groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("n_reviews")))
    reviewers = (base.select("listing_id", "month", "reviewer_id").dropDuplicates()
                 .groupBy("listing_id", "month").agg(F.count(F.lit(1)).alias("n_reviewers")))
    run_update_stream(reviews, ["listing_id", "month"], f"{out_dir}/reviews", f"{checkpoint}/reviews")
    run_update_stream(reviewers, ["listing_id", "month"], f"{out_dir}/reviewers", f"{checkpoint}/reviewers")


def monthly_review_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    keys = ["listing_id", "month"]
    r = current_rows(spark, f"{out_dir}/reviews", keys)
    v = current_rows(spark, f"{out_dir}/reviewers", keys)
    return r.join(v, keys, "full_outer").select(*keys, F.col("n_reviews").cast("bigint"),
                                                F.col("n_reviewers").cast("bigint"))


def latest_review_per_listing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              files_per_batch: int | None = None) -> None:
    """Per listing: review count, first and latest date, and the largest id on the latest date."""
    s = (read_stream(spark, source_dir, "reviews", files_per_batch).select("listing_id", "id", "date")
         .dropDuplicates(["id"]))
    agg = s.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.min("date").alias("first_date"),
                                      F.max(F.struct("date", "id")).alias("_latest"))
    agg = agg.select("listing_id", "n_reviews", "first_date", F.col("_latest.date").alias("latest_date"),
                     F.col("_latest.id").alias("latest_review_id"))
    run_update_stream(agg, ["listing_id"], out_dir, checkpoint)


def latest_review_table(spark: SparkSession, out_dir: str) -> DataFrame:
    t = current_rows(spark, out_dir, ["listing_id"])
    return t.select("listing_id", F.col("n_reviews").cast("bigint"), "first_date", "latest_date",
                    F.col("latest_review_id").cast("bigint"))


def daily_rate(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Per date: available nights, all nights and percent available, each (listing, date) counted once."""
    s = (read_stream(spark, source_dir, "calendar", files_per_batch).select("listing_id", "date", "available")
         .dropDuplicates(["listing_id", "date"]))
    agg = s.groupBy("date").agg(F.count_if(F.col("available") == "t").alias("n_available"),
                                F.count(F.lit(1)).alias("n_total"))
    run_update_stream(agg, ["date"], out_dir, checkpoint)


def daily_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    t = current_rows(spark, out_dir, ["date"])
    return t.select("date", F.col("n_available").cast("bigint"), F.col("n_total").cast("bigint"),
                    (F.lit(100.0) * F.col("n_available") / F.col("n_total")).alias("pct_available"))


def stored_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["reviews"]).parquet(table_dir)
