"""Running aggregates over arriving files: merged results, restarts and replayed batches."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from staylens.sources.tables import SCHEMAS
from staylens.streaming import streams


def deliver(spark, folder, number, listings):
    """One file of made-up reviews, one for each listing id."""
    rows = [(l, 1000 * number + i, dt.date(2026, 1, 1 + number), i, "guest", "fine") for i, l in enumerate(listings)]
    table = spark.createDataFrame(rows, "listing_id long, id long, date date, reviewer_id long, reviewer_name string, "
                                        "comments string")
    table.select(*SCHEMAS["reviews"].fieldNames()).coalesce(1).write.parquet(f"{folder}/delivery-{number:03d}")


def test_changes_are_merged_and_folders_used_again(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("source", "out", "state"))
    want = Counter()
    for start in (0, 6, 9):  # the job stops after each part and goes on with the next
        for number in range(start, start + (6 if not start else 3)):
            listings = [number % 4, 7, 7] if number % 3 else [100 + number]
            deliver(spark, source, number, listings)
            want.update(listings)
        counts = (streams.read_stream(spark, source, "reviews").dropDuplicates(["id"])
                  .groupBy("listing_id").agg(F.count(F.lit(1)).alias("n")))
        streams.run_update_stream(counts, ["listing_id"], out, state, merge_every=2)
        got = streams.current_rows(spark, out, ["listing_id"]).collect()
        assert {r.listing_id: r.n for r in got} == want and len(got) == len(want)
    assert len([n for n in os.listdir(f"{out}/changes") if n.startswith("slot=")]) == 4


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    out = str(tmp_path)
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"c": 1}, {"b": 5, "c": 2}, {"d": 1}]
    want = {}
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame(list(batch.items()), "k string, n long")
        want |= batch
        for _ in range(2):
            streams.store_changes(rows, number, out, ["k"], merge_every=2)
            assert {r.k: r.n for r in streams.current_rows(spark, out, ["k"]).collect()} == want


def micro_batches(state):
    return len([n for n in os.listdir(f"{state}/commits") if n.isdigit()])


def test_monthly_counts_take_many_files_in_few_micro_batches(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("source", "out", "state"))
    for number in range(10):
        deliver(spark, source, number, [7, 7, number % 2])
    streams.monthly_review_counts(spark, source, out, state)
    got = {r.listing_id: (r.n_reviews, r.n_reviewers) for r in streams.monthly_review_counts_table(spark, out).collect()}
    assert got == {7: (20, 2), 0: (5, 1), 1: (5, 1)}
    assert 1 < micro_batches(f"{state}/reviews") <= 4 and 1 < micro_batches(f"{state}/reviewers") <= 4


def test_latest_reviews_take_many_files_in_few_micro_batches(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("source", "out", "state"))
    for number in range(10):
        deliver(spark, source, number, [7, number % 2])
    streams.latest_review_per_listing(spark, source, out, state)
    got = {r.listing_id: tuple(r)[1:] for r in streams.latest_review_table(spark, out).collect()}
    first, last = dt.date(2026, 1, 1), dt.date(2026, 1, 10)
    assert got == {7: (10, first, last, 9000), 0: (5, first, dt.date(2026, 1, 9), 8001),
                   1: (5, dt.date(2026, 1, 2), last, 9001)}
    assert 1 < micro_batches(state) <= 4


def test_daily_rates_take_many_files_in_few_micro_batches(spark, tmp_path):
    source, out, state = (str(tmp_path / n) for n in ("source", "out", "state"))
    night = dt.date(2026, 5, 1)
    for number in range(10):  # made-up nights; listing 0 is delivered each time
        rows = [(0, night, "t", None, None, 1, 30), (number + 1, night, "ft"[number % 2], None, None, 1, 30)]
        spark.createDataFrame(rows, SCHEMAS["calendar"]).coalesce(1).write.parquet(f"{source}/delivery-{number:03d}")
    streams.daily_rate(spark, source, out, state)
    assert [tuple(r)[:3] for r in streams.daily_rate_table(spark, out).collect()] == [(night, 6, 11)]
    assert 1 < micro_batches(state) <= 4
