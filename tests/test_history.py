"""Histories of snapshots, checked against a plain walk over the snapshots in order."""

import datetime as dt
import random

import pytest

from staylens.sources.history import merge_into_table
from staylens.sources.sinks import current_table, replace_table

COLUMNS = "listing_id long, host_id long, room_type string, price string, minimum_nights long, license string, x int"


def walk(snapshots):
    """All periods as (id, values, from, to)."""
    done, running = [], {}
    for day, rows in snapshots:
        now = {r[0]: r[1:6] for r in rows}
        for key in set(running) - {k for k, v in now.items() if k in running and running[k][0] == v}:
            values, begun = running.pop(key)
            done.append((key, *values, begun, day))
        for key, values in now.items():
            running.setdefault(key, (values, day))
    return sorted(done + [(k, *v, begun, None) for k, (v, begun) in running.items()], key=str)


def made_up_snapshots():
    rng = random.Random(8)
    return [(dt.date(2026, month, 1), [
        (k, rng.choice([1, None]), "Private room", rng.choice(["$1.00", None]), rng.choice([1, 2]), None, rng.randint(0, 9))
        for k in range(40) if rng.random() < 0.7]) for month in (1, 2, 3, 4)]


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_follows_every_change(spark, tmp_path):
    snapshots, folder = made_up_snapshots(), str(tmp_path)
    for k, (day, rows) in enumerate(snapshots):
        table = spark.createDataFrame(rows + rows[:3], COLUMNS)
        for _ in range(2):  # a second delivery changes nothing
            assert found(merge_into_table(table, day, folder)) == walk(snapshots[: k + 1])
    # A corrected delivery for the last date replaces the first one.
    corrected = snapshots[:3] + [(snapshots[3][0], snapshots[0][1])]
    assert found(merge_into_table(spark.createDataFrame(snapshots[0][1], COLUMNS), snapshots[3][0], folder)) == walk(corrected)
    with pytest.raises(ValueError):
        merge_into_table(spark.createDataFrame(snapshots[0][1], COLUMNS), snapshots[1][0], folder)
    empty = merge_into_table(spark.createDataFrame([], COLUMNS), dt.date(2027, 1, 1), folder)
    assert empty.where("valid_to is null").count() == 0 and empty.count() == len(walk(corrected))


def test_failed_merge_leaves_the_table(spark, tmp_path):
    day, rows = made_up_snapshots()[0]
    before = found(merge_into_table(spark.createDataFrame(rows, COLUMNS), day, str(tmp_path)))
    broken = spark.createDataFrame(rows, COLUMNS).selectExpr(
        "listing_id", "host_id", "room_type", "price", "raise_error('made to fail') as minimum_nights", "license")
    for _ in range(2):
        with pytest.raises(Exception, match="made to fail"):
            merge_into_table(broken, dt.date(2026, 5, 1), str(tmp_path))
        assert found(current_table(spark, str(tmp_path), "listing_history")) == before


def test_replaced_tables(spark, tmp_path):
    assert current_table(spark, str(tmp_path), "numbers") is None
    for n in (3, 5, 2):
        assert replace_table(spark.range(n), str(tmp_path), "numbers").count() == n
        assert current_table(spark, str(tmp_path), "numbers").count() == n
