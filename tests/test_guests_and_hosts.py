"""Guest overlap, host segments, changed nights and demand forecasts against plain versions."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators.forecast import forecast_months
from staylens.operators.nights import changed_runs
from staylens.operators.overlap import most_alike
from staylens.operators.segments import nearer_to, two_means
from staylens.plans import market
from staylens.sources.tables import read_table


def plain_overlaps(rows, top):
    members = defaultdict(set)
    for group, member in rows:
        if group is not None and member is not None:
            members[group].add(member)
    found = set()
    for g, mine in members.items():
        near = [(-len(mine & other) / len(mine | other), o, len(mine & other))
                for o, other in members.items() if o != g and mine & other]
        found |= {(g, i, o, n, -share) for i, (share, o, n) in enumerate(sorted(near)[:top], 1)}
    return found


@pytest.mark.parametrize("busy", [1, 2, 5, 200])
def test_overlaps_for_any_limit_of_busy_members(spark, busy):
    rng = random.Random(busy)
    # Members 0 to 2 are in most groups; many groups hold nothing else, so overlaps tie.
    rows = [(g, m) for g in range(60) for m in range(3) if rng.random() < 0.6]
    rows += [(g, rng.randrange(3, 50)) for g in range(0, 60, 2) for _ in range(rng.randrange(4))]
    rows += [*rows[:20], (None, 1), (7, None), (99, 1000)]
    got = most_alike(spark.createDataFrame(rows, "g long, m long"), "g", "m", 4, busy).collect()
    assert {tuple(r) for r in got} == plain_overlaps(rows, 4) and len(got) == len(set(got))


def test_overlaps_of_nothing(spark):
    assert most_alike(spark.createDataFrame([], "g long, m long"), "g", "m").count() == 0


def test_guests_also_stayed(spark, sf01):
    rows = [tuple(r) for r in read_table(spark, sf01, "reviews").select("listing_id", "reviewer_id").collect()]
    assert {tuple(r) for r in market.guests_also_stayed(spark, sf01).collect()} == plain_overlaps(rows, 10)


def least_cost(points):
    """Lowest sum of squared distances over all cuts by a line through (nearly) two points."""
    xy, w = np.array([p[:2] for p in points]), np.array([p[2] for p in points], float)

    def cost(side):
        return sum(w[s] @ np.square(xy[s] - np.average(xy[s], axis=0, weights=w[s])).sum(axis=1)
                   for s in (side, ~side) if s.any())

    best = np.inf
    for a, b in itertools.combinations(range(len(xy)), 2):
        normal = np.array([xy[b][1] - xy[a][1], xy[a][0] - xy[b][0]])
        place = (xy - xy[a]) @ normal
        on = np.abs(place) < 1e-12
        along = (xy - xy[a]) @ (xy[b] - xy[a])
        for cut in (*along[on], np.inf):
            best = min(best, cost((place > 0) & ~on | on & (along < cut)), cost((place > 0) & ~on | on & (along >= cut)))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_two_groups_are_nearly_the_best(spark, seed):
    rng = random.Random(seed)
    points = [(rng.gauss(0, 1), rng.choice([0.0, 0.5, 1.0]), rng.choice([1, 2, 40])) for _ in range(25)]
    rows = spark.createDataFrame(points, "x double, y double, weight long")
    one, other = two_means(rows)
    sides = {(r.x, r.y): r.first for r in rows.withColumn("first", nearer_to(one, other)).collect()}
    cost = 0.0
    for side, mean in ((True, one), (False, other)):
        mine = np.array([p for p in points if sides[p[:2]] == side])
        centre = np.average(mine[:, :2], axis=0, weights=mine[:, 2])
        assert np.allclose(centre, mean)
        cost += mine[:, 2] @ np.square(mine[:, :2] - centre).sum(axis=1)
    assert cost <= 1.01 * least_cost(points)


def test_host_segments(spark, sf01):
    hosts = defaultdict(dict)
    for r in read_table(spark, sf01, "listings").select("host_id", "id", "latitude", "longitude").collect():
        hosts[r.host_id][r.id] = (r.latitude, r.longitude)
    want = {}
    for host, places in hosts.items():
        shared = [p for p in places.values() if None not in p and list(places.values()).count(p) > 1]
        want[host] = (len(places), len(shared) / len(places))
    got = market.host_segments(spark, sf01).collect()
    assert {r.host_id: (r.n_listings, r.colocated_share) for r in got} == want and len(got) == len(want)
    by = {s: [log(r.n_listings) for r in got if r.segment == s] for s in ("professional", "casual")}
    assert np.mean(by["professional"]) > np.mean(by["casual"])


def test_equal_hosts_are_casual(spark, tmp_path, sf01):
    read_table(spark, sf01, "listings").where("host_id % 7 = 0").dropDuplicates(["host_id"]).write.parquet(
        str(tmp_path / "listings.parquet"))
    assert {r.segment for r in market.host_segments(spark, str(tmp_path)).collect()} == {"casual"}


def test_changed_runs(spark):
    day = dt.date(2026, 1, 30)

    def rows(listing, marks):  # a mark for each day; a space is a missing night
        return [(listing, day + dt.timedelta(i), None if m == "-" else m) for i, m in enumerate(marks) if m != " "]

    before = rows(1, "tttfftt t") + rows(2, "-ftt")
    after = rows(1, "fftttffff") + rows(2, "tttt") + rows(3, "tf")
    schema = "listing_id long, date date, available string"
    # Rows are repeated and in reverse order.
    old, new = (spark.createDataFrame([*reversed(r), *r[:3]], schema) for r in (before, after))
    want = {(1, 0, 2, "taken"), (1, 3, 2, "freed"), (1, 5, 2, "taken"), (1, 8, 1, "taken"), (2, 0, 2, "freed")}
    got = changed_runs(old, new).collect()
    assert {(r[0], (r[1] - day).days, r[2], r[3]) for r in got} == want and len(got) == len(want)
    other = {"taken": "freed", "freed": "taken"}
    assert {(r[0], (r[1] - day).days, r[2], other[r[3]]) for r in changed_runs(new, old).collect()} == want


def test_forecasts_follow_season_and_growth(spark):
    season = [1, 1, 2, 3, 4, 5, 8, 9, 5, 3, 2, 1]
    start = 2026 * 12 + 2
    rows = [(a, m, season[m % 12] * 10 * 2 ** (m // 12 - 2020)) for a in "ab" for m in range(2020 * 12, start + 5)]
    got = {(r.a, r.month): r for r in forecast_months(spark.createDataFrame(rows, "a string, month int, n long"), "a",
                                                     start).collect()}
    counted = {(a, m): n for a, m, n in rows}
    assert set(got) == {(a, m) for a in "ab" for m in range(start - 12, start + 12)}
    for (a, m), r in got.items():
        assert r.counted == (counted[a, m] if m < start else None)
        assert r.expected == pytest.approx(season[m % 12] * 10 * 2 ** (m // 12 - 2020))


def test_area_demand_forecast(spark, sf01, tmp_path):
    got = market.area_demand_forecast(spark, sf01).collect()
    assert all(r.expected_reviews >= 0 and (r.n_reviews is None) == r.is_future for r in got)
    assert {r.month for r in got} == {dt.date(2025 + (m // 12), m % 12 + 1, 1) for m in range(2, 26)}
    rows = read_table(spark, sf01, "reviews")
    for name in ("listings", "neighbourhoods"):
        os.symlink(os.path.join(sf01, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    # Without the last year's reviews, the forecasts of that year stay as they are.
    rows.where(F.col("date") < "2025-03-01").write.parquet(str(tmp_path / "reviews.parquet"))
    older = {(r.neighbourhood_name, r.month): r.expected_reviews
             for r in market.area_demand_forecast(spark, str(tmp_path)).collect() if not r.is_future}
    want = {(r.neighbourhood_name, r.month): r.expected_reviews for r in got if not r.is_future}
    assert older and all(want[k] == pytest.approx(v) for k, v in older.items())
