"""Spatial joins checked against every pair of listings and every edge of every shape."""

import json
import os
import random
from math import asin, cos, radians, sin, sqrt
from statistics import median

import pandas as pd
import pytest

from staylens.operators import spatial
from staylens.operators.spatial import locate, nearby_prices, shape_index
from staylens.plans import places


def holds(geometry, x, y):
    """Even-odd rule over all rings of each polygon."""
    parts = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}.get(geometry.get("type"), lambda c: [])
    for polygon in parts(geometry.get("coordinates")):
        crossings = 0
        for ring in polygon:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                crossings += (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
        if crossings % 2:
            return True
    return False


def test_holes_parts_and_overlaps(spark):
    def box(a, b, c, d):
        return [[a, b], [c, b], [c, d], [a, d], [a, b]]

    shapes = {
        "holed": {"type": "Polygon", "coordinates": [box(0, 0, 0.2, 0.2), box(0.05, 0.05, 0.15, 0.15)]},
        "parts": {"type": "MultiPolygon", "coordinates": [[box(0.1, 0.1, 0.3, 0.3)], [box(-0.3, -0.1, -0.2, 0.1)]]},
        "slanted": {"type": "Polygon", "coordinates": [[[-0.3, -0.3], [0.35, 0.02], [-0.1, 0.3]]]},
        "line": {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}, "empty": {"type": "Polygon", "coordinates": []}}
    texts = [(n, json.dumps(g)) for n, g in shapes.items()] + [("broken", "{"), ("missing", None)]
    rng = random.Random(4)
    points = [(k, rng.uniform(-0.4, 0.4), rng.uniform(-0.4, 0.4)) for k in range(3000)]
    rows = [*points, (-1, None, 0.1), (-2, 95.0, 0.1), (-3, float("nan"), 0.1)]
    found = locate(spark.createDataFrame(rows, "id long, latitude double, longitude double"),
                   shape_index(spark.createDataFrame(texts, "name string, geometry string"))).collect()
    expected = {k: sorted(n for n, g in shapes.items() if holds(g, x, y)) for k, y, x in points}
    assert {r.id: r.located for r in found} == expected | {-1: [], -2: [], -3: []}
    assert {len(v) for v in expected.values()} == {0, 1, 2, 3}


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_boundary_check(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = pd.read_parquet(f"{folder}/listings.parquet").drop_duplicates("id")
    shapes = [(r.neighbourhood, json.loads(r.geometry)) for r in pd.read_parquet(
        f"{folder}/neighbourhood_shapes.parquet").itertuples()]
    got = {r.listing_id: r for r in places.listing_boundary_check(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows.itertuples():
        on_earth = abs(r.latitude) <= 90 and abs(r.longitude) <= 180
        areas = sorted({n for n, g in shapes if on_earth and holds(g, r.longitude, r.latitude)})
        status = ("no_location" if not on_earth else "outside" if not areas
                  else "match" if r.neighbourhood_cleansed in areas else "mismatch")
        assert tuple(got[r.id]) == (r.id, r.neighbourhood_cleansed, areas, status)


def km(a, b):
    p, q = radians(a[0]), radians(b[0])
    h = sin((p - q) / 2) ** 2 + cos(p) * cos(q) * sin(radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * asin(min(1, sqrt(h)))


def comparables(rows):
    """(number, median) for each (id, latitude, longitude, kind, size, price), from all pairs."""
    out = {}
    for a in rows:
        near = [b[5] for b in rows if b[0] != a[0] and None not in (b[5], a[1], a[2], b[1], b[2]) and b[3] == a[3]
                and abs(a[4] - b[4]) <= 1 and km(a[1:3], b[1:3]) <= 1]
        out[a[0]] = (len(near), median(near) if near else None)
    return out


def test_nearby_prices_around_the_globe(spark, monkeypatch):
    """Invented listings at the date line, at a pole and at one busy address, dealt to many tasks."""
    monkeypatch.setattr(spatial, "BLOCK", 20)
    rng = random.Random(6)
    centres = [(52.0, 5.0, 0.01, 0.02), (-17.0, 180.0, 0.008, 0.008), (89.995, 0.0, 0.005, 180.0), (10.0, 10.0, 0, 0)]
    rows = []
    for k in range(600):
        lat, lon, a, b = centres[k % 4]
        lon += rng.uniform(-b, b)
        rows.append((k, min(90.0, lat + rng.uniform(-a, a)), lon - 360 if lon > 180 else lon, rng.choice("xy"),
                     rng.randint(1, 5), rng.choice([None, 0.0, 50.0, 60.5, 80.0, 99.0])))
    schema = "listing_id long, latitude double, longitude double, kind string, size long, price double"
    found = nearby_prices(spark.createDataFrame(rows, schema)).collect()
    assert {r.listing_id: (r.n_near, r.median_near) for r in found} == comparables(rows)
    assert min(sum(r.n_near for r in found if r.listing_id % 4 == k) for k in range(4)) > 100


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_price_comparables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = []
    for r in pd.read_parquet(f"{folder}/listings.parquet").drop_duplicates("id").itertuples():
        price = pd.to_numeric((r.price or "").replace("$", "").replace(",", ""), errors="coerce")
        here = abs(r.latitude) <= 90 and abs(r.longitude) <= 180
        rows.append((r.id, r.latitude if here else None, r.longitude, r.room_type, r.accommodates,
                     None if pd.isna(price) or price == 9999 else float(price)))
    expected = comparables(rows)
    got = places.price_comparables(spark, folder).collect()
    assert len(got) == len(rows) and {r.listing_id: r.price for r in got} == {r[0]: r[5] for r in rows}
    for r in got:
        assert (r.n_comparables, r.median_price) == expected[r.listing_id]
        assert r.is_reliable == (r.n_comparables >= 10)
        if r.price is None or not r.median_price:
            assert r.price_gap_pct is None
        else:
            assert abs(r.price_gap_pct - 100 * (r.price / r.median_price - 1)) < 1e-9
