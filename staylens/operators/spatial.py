"""Spatial joins on grids: which shapes hold a point, and what lies within a distance of it."""

from __future__ import annotations

from math import pi, sin

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import settled, ship_package

EARTH_KM = 6371.0
#: Side of a cell of the shape index in degrees, about 2 km of latitude.
CELL = 0.02
#: Places compared by one task; the places of a busier cell are dealt to several.
BLOCK = 2000

_RING = "array<array<double>>"


def on_earth(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether both coordinates are present and in range."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def polygon_rings(shapes: DataFrame, name: str, geometry: str) -> DataFrame:
    """One row (name, polygon, ring) for each ring; ``ring`` lists its [longitude, latitude] corners.

    Text that is no GeoJSON Polygon or MultiPolygon gives no rows.
    """
    kind = F.get_json_object(geometry, "$.type")
    corners = F.get_json_object(geometry, "$.coordinates")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(corners, f"array<{_RING}>"))).when(
        kind == "MultiPolygon", F.from_json(corners, f"array<array<{_RING}>>"))
    return (shapes.select(F.col(name).alias("name"), F.monotonically_increasing_id().alias("shape"),
                          F.posexplode(polygons).alias("part", "rings"))
            .select("name", F.struct("shape", "part").alias("polygon"), F.explode("rings").alias("ring"))
            .where("size(ring) > 2"))


def shape_index(shapes: DataFrame, name: str = "name", geometry: str = "geometry", cell: float = CELL) -> DataFrame:
    """One row (row, col, polygons) for each grid cell that a shape may reach.

    ``polygons`` lists the name of each shape there with its edges at the cell's height.  These are all that tell
    whether a point of the cell is inside: a ray to the east crosses an odd number of them then, holes included.
    """
    ring = F.col("ring")
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    edges = F.zip_with(ring, following, lambda a, b: F.struct(
        F.get(a, F.lit(0)).alias("x1"), F.get(a, F.lit(1)).alias("y1"),
        F.get(b, F.lit(0)).alias("x2"), F.get(b, F.lit(1)).alias("y2")))
    edge = polygon_rings(shapes, name, geometry).select("name", "polygon", F.explode(edges).alias("edge")).where(
        "edge.y1 <> edge.y2")

    def place(value: Column) -> Column:
        return F.floor(value / cell)

    low, high = (f(F.col("edge.y1"), F.col("edge.y2")) for f in (F.least, F.greatest))
    strips = (edge.withColumn("row", F.explode(F.sequence(place(low), place(high))))
              .groupBy("row", "polygon").agg(F.first("name").alias("name"), F.collect_list("edge").alias("edges"),
                                             F.min(F.least("edge.x1", "edge.x2")).alias("west"),
                                             F.max(F.greatest("edge.x1", "edge.x2")).alias("east")))
    return (strips.withColumn("col", F.explode(F.sequence(place(F.col("west")), place(F.col("east")))))
            .groupBy("row", "col").agg(F.collect_list(F.struct("name", "edges")).alias("polygons")))


def locate(points: DataFrame, index: DataFrame, latitude: str = "latitude", longitude: str = "longitude",
           cell: float = CELL) -> DataFrame:
    """Add ``located``: the names of all indexed shapes that hold each point, in order; empty for none.

    Each point meets only the shapes of its own cell.  Points off the earth or without coordinates are in none.
    """
    x, y = F.col(longitude), F.col(latitude)
    placed = points.withColumns({"row": F.when(on_earth(latitude, longitude), F.floor(y / cell)),
                                 "col": F.when(on_earth(latitude, longitude), F.floor(x / cell))})

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & (x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1)

    inside = F.filter("polygons", lambda p: F.size(F.filter(p.edges, crossed)) % 2 == 1)
    names = F.array_sort(F.array_distinct(F.transform(inside, lambda p: p["name"])))
    return placed.join(index, ["row", "col"], "left").select(
        *[points[c] for c in points.columns], F.coalesce(names, F.array().cast("array<string>")).alias("located"))


def _compare(km: float, tolerance: int):
    """Median and number of the offers near each place of one group; both are rows of the same table."""
    chord = (2 * sin(km / EARTH_KM / 2)) ** 2

    def run(group: pa.Table) -> pa.Table:
        asked = group.filter(pa.compute.equal(group["role"], "place"))
        offers = group.filter(pa.compute.equal(group["role"], "offer")).sort_by("price")
        points, sites = (np.stack([t[c].to_numpy() for c in "xyz"], axis=1) for t in (asked, offers))
        size, offered_size = (t["size"].to_numpy() for t in (asked, offers))
        price, prices = (t["price"].to_numpy(zero_copy_only=False).astype(float) for t in (asked, offers))
        count = offers["n"].to_numpy()
        found, medians = np.zeros(len(points), np.int64), np.full(len(points), np.nan)
        step = max(1, (1 << 21) // max(1, len(sites)))
        for k in range(0, len(points) if len(sites) else 0, step):
            rows = slice(k, k + step)
            apart = sum((points[rows, None, axis] - sites[None, :, axis]) ** 2 for axis in range(3))
            near = (apart <= chord) & (abs(size[rows, None] - offered_size) <= tolerance)
            weights = near * count
            own = (apart == 0) & (size[rows, None] == offered_size) & (price[rows, None] == prices)
            has = np.flatnonzero(own.any(axis=1))
            weights[has, own[has].argmax(axis=1)] -= 1  # no offer is compared with itself
            up_to = np.cumsum(weights, axis=1)
            total = found[rows] = up_to[:, -1]
            some = np.flatnonzero(total)
            middle = [prices[(up_to[some] <= half[:, None]).sum(axis=1)]
                      for half in ((total[some] - 1) // 2, total[some] // 2)]
            medians[k + some] = (middle[0] + middle[1]) / 2
        return pa.table({"place": asked["place"], "n_near": found,
                         "median_near": pa.array(medians, mask=np.isnan(medians))})

    return run


def nearby_prices(listings: DataFrame, km: float = 1.0, size_tolerance: int = 1) -> DataFrame:
    """Compare each listing's price with those of similar listings within ``km``.

    ``listings`` has (listing_id, latitude, longitude, kind, size, price), the price null where there is none to
    compare with.  Similar are priced listings of the same kind whose size differs by at most ``size_tolerance``.
    Returns (listing_id, n_near, median_near) for listings that have coordinates on earth.

    Listings that agree in all of this are compared once, so thousands at one address are a single row.  Cells are
    cubes of side ``km`` in space, so neighbours across the date line and at the poles are neighbours here too.
    The places of a busy cell are dealt to several tasks, each of which reads the offers around it.
    """
    ship_package(listings.sparkSession)
    profile = ["latitude", "longitude", "kind", "size", "price"]
    known = listings.where(on_earth()).select("listing_id", *profile)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = settled(
        known.groupBy(*profile).agg(F.count("*").alias("n")).withColumns(space)
        .withColumns({f"c{axis}": F.floor(F.col(axis) * (EARTH_KM / km)) for axis in "xyz"})
        .withColumn("place", F.xxhash64(*profile)))
    cell = ["kind", "cx", "cy", "cz"]
    blocks = places.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    asked = places.join(blocks, cell).withColumn("block", F.pmod("place", "blocks")).drop("blocks")
    # Each cell with places reads the offers of itself and the 26 cells around it.
    around = blocks
    for axis in ("cx", "cy", "cz"):
        around = around.withColumn(f"o{axis}", F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    offers = (places.where("price is not null").withColumnsRenamed({c: f"o{c}" for c in cell[1:]})
              .join(around, ["kind", *[f"o{c}" for c in cell[1:]]])
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    columns = [*cell, "block", "place", "x", "y", "z", "size", "price", "n"]
    found = (asked.select(*columns, F.lit("place").alias("role"))
             .union(offers.select(*columns, F.lit("offer").alias("role")))
             .groupBy(*cell, "block").applyInArrow(_compare(km, size_tolerance),
                                                   "place long, n_near long, median_near double"))
    return (known.select("listing_id", F.xxhash64(*profile).alias("place")).join(found, "place", "left")
            .select("listing_id", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "median_near"))
