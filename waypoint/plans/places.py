"""Where rental listings are: the state of a position, from the outlines of the states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.functions.numbers import to_double

# Degrees covered by a cell of the grid; positions and outlines meet by cell.
CELL_DEGREES = 1.0
_RING = "array<array<double>>"


def _polygons(shape: Column) -> Column:
    """Polygons of a GeoJSON Polygon or MultiPolygon, each a list of rings; NULL for other text."""
    kind, points = F.get_json_object(shape, "$.type"), F.get_json_object(shape, "$.coordinates")
    return F.when(kind == "Polygon", F.array(F.from_json(points, f"array<{_RING}>"))).when(kind == "MultiPolygon", F.from_json(points, f"array<array<{_RING}>>"))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL_DEGREES)


def outline_cells(areas: DataFrame, name: str, shape: str) -> DataFrame:
    """For each cell (x, y) the areas that may contain positions in it, with the edges that run through its row.

    An area has one entry for each of its polygons that reaches the cell's row there: area (number of its row), name and rings (number, edges).
    """
    rows = areas.select(F.monotonically_increasing_id().alias("area"), F.col(name).alias("name"), F.posexplode(_polygons(F.col(shape))).alias("polygon", "rings"))
    rings = rows.select("area", "name", "polygon", F.posexplode("rings").alias("ring", "points"))
    # The last point leads back to the first; in a closed ring that adds nothing.
    following = F.concat(F.slice("points", F.lit(2), F.greatest(F.size("points") - 1, F.lit(0))), F.slice("points", 1, 1))
    edges = rings.filter(F.size("points") > 0).select("area", "name", "polygon", "ring", F.explode(F.arrays_zip(F.col("points").alias("a"), following.alias("b"))).alias("edge"))
    at = lambda end, axis: F.try_element_at(F.col(f"edge.{end}"), F.lit(axis))
    edges = edges.select("area", "name", "polygon", "ring", at("a", 1).alias("x1"), at("a", 2).alias("y1"), at("b", 1).alias("x2"), at("b", 2).alias("y2"))
    edges = edges.filter("abs(x1) <= 360 and abs(x2) <= 360 and abs(y1) <= 90 and abs(y2) <= 90")
    spanned = edges.withColumn("y", F.explode(F.sequence(_cell(F.least("y1", "y2")), _cell(F.greatest("y1", "y2")))))
    by_ring = spanned.groupBy("area", "name", "polygon", "y", "ring").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"), F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east")
    )
    by_polygon = by_ring.groupBy("area", "name", "polygon", "y").agg(F.collect_list(F.struct("ring", "edges")).alias("rings"), F.min("west").alias("west"), F.max("east").alias("east"))
    cells = by_polygon.withColumn("x", F.explode(F.sequence(_cell(F.col("west")), _cell(F.col("east")))))
    return cells.groupBy("x", "y").agg(F.collect_list(F.struct("area", "name", "rings")).alias("candidates"))


def _inside(rings: Column, x: Column, y: Column) -> Column:
    """Whether a position lies in the first ring and in none of the others: a ray to the east meets a ring an odd number of times."""

    def crosses(edge: Column) -> Column:
        east = edge["x1"] + (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / F.nullif(edge["y2"] - edge["y1"], F.lit(0.0))
        return ((edge["y1"] > y) != (edge["y2"] > y)) & (x < east)

    around = F.filter(rings, lambda ring: F.size(F.filter(ring["edges"], crosses)) % 2 == 1)
    return F.exists(around, lambda ring: ring["ring"] == 0) & ~F.exists(around, lambda ring: ring["ring"] > 0)


def recover_states(listings: DataFrame, states: DataFrame) -> DataFrame:
    """The state of listings whose own state value is missing or unknown, from their position.

    One row per such listing, with its state, city and position as they are, the number of states whose outline contains the position and the
    lower-cased name of the only one. Each listing looks up its grid cell, which holds all states it may lie in, so no listing is
    compared with all states and none is multiplied. An unreadable position lies in no state, an unreadable outline contains nothing.
    """
    known = states.select(F.lower("usps_state_abbreviation").alias("known")).filter("known is not null").distinct()
    lost = listings.join(known, F.lower("location_state") == F.col("known"), "left_anti")
    placed = lost.withColumns({"px": to_double("location_longitude"), "py": to_double("location_latitude")})
    cells = outline_cells(states, "official_name_state", "geo_shape")
    joined = placed.join(cells, (_cell(F.col("px")) == F.col("x")) & (_cell(F.col("py")) == F.col("y")), "left")
    containing = F.filter("candidates", lambda c: _inside(c["rings"], F.col("px"), F.col("py")))
    found = joined.withColumn("found", F.array_distinct(F.transform(containing, lambda c: F.struct(c["area"], c["name"].alias("name")))))
    count = F.coalesce(F.when(F.col("found").isNotNull(), F.size("found")), F.lit(0))
    name = F.when(count == 1, F.lower(F.try_element_at("found", F.lit(1))["name"]))
    return found.select("location_state", "location_city", "location_latitude", "location_longitude", count.alias("states"), name.alias("state_name"))
