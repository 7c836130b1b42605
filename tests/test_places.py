"""States from positions against plain ray casting over made-up outlines."""

from __future__ import annotations

import json
import random

from waypoint.plans.places import recover_states


def ring_has(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def area_has(polygons, x, y):
    return any(ring_has(p[0], x, y) and not any(ring_has(hole, x, y) for hole in p[1:]) for p in polygons)


def star(rng, x, y, size):
    """A closed ring of uneven corners around a point."""
    points = [(x + size * dx * rng.uniform(0.5, 1), y + size * dy * rng.uniform(0.5, 1)) for dx, dy in [(1, 0), (0.7, 0.7), (0, 1), (-0.7, 0.7), (-1, 0), (-0.7, -0.7), (0, -1), (0.7, -0.7)]]
    return points + points[:1]


def test_matches_ray_casting(spark):
    rng = random.Random(3)
    shapes = {
        "One": [[star(rng, -100, 40, 6), star(rng, -101, 41, 1), star(rng, -98.5, 39, 1)]],
        "Two": [[star(rng, -93, 41, 5)], [star(rng, -80, 30, 0.3)]],
        "Three": [[star(rng, -110, 33, 3)]],
    }
    states = [(name, name[:2].upper(), json.dumps({"type": "Polygon", "coordinates": p[0]} if len(p) == 1 else {"type": "MultiPolygon", "coordinates": p})) for name, p in shapes.items()]
    states += [("Broken", None, '{"type": "Polygon", "coor'), ("Nothing", "NO", None), ("Line", "LI", '{"type": "LineString", "coordinates": [[-100, 40], [-99, 41]]}')]
    points = [(rng.uniform(-115, -79), rng.uniform(29, 47)) for _ in range(1500)] + [(-80.05, 30.05)] * 2
    listings = [(rng.choice([None, "ZZ", " on"]), "town", str(y), str(x)) for x, y in points]
    odd = [(None, None, None, "-100"), (None, "a", "N/D", "-100"), (None, "b", "1e300", "-100")]
    known = [("on", "left out", "40", "-100"), ("TW", "left out", "40", "-100")]
    found = recover_states(
        spark.createDataFrame(listings + odd + known, "location_state string, location_city string, location_latitude string, location_longitude string"),
        spark.createDataFrame(states, "official_name_state string, usps_state_abbreviation string, geo_shape string"),
    )
    expected = [(*row, 0, None) for row in odd]
    for row, (x, y) in zip(listings, points):
        names = [name.lower() for name, polygons in shapes.items() if area_has(polygons, x, y)]
        expected.append((*row, len(names), names[0] if len(names) == 1 else None))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {r[4] for r in expected} == {0, 1, 2}
