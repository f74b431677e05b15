"""Business search against brute-force Python over small made-up records (odd rows included)."""

from __future__ import annotations

import itertools
import json
import math
import random

import pytest

from tessera.operators import zones


def miles(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    a = min(math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2, 1.0)
    return 3959 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


# Made-up business records: repeated ids, a plain-string category, quoted and
# missing coordinates, an empty category list, a lower-cased category and a
# record that is not a JSON object.
RECORDS = [
    {"business_id": "a", "categories": ["Food", "Bars"], "latitude": 33.400, "longitude": -111.900, "city": "Tempe"},
    {"business_id": "a", "categories": ["Food", "Bars"], "latitude": 33.400, "longitude": -111.900, "city": "Tempe"},
    {"business_id": "b", "categories": "Food", "latitude": "33.405", "longitude": "-111.905", "city": " Tempe"},
    {"business_id": "c", "categories": ["Bars"], "latitude": 33.409, "longitude": -111.900, "city": "TEMPE"},
    {"business_id": "d", "categories": ["food"], "latitude": 33.401, "longitude": -111.901, "city": "Mesa"},
    {"business_id": "e", "categories": [], "latitude": 33.401, "longitude": -111.901},
    {"business_id": "f", "categories": ["Food"], "latitude": None, "longitude": -111.9},
    {"business_id": "g", "categories": ["Food"], "latitude": 33.45, "longitude": -111.95},
    {"business_id": "h", "categories": ["Bars", "Cafes"], "latitude": 33.4144, "longitude": -111.900},
    {"business_id": "c", "categories": ["Cafes"], "latitude": 33.500, "longitude": -111.800},
]


def frame(spark):
    rows = [(json.dumps(r),) for r in RECORDS] + [("[1, 2]",), ("not json",)]
    return spark.createDataFrame(rows, "record string")


def brute_competitors(radius):
    usable = [r for r in RECORDS if r["latitude"] is not None and r["categories"]]

    def cats(r):
        return set(r["categories"] if isinstance(r["categories"], list) else [r["categories"]])

    out = {r["business_id"]: set() for r in usable}
    for a, b in itertools.product(usable, usable):
        if a["business_id"] == b["business_id"] or not (cats(a) & cats(b)):
            continue
        if miles(float(a["latitude"]), float(a["longitude"]), float(b["latitude"]), float(b["longitude"])) <= radius:
            out[a["business_id"]].add(b["business_id"])
    return {k: len(v) for k, v in out.items()}


@pytest.mark.parametrize("sides", [(0.01, 0.3), (0.0, 5.0)])
def test_overlapping_rectangles_match_comparison_of_all(spark, sides):
    rng = random.Random(9)
    corner = lambda: (round(rng.uniform(-2, 2), 1), round(rng.uniform(-2, 2), 1))
    rects = [(k, x, y, x + rng.uniform(*sides), y + rng.uniform(*sides)) for k, (x, y) in enumerate(corner() for _ in range(80))]
    rects += [(100, -9.0, -9.0, 9.0, 9.0), (101, -9.0, -9.0, 9.0, 9.0), (102, 0.5, 0.5, 0.5, 0.5), (103, 0.5, -1.0, 0.7, 0.5)]
    df = spark.createDataFrame(rects, "zone_id long, x_min double, y_min double, x_max double, y_max double")
    share = lambda a, b: a[0] != b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    holds = lambda a, b: a[1] <= b[1] and a[2] <= b[2] and a[3] >= b[3] and a[4] >= b[4]
    pairs = sorted((a[0], b[0]) for a in rects for b in rects if share(a, b))
    assert sorted((r.a.zone_id, r.b.zone_id) for r in zones.overlapping(df).collect()) == pairs
    by_id = {r[0]: r for r in rects}
    expected = [(a, b) for a, b in pairs if not holds(by_id[a], by_id[b]) and not holds(by_id[b], by_id[a])]
    assert sorted(map(tuple, zones.zone_neighbours(df).collect())) == expected
