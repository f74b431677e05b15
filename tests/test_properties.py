"""Property tests: the grid joins equal brute force for any inputs and cell size; range bounds are exact for any N."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import fragments, spatial

coord = st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda v: round(v, 3))
point = st.tuples(coord, coord)
rect = st.tuples(coord, coord, coord, coord)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(pts=st.lists(point, min_size=1, max_size=25), rects=st.lists(rect, min_size=1, max_size=6),
       cell=st.sampled_from([0.05, 0.3, 1.0, 7.0]))
def test_range_join_equals_brute_force(spark, pts, rects, cell):
    p = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")
    boxes = [(j, min(a, c), min(b, d), max(a, c), max(b, d)) for j, (a, b, c, d) in enumerate(rects)]
    r = spark.createDataFrame(boxes, "zone_id long, x_min double, y_min double, x_max double, y_max double")
    got = sorted(tuple(row) for row in spatial.range_join(r, p, cell=cell, max_cells=16)
                 .select("zone_id", "point_id").collect())
    want = sorted((j, i) for j, x0, y0, x1, y1 in boxes for i, (x, y) in enumerate(pts)
                  if x0 <= x <= x1 and y0 <= y <= y1)
    assert got == want


@SETTINGS
@given(pts=st.lists(point, min_size=1, max_size=25), d=st.sampled_from([0.01, 0.5, 2.0]))
def test_distance_join_equals_brute_force(spark, pts, d):
    p = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")
    a = p.withColumnRenamed("point_id", "a")
    b = p.withColumnRenamed("point_id", "b")
    got = sorted((row["a"], row["b"]) for row in spatial.distance_join(a, b, d).collect())
    want = sorted((i, j) for i, u in enumerate(pts) for j, v in enumerate(pts) if math.dist(u, v) < d)
    assert got == want


@settings(max_examples=25, deadline=None)
@given(n=st.integers(min_value=1, max_value=40))
def test_range_bounds_are_exact(n):
    b = fragments.range_bounds(n)
    assert b[0] == 0.0 and b[-1] == 5.0 and all(x < y for x, y in zip(b, b[1:]))
    for v in [0.0, 5.0, *b, *(x + 1e-9 for x in b[:-1])]:
        owners = fragments.fragments_meeting(b, v, v)
        assert len(owners) == 1


@SETTINGS
@given(n=st.integers(min_value=1, max_value=12),
       ratings=st.lists(st.sampled_from([0.0, 0.5, 1.0, 2.5, 3.0, 4.5, 5.0]), min_size=1, max_size=30))
def test_range_fragment_expression_agrees_with_bounds(spark, n, ratings):
    b = fragments.range_bounds(n)
    df = spark.createDataFrame([(v,) for v in ratings], "rating double")
    got = [r[0] for r in df.select(fragments.range_fragment(F.col("rating"), b)).collect()]
    assert got == [fragments.fragment_holding(b, v) for v in ratings]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(min_value=1, max_value=9),
       rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3),
                               st.sampled_from([None, -1.0, 0.0, 2.5, 5.0, 7.0])), min_size=1, max_size=30))
def test_layouts_rebuild_the_input_for_any_n(spark, n, rows):
    from collections import Counter

    from tessera.session import scratch_path

    data = [(u, m, r, 100) for u, m, r in rows]
    df = spark.createDataFrame(data, "userid long, movieid long, rating double, timestamp long")
    rng, rr = scratch_path(spark, "prop-range"), scratch_path(spark, "prop-rr")
    fragments.range_partition(df, rng, n)
    fragments.round_robin_partition(df, rr, n)
    rebuilt = fragments.reconstruct(spark, rng, rr).collect()
    for layout in ("range", "round_robin"):
        assert Counter(tuple(r)[1:] for r in rebuilt if r["source"] == layout) == Counter(data)
    sizes = Counter(r["fragment"] for r in fragments.layout_rows(spark, rr).collect())
    counts = [sizes.get(i, 0) for i in range(n)]
    assert max(counts) - min(counts) <= 1 and counts == sorted(counts, reverse=True)
