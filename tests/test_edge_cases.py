"""Edge cases of the readers and operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.cells import CellGrid
from tessera.functions.geometry import haversine_miles
from tessera.operators import fragments, hotspots, ordering, spatial, zones
from tessera.operators.near_pairs import near_pair_count
from tessera.session import scratch_path
from tessera.sources import spatial as readers
from tessera.sources.common import STRICT


def points_df(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "point_id long, x double, y double")


def test_range_fragments_follow_stored_bounds(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (3.0,), (5.0,)], "rating double")
    b = fragments.range_bounds(5)
    got = [r[0] for r in df.select(fragments.range_fragment(F.col("rating"), b)).collect()]
    assert got == [0, 0, 1, 2, 4]


@pytest.mark.parametrize("value,n,expected", [(5.0, 11, 10), (2.0, 15, 5), (2.5, 22, 10)])
def test_range_fragments_have_no_rounding_gaps(spark, value, n, expected):
    df = spark.createDataFrame([(value,)], "rating double")
    got = df.select(fragments.range_fragment(F.col("rating"), fragments.range_bounds(n))).first()[0]
    assert got == expected


def test_out_of_range_and_null_ratings_are_rejected(spark):
    df = spark.createDataFrame([(-0.5,), (5.5,), (None,)], "rating double")
    got = [r[0] for r in df.select(fragments.range_fragment(F.col("rating"), fragments.range_bounds(5))).collect()]
    assert got == [None, None, None]


@pytest.mark.parametrize("bad", [0, -1, 2.5, True, "5"])
def test_fragment_count_must_be_positive_integer(bad):
    with pytest.raises(ValueError):
        fragments.check_fragment_count(bad)


@pytest.mark.parametrize("n,sizes", [(3, [7, 7, 6]), (7, [3, 3, 3, 3, 3, 3, 2])])
def test_round_robin_sizes(spark, n, sizes):
    rows = [(i % 4, i, float(i % 5), i) for i in range(20)]
    df = spark.createDataFrame(rows, "userid long, movieid long, rating double, timestamp long")
    root = scratch_path(spark, "rr-test")
    fragments.round_robin_partition(df, root, n)
    counts = {r["fragment"]: r["count"] for r in fragments.layout_rows(spark, root).groupBy("fragment").count().collect()}
    assert [counts.get(i, 0) for i in range(n)] == sizes


def test_range_query_prunes_fragments():
    assert fragments.fragments_meeting(fragments.range_bounds(5), 1.5, 3.5) == [1, 2, 3]
    assert fragments.fragment_holding(fragments.range_bounds(5), 4.5) == 4
    assert fragments.fragment_holding(fragments.range_bounds(5), 0.0) == 0
    assert fragments.fragment_holding(fragments.range_bounds(5), 7.0) is None


def test_appends_are_idempotent(spark):
    base = spark.createDataFrame([(1, 1, 1.0, 10), (2, 2, 4.0, 20)], "userid long, movieid long, rating double, timestamp long")
    feed = spark.createDataFrame(
        [(5, 0, 1, 9, 2.5, 30), (6, 0, 1, 9, 9.0, 31), (7, 1, 2, 8, 0.0, 32)],
        "seq long, batch long, userid long, movieid long, rating double, timestamp long",
    )
    root = scratch_path(spark, "range-test")
    fragments.range_partition(base, root, 5)
    first = fragments.range_append(feed, root)
    assert sorted((r["seq"], r["fragment"]) for r in first.collect()) == [(5, 2), (7, 0)]
    again = fragments.range_append(feed, root)
    assert again.count() == 0
    assert fragments.read_fragments(spark, root).count() == 4
    assert fragments.read_rejects(spark, root).count() == 1

    rr = scratch_path(spark, "rr-append-test")
    fragments.round_robin_partition(base, rr, 5)
    placed = fragments.round_robin_append(feed, rr)
    assert sorted((r["seq"], r["fragment"]) for r in placed.collect()) == [(5, 2), (6, 3), (7, 4)]
    assert fragments.round_robin_append(feed, rr).count() == 0
    assert fragments.read_meta(spark, rr).rows == 5


def test_containment_orders_corners(spark):
    zones = spark.createDataFrame([(1, "2,2,0,0"), (2, "0,0,x,2")], "zone_id long, rect string")
    loaded = readers.load_rectangles(zones)
    rects = loaded.rows
    assert loaded.rejects.count() == 1
    pts = points_df(spark, [(0, 0), (2, 1), (2.0001, 1)])
    pairs = spatial.range_join(rects, pts, cell=0.5)
    assert sorted(r["point_id"] for r in pairs.collect()) == [0, 1]


def test_strict_mode_fails_on_malformed_rectangle(spark):
    zones = spark.createDataFrame([(1, "0,0,x,2")], "zone_id long, rect string")
    with pytest.raises(Exception):
        readers.load_rectangles(zones, STRICT).rows.collect()


def test_distance_is_strict_and_nan_never_matches(spark):
    pts = points_df(spark, [(3, 4)])
    assert spatial.points_within(pts, (0.0, 0.0), 5.0).count() == 0
    assert spatial.points_within(pts, (0.0, 0.0), 5.0001).count() == 1


def test_distance_join_counts_ordered_pairs(spark):
    pts = points_df(spark, [(0, 0), (1, 0)])
    assert near_pair_count(pts, 2.0).first()["count"] == 4
    assert near_pair_count(pts, 0.0).first()["count"] == 0


def test_grid_joins_keep_pairs_on_grid_lines_and_negative_coordinates(spark):
    pts = points_df(spark, [(-1.0, -1.0), (-0.5, -1.0), (0.0, 0.0), (-1.0, 0.0)])
    zones = spark.createDataFrame([(1, -1.0, -1.0, 0.0, 0.0)], "zone_id long, x_min double, y_min double, x_max double, y_max double")
    for cell in (0.5, 0.25, 1.0, 0.3):
        assert spatial.range_join(zones, pts, cell=cell).count() == 4
    a = pts.withColumnRenamed("point_id", "a")
    b = pts.withColumnRenamed("point_id", "b")
    brute = sum(1 for p in [(-1, -1), (-.5, -1), (0, 0), (-1, 0)] for q in [(-1, -1), (-.5, -1), (0, 0), (-1, 0)]
                if math.dist(p, q) < 0.75)
    assert spatial.distance_join(a, b, 0.75).count() == brute


def test_large_rectangle_goes_to_a_coarser_level(spark):
    zones = spark.createDataFrame([(1, -10.0, -10.0, 10.0, 10.0), (2, 0.0, 0.0, 0.01, 0.01)],
                                  "zone_id long, x_min double, y_min double, x_max double, y_max double")
    leveled = spatial.assign_levels(zones, 0.01, 64).collect()
    assert {r["zone_id"]: r["_lvl"] for r in leveled}[2] == 0
    cells = spatial.explode_rect_cells(spatial.assign_levels(zones, 0.01, 64), 0.01)
    per_zone = {r["zone_id"]: r["count"] for r in cells.groupBy("zone_id").count().collect()}
    assert per_zone[1] <= 64


def test_hot_zone_counts_each_zone_row(spark):
    zones = spark.createDataFrame([(1, "0,0,1,1"), (2, "0,0,1,1"), (3, "5,5,6,6")], "zone_id long, rect string")
    rects = readers.load_rectangles(zones).rows
    pts = points_df(spark, [(0.5, 0.5), (0.2, 0.2), (1, 1)])
    got = [tuple(r) for r in hotspots.hot_zones(rects, pts).collect()]
    assert got == [("0,0,1,1", 6)]


def test_cell_binning_divides_doubles():
    grid = CellGrid()
    assert math.floor(-73.985 / 0.01) == -7399 and math.floor(40.51 / 0.01) == 4050
    assert grid.n == 102951


def test_block_sizes(spark):
    grid = CellGrid()
    df = spark.createDataFrame([(-7400, 4070, 15), (-7450, 4070, 15), (-7450, 4050, 15), (-7450, 4050, 1)], "x int, y int, z int")
    got = [r[0] for r in df.select(grid.block_size(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert got == [27, 18, 12, 8]


def test_single_corner_event_scores(spark):
    grid = CellGrid(x_lo=0, x_hi=2, y_lo=0, y_hi=2, z_lo=0, z_hi=2)
    counts = spark.createDataFrame([(0, 0, 0, 1)], "x int, y int, z int, c long")
    scores = {(r["x"], r["y"], r["z"]): r["score"] for r in hotspots.cell_scores(counts, grid).collect()}
    assert scores[(0, 0, 0)] == pytest.approx(math.sqrt(19 / 8), abs=1e-6)
    assert scores[(1, 1, 1)] is None


def test_systematic_sample_keeps_every_pth_row(spark):
    df = spark.range(10).select(F.col("id").alias("v"))
    got = sorted(r["ordinal"] for r in ordering.systematic_sample(df, 4, [F.col("v").asc()]).collect())
    assert got == [0, 4, 8]


def test_ordinal_spreads_a_hot_leading_key(spark):
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(5)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = ordering.with_ordinal(df, [F.col("a").asc(), F.col("b").asc()], "o", num_partitions=6)
    got = [(r["o"], r["a"], r["b"]) for r in out.orderBy("o").collect()]
    assert got == [(i, a, b) for i, (a, b) in enumerate(sorted(rows))]


def test_haversine_one_degree(spark):
    one = spark.range(1).select(haversine_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert one == pytest.approx(69.0976, abs=1e-4)


def test_trip_points_and_times(spark):
    # Made-up trip records with the dirty forms the loader must quarantine.
    rows = [
        (1, "2019-03-01 10:00:00", "(-73.9,40.7)"), (2, "2019-04-31 10:00:00", "(-73.9,40.7)"),
        (3, "2019-03-01 24:00:00", "(-73.9,40.7)"), (4, "2019-03-01T10:00:00", "(-73.9,40.7)"),
        (5, " 2019-03-01 10:00:00 ", "( -73.9 , 40.7 )"), (6, "2019-03-01 10:00:00", "(NaN,40.7)"),
        (7, "2019-03-01 10:00:00", "(,)"), (8, "2019-03-01 10:00:00", "-73.9,40.7"), (9, None, None),
    ]
    df = spark.createDataFrame(rows, "trip_id long, pickup_time string, pickup string").withColumn(
        "ingest_ts", F.lit("2019-03-02 00:00:00").cast("timestamp_ntz"))
    loaded = readers.load_trips(df)
    assert sorted(r["trip_id"] for r in loaded.rows.collect()) == [1, 5, 8]
    reasons = {r["trip_id"]: r["reason"] for r in loaded.rejects.collect()}
    assert reasons == {2: "bad_time", 3: "bad_time", 4: "bad_time", 6: "bad_point", 7: "bad_point", 9: "bad_point"}


def test_ordinal_numbers_a_hot_group_of_identical_rows(spark):
    rows = [(7, 7)] * 400 + [(1, 2), (9, 9), (None, 1)]
    df = spark.createDataFrame(rows, "a long, b long")
    out = ordering.with_ordinal(df, [F.col("a").asc_nulls_last(), F.col("b").asc()], "o", num_partitions=8)
    got = [(r["o"], r["a"], r["b"]) for r in out.orderBy("o").collect()]
    expected = [(1, 2)] + [(7, 7)] * 400 + [(9, 9), (None, 1)]
    assert got == [(i, a, b) for i, (a, b) in enumerate(expected)]


def test_distance_join_splits_hot_cells_without_changing_pairs(spark):
    # Made-up points: a dense cluster (one hot cell) plus scattered points.
    pts = [(0.001 * (i % 7), 0.001 * (i // 7)) for i in range(60)] + [(0.5, 0.5), (0.505, 0.5), (2.0, 2.0)]
    df = points_df(spark, pts)
    a = df.withColumnRenamed("point_id", "a")
    b = df.withColumnRenamed("point_id", "b")
    plain = sorted((r["a"], r["b"]) for r in spatial.distance_join(a, b, 0.02).collect())
    salted = sorted((r["a"], r["b"]) for r in spatial.distance_join(a, b, 0.02, hot_cell_rows=5).collect())
    brute = sorted((i, j) for i, p in enumerate(pts) for j, q in enumerate(pts) if math.dist(p, q) < 0.02)
    assert plain == brute and salted == brute
    assert near_pair_count(df, 0.02, compared_places=5).first()["count"] == len(brute)


def test_zone_joins_without_broadcast_split_hot_cells(spark):
    # Made-up pickups crowded into one cell, plus a zone covering them.
    pts = points_df(spark, [(0.001 * i, 0.001) for i in range(40)] + [(0.5, 0.5)])
    zones = spark.createDataFrame([(1, 0.0, 0.0, 0.02, 0.02), (2, 0.4, 0.4, 0.6, 0.6), (3, 0.0, 0.0, 1.0, 1.0)],
                                  "zone_id long, x_min double, y_min double, x_max double, y_max double")
    broadcast = sorted(tuple(r) for r in spatial.range_join(zones, pts, cell=0.05).select("zone_id", "point_id").collect())
    shuffled = sorted(tuple(r) for r in spatial.range_join(zones, pts, cell=0.05, broadcast_max_rows=0, hot_rows=4)
                      .select("zone_id", "point_id").collect())
    assert broadcast == shuffled and len(broadcast) == 21 + 1 + 41
    counted = {r["zone_id"]: r["n"] for r in spatial.range_join_counts(
        zones, pts, ["zone_id"], "n", cell=0.05, broadcast_max_rows=0, hot_rows=4).collect()}
    assert counted == {1: 21, 2: 1, 3: 41}


def test_layout_audit_finds_missing_extra_and_misplaced_rows(spark):
    schema = "userid long, movieid long, rating double, timestamp long"
    source = spark.createDataFrame([(1, 1, 1.0, 10), (2, 2, 4.5, 20), (2, 2, 4.5, 20), (3, 3, None, 30)], schema)
    rng = scratch_path(spark, "audit-range")
    rr = scratch_path(spark, "audit-rr")
    fragments.range_partition(source, rng, 5)
    fragments.round_robin_partition(source, rr, 5)
    healthy = {r["layout"]: r for r in fragments.layout_audit(source, rng, rr).collect()}
    assert healthy["range"]["ok"] and healthy["round_robin"]["ok"]
    assert (healthy["range"]["stored_rows"], healthy["range"]["rejected_rows"]) == (3, 1)

    # Damage the range layout: a stray copy of a 4.5 rating written into fragment 0.
    stray = spark.createDataFrame([(2, 2, 4.5, 20, None, None, 0)],
                                  "userid long, movieid long, rating double, timestamp long, seq long, batch long, fragment int")
    stray.write.mode("append").partitionBy("fragment").parquet(rng)
    damaged = {r["layout"]: r for r in fragments.layout_audit(source, rng, rr).collect()}
    assert (damaged["range"]["extra_rows"], damaged["range"]["misplaced_rows"], damaged["range"]["ok"]) == (1, 1, False)

    # A source with one more row than was stored: one missing row in each layout.
    bigger = source.unionByName(spark.createDataFrame([(9, 9, 2.0, 90)], schema))
    grown = {r["layout"]: r for r in fragments.layout_audit(bigger, rng, rr).collect()}
    assert grown["round_robin"]["missing_rows"] == 1 and grown["range"]["missing_rows"] == 1


def test_launch_parsing():
    from tessera.plans.batch import HOT_SPOT_ANALYSES, SPATIAL_QUERIES, parse_launch

    calls = parse_launch(["RangeQuery", "0,0,1,1", "distancejoinquery", "0.1"], SPATIAL_QUERIES)
    assert [(c.name, c.params) for c in calls] == [("RangeQuery", ("0,0,1,1",)), ("distancejoinquery", ("0.1",))]
    with pytest.raises(ValueError):
        parse_launch(["rangequery"], SPATIAL_QUERIES)
    with pytest.raises(ValueError):
        parse_launch(["nosuchquery", "1"], SPATIAL_QUERIES)
    with pytest.raises(ValueError):
        parse_launch(["hotcellanalysis", "trips", "trip_zones"], HOT_SPOT_ANALYSES)
    assert len(parse_launch(["HotZoneAnalysis", "trips", "trip_zones", "hotcellanalysis", "trips"], HOT_SPOT_ANALYSES)) == 2


def test_append_completes_a_batch_split_across_calls(spark):
    base = spark.createDataFrame([(1, 1, 1.0, 10)], "userid long, movieid long, rating double, timestamp long")
    feed = spark.createDataFrame(
        [(5, 3, 1, 9, 2.5, 30), (6, 3, 1, 9, 3.5, 31), (7, 3, 2, 8, 0.0, 32)],
        "seq long, batch long, userid long, movieid long, rating double, timestamp long",
    )
    for kind in ("range", "rr"):
        root = scratch_path(spark, f"split-{kind}")
        build = fragments.range_partition if kind == "range" else fragments.round_robin_partition
        append = fragments.range_append if kind == "range" else fragments.round_robin_append
        build(base, root, 5)
        append(feed.where(F.col("seq") == 5), root)
        append(feed, root)
        append(feed, root)
        got = sorted(r["seq"] for r in fragments.appended_rows(spark, root).collect())
        assert got == [5, 6, 7]


def test_a_cell_lists_few_of_many_zones_around_it(spark):
    nested = [(k, -1.0 - k / 100, -1.0 - k / 100, 1.0 + k / 100, 1.0 + k / 100) for k in range(300)]
    rects = spark.createDataFrame([*nested, (900, -500.0, -500.0, 500.0, 500.0), (901, 0.5, 0.5, 0.5, 0.5)], "zone_id long, x_min double, y_min double, x_max double, y_max double")
    grids = zones.smallest_zones(rects)
    side, listed = grids[0]
    assert listed.where(f"cx = floor(0.1 / {side}) AND cy = floor(0.1 / {side})").select("zones.zone_id").collect() == [([901, 0],)]
    points = spark.createDataFrame([(0.1, 0.1), (0.5, 0.5), (1.005, 0.0), (-3.99, 3.99), (4.0, 0.0), (501.0, 0.0)], "x double, y double")
    found = {(r.x, r.y): r.zone for r in zones.with_zone(points, grids, "x", "y", "zone").collect()}
    assert found == {(0.1, 0.1): 0, (0.5, 0.5): 901, (1.005, 0.0): 1, (-3.99, 3.99): 299, (4.0, 0.0): 900}
    assert zones.with_zone(points, zones.smallest_zones(rects.limit(0)), "x", "y", "zone").count() == 0
