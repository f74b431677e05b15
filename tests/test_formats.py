"""Round trips for the text readers and exact lines for the report writers."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import fragments
from tessera.session import scratch_path
from tessera.sinks import reports
from tessera.sources import  spatial, tables, text


def multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_point_and_rectangle_text_round_trip(spark, small_dir):
    pts = tables.read(spark, small_dir, "area_points")
    path = scratch_path(spark, "points-text")
    pts.select(F.coalesce("location", F.lit("")).alias("value")).write.text(path)
    back = spatial.load_points(text.read_point_text(spark, path)).rows
    assert multiset(back, ["x", "y"]) == multiset(spatial.load_points(pts).rows, ["x", "y"])

    zones = tables.read(spark, small_dir, "postal_zones")
    zpath = scratch_path(spark, "zones-text")
    zones.select(F.coalesce("rect", F.lit("")).alias("value")).write.text(zpath)
    cols = ["rect", "x_min", "y_min", "x_max", "y_max"]
    assert multiset(spatial.load_rectangles(text.read_rect_text(spark, zpath)).rows, cols) == multiset(
        spatial.load_rectangles(zones).rows, cols
    )


def test_trip_text_round_trip(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips")
    path = scratch_path(spark, "trips-text")
    line = F.concat_ws(";", F.lit("a"), F.coalesce("pickup_time", F.lit("")), F.lit("b"), F.lit("c"), F.lit("d"),
                       F.coalesce("pickup", F.lit("")))
    trips.select(line.alias("value")).write.text(path)
    read = text.read_trip_text(spark, path).withColumn("ingest_ts", F.lit(None).cast("timestamp_ntz"))
    cols = ["pickup_ts", "x", "y"]
    assert multiset(spatial.load_trips(read).rows, cols) == multiset(spatial.load_trips(trips).rows, cols)


def lines_of(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_writers_write_exact_lines(spark):
    path = scratch_path(spark, "name-count")
    reports.write_name_count(spark, "rangequery", 5, path)
    assert lines_of(spark, path) == ["rangequery", "5"]

    cells = spark.createDataFrame([(2, -7390, 4070, 3, 1.5), (1, -7391, 4071, 4, 2.5)], "rank int, x int, y int, z int, score double")
    cpath = scratch_path(spark, "cells")
    reports.write_cells(cells, cpath)
    assert lines_of(spark, cpath) == ["-7391,4071,4", "-7390,4070,3"]

    zones = spark.createDataFrame([("1,1,2,2", 3), ("0,0,1,1", 6)], "rectangle string, count bigint")
    zpath = scratch_path(spark, "zones")
    reports.write_sorted_csv(zones, zpath, ["rectangle"])
    assert lines_of(spark, zpath) == ['"0,0,1,1",6', '"1,1,2,2",3']

    matches = spark.createDataFrame([("RangeRatingsPart1", 1, 2, 1.5), ("RoundRobinRatingsPart0", 3, 4, 4.0)],
                                    "fragment_name string, userid long, movieid long, rating double")
    assert [r["value"] for r in fragments.report_lines(matches).collect()] == [
        "RangeRatingsPart1,1,2,1.5", "RoundRobinRatingsPart0,3,4,4.0"]
