"""Spatial jobs over points of interest and postal rectangles.

Default parameters are those of the original spatial workload: the range
query rectangle, the distance query centre and radius, and the distance-join
radius. Counting jobs also publish the two-row name-and-count report.
Reports and rejected rows go to the folder the caller names, under Spark's save
mode ``mode``; without one, to a fresh shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import contains, with_point, within
from tessera.functions.sql import register_spatial_functions
from tessera.operators import spatial as ops
from tessera.operators.clusters import density_clusters
from tessera.operators.near_pairs import near_pair_count
from tessera.operators.place_layout import store_by_place
from tessera.session import scratch_path, stable
from tessera.sinks.reports import keep_rejects, write_name_count
from tessera.sources import spatial, tables

# Query rectangle of the range query, as x1,y1,x2,y2.
RANGE_RECTANGLE = "-93.63173,33.0183,-93.359203,33.219456"
# Centre point of the distance query, as x,y, and its radius.
DISTANCE_CENTRE = "-88.331492,32.324142"
DISTANCE = 1.0
# Radius of the counting distance self-join.
JOIN_DISTANCE = 0.1
# Radius of the pair-listing distance self-join.
PAIR_DISTANCE = 0.01
# Radius of the clusters, and the share of all points (one in ...) that makes a place dense, but at least so many points.
CLUSTER_DISTANCE = 0.1
CLUSTER_SHARE = 1000
CLUSTER_LEAST_POINTS = 5


def _points(spark: SparkSession, table_dir: str) -> DataFrame:
    return spatial.load_points(tables.read(spark, table_dir, "area_points")).rows


def _zones(spark: SparkSession, table_dir: str) -> DataFrame:
    return spatial.load_rectangles(tables.read(spark, table_dir, "postal_zones")).rows


def load_area_points(spark: SparkSession, table_dir: str, quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Points of interest as typed coordinates; invalid locations are quarantined."""
    loaded = spatial.load_points(tables.read(spark, table_dir, "area_points"))
    return keep_rejects(spark, loaded, "area-points", quarantine, mode)


def load_postal_zones(spark: SparkSession, table_dir: str, quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Postal rectangles with ordered corners; malformed rectangles are quarantined."""
    loaded = spatial.load_rectangles(tables.read(spark, table_dir, "postal_zones"))
    return keep_rejects(spark, loaded, "postal-zones", quarantine, mode)


def spatial_predicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Containment in the query rectangle and nearness to the query centre, for every point row.

    Registers ``st_contains`` and ``st_within`` for SQL; the DataFrame path
    below evaluates the same definitions on typed columns.
    """
    register_spatial_functions(spark)
    x_min, y_min, x_max, y_max = ops.parse_rect_text(RANGE_RECTANGLE)
    cx, cy = ops.parse_point_text(DISTANCE_CENTRE)
    parsed = with_point(tables.read(spark, table_dir, "area_points"), F.col("location"))
    inside = contains(F.lit(x_min), F.lit(y_min), F.lit(x_max), F.lit(y_max), F.col("x"), F.col("y"))
    near = within(F.col("x"), F.col("y"), F.lit(cx), F.lit(cy), DISTANCE)
    return parsed.select(
        "point_id",
        F.coalesce(inside, F.lit(False)).alias("contains"),
        F.coalesce(near, F.lit(False)).alias("within"),
    )


def _count_report(spark: SparkSession, name: str, counted: DataFrame, report: str | None, mode: str) -> DataFrame:
    """Compute the one-row count once, publish the name-and-count report, return the row."""
    fixed = stable(counted)
    write_name_count(spark, name, fixed.first()["count"], report or scratch_path(spark, name), mode)
    return fixed


def range_count(points: DataFrame, rectangle: str) -> DataFrame:
    return ops.points_in_rect(points, ops.parse_rect_text(rectangle)).agg(F.count(F.lit(1)).alias("count"))


def distance_count(points: DataFrame, centre: str, d: float) -> DataFrame:
    return ops.points_within(points, ops.parse_point_text(centre), d).agg(F.count(F.lit(1)).alias("count"))


def range_join_count(zones: DataFrame, points: DataFrame) -> DataFrame:
    counts = ops.range_join_counts(zones, points, [], "count")
    return counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))


def spatial_range_count(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Points inside the query rectangle, edges included."""
    return _count_report(spark, "rangequery", range_count(_points(spark, table_dir), RANGE_RECTANGLE), report, mode)


def spatial_distance_count(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Points strictly closer than the query distance to the query centre."""
    counted = distance_count(_points(spark, table_dir), DISTANCE_CENTRE, DISTANCE)
    return _count_report(spark, "distancequery", counted, report, mode)


def place_layout_counts(spark: SparkSession, table_dir: str, layout: str | None = None) -> DataFrame:
    """The range and the distance query answered from points stored by place: query, count.

    The points are stored once, in the folder ``layout`` or a fresh one; each query
    then reads the few row groups near it instead of the whole table.
    """
    layout = layout or scratch_path(spark, "places")
    store_by_place(_points(spark, table_dir), layout)
    points = spark.read.schema("point_id bigint, x double, y double").parquet(layout)
    found = {"range": range_count(points, RANGE_RECTANGLE), "distance": distance_count(points, DISTANCE_CENTRE, DISTANCE)}
    one, other = (counted.select(F.lit(name).alias("query"), "count") for name, counted in found.items())
    return one.unionByName(other)


def spatial_range_join_count(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """(rectangle, point) containment pairs between postal rectangles and points."""
    counted = range_join_count(_zones(spark, table_dir), _points(spark, table_dir))
    return _count_report(spark, "rangejoinquery", counted, report, mode)


def spatial_distance_join_count(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Ordered pairs of points closer than the join distance, the points joined with themselves."""
    counted = near_pair_count(_points(spark, table_dir), JOIN_DISTANCE)
    return _count_report(spark, "distancejoinquery", counted, report, mode)


def zone_point_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every (postal rectangle, point) pair where the rectangle contains the point."""
    zones = _zones(spark, table_dir)
    pairs = ops.range_join(zones, _points(spark, table_dir))
    return pairs.select("zone_id", "point_id")


def distance_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every ordered pair of points closer than the pair distance, with that distance."""
    pts = _points(spark, table_dir)
    a = pts.withColumnRenamed("point_id", "point_a")
    b = pts.withColumnRenamed("point_id", "point_b")
    return ops.distance_join(a, b, PAIR_DISTANCE).select("point_a", "point_b", "distance")


def postal_zone_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points inside each postal rectangle (zones without points are absent)."""
    counts = ops.range_join_counts(_zones(spark, table_dir), _points(spark, table_dir), ["zone_id", "rect"], "points")
    return counts.select("zone_id", "rect", "points")


def point_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Towns and other concentrations of any shape: each valid point's density-based cluster (null for noise) and whether it is core."""
    points = stable(_points(spark, table_dir))
    least = max(CLUSTER_LEAST_POINTS, -(-points.count() // CLUSTER_SHARE))
    return density_clusters(points, CLUSTER_DISTANCE, least)
