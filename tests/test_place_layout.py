"""Points stored by place: the same answers, from a small part of the rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators.place_layout import curve_position, store_by_place
from tessera.operators.spatial import points_in_rect, points_within
from tessera.plans import spatial as jobs
from tessera.session import scratch_path


def rows_read(found):
    """Rows that the scan under a filter gave out, row groups skipped by their statistics left out."""
    found.collect()
    return found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_small_queries_read_few_rows(spark):
    points = spark.range(60_000).select(F.col("id").alias("point_id"), (F.rand(1) * 10).alias("x"), (F.rand(2) * 4 - 90).alias("y"))
    odd = spark.createDataFrame([(-1, None, 1.0), (-2, math.nan, 0.0)], "point_id long, x double, y double")
    crowd = spark.range(20_000).select((F.col("id") + 100_000).alias("point_id"), F.lit(7.0).alias("x"), F.lit(-88.0).alias("y"))
    points = points.unionByName(odd).unionByName(crowd)
    path = scratch_path(spark, "places")
    store_by_place(points, path, row_group_rows=1000)
    stored = spark.read.parquet(path)
    assert stored.count() == 80_002 and stored.exceptAll(points).isEmpty()
    for query in (lambda p: points_in_rect(p, (2.0, -89.0, 2.3, -88.8)), lambda p: points_within(p, (2.0, -89.0), 0.1)):
        found = query(stored)
        assert {r.point_id for r in found.collect()} == {r.point_id for r in query(points).collect()}
        assert 0 < rows_read(found) <= 0.1 * 80_000


def test_curve_visits_quarters_in_turn(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (9.0, 9.0)], "x double, y double")
    at = [r[0] for r in df.select(curve_position(F.col("x"), F.col("y"), (0.0, 0.0, 1.0, 1.0))).collect()]
    ones = sum(4**k for k in range(20))
    assert at == [0, ones, 2 * ones, 3 * ones, 3 * ones]


def test_jobs_agree_with_the_raw_table(spark, medium_dir):
    found = {r["query"]: r["count"] for r in jobs.place_layout_counts(spark, medium_dir).collect()}
    assert found == {"range": jobs.spatial_range_count(spark, medium_dir).first()["count"],
                     "distance": jobs.spatial_distance_count(spark, medium_dir).first()["count"]}


def test_empty_table(spark):
    path = scratch_path(spark, "no-places")
    store_by_place(spark.createDataFrame([], "x double, y double"), path)
    assert spark.read.schema("x double, y double").parquet(path).count() == 0
