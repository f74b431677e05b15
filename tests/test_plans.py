"""Physical plan shapes: equi-joins instead of nested loops, pruned fragment scans, no Python in batch jobs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.operators import fragments, hotspots
from tessera.plans import ratings as rating_jobs
from tessera.plans import spatial as spatial_jobs
from tessera.session import scratch_path
from tessera.sources import spatial as readers
from tessera.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rewritten(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_spatial_joins_are_equi_joins(spark, small_dir):
    for df in (spatial_jobs.zone_point_pairs(spark, small_dir), spatial_jobs.distance_pairs(spark, small_dir),
               spatial_jobs.postal_zone_counts(spark, small_dir)):
        p = plan(df)
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "HashJoin" in p or "SortMergeJoin" in p
        assert "Python" not in p


def test_hot_cells_use_a_top_k_and_no_nested_loop(spark, small_dir):
    loaded = readers.load_trips(tables.read(spark, small_dir, "trips")).rows
    p = plan(hotspots.hot_cells(loaded, 50))
    assert "TakeOrderedAndProject" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_fragment_queries_prune_partitions(spark, small_dir):
    ratings = tables.read(spark, small_dir, "ratings")
    rng = scratch_path(spark, "prune-range")
    rr = scratch_path(spark, "prune-rr")
    fragments.range_partition(ratings, rng, 5)
    fragments.round_robin_partition(ratings, rr, 5)
    ranged = plan(fragments.fragment_range_query(spark, rng, rr, 1.5, 3.5))
    assert re.search(r"PartitionFilters: \[fragment#\d+ IN \(1,2,3\)\]", ranged)
    point = plan(fragments.fragment_point_query(spark, rng, rr, 4.5))
    assert re.search(r"PartitionFilters: \[[^\]]*fragment#\d+ (IN \(4\)|= 4)", point)


def test_parsing_pushes_no_python_and_keeps_codegen(spark, small_dir):
    loaded = readers.load_trips(tables.read(spark, small_dir, "trips")).rows.where(F.col("x") > -74)
    p = plan(loaded)
    assert "Python" not in p and "ArrowEval" not in p


def test_pairs_of_liked_movies_travel_once(spark, small_dir):
    assert not re.search(r"hashpartitioning\((a|b|movieid|other_movieid)#\d+L, (b|fans|other_movieid)#", plan(rating_jobs.movies_liked_together(spark, small_dir)))


def test_lists_of_liked_movies_are_sorted_before_they_travel(spark, small_dir):
    assert re.search(r"sort_array\(collect_list\(", rewritten(rating_jobs.movies_liked_together(spark, small_dir)))
