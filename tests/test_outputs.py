"""Where jobs write: reports and rejected rows in named folders, results as named tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID
from tessera.functions.parse import with_lenient_timestamp
from tessera.operators.skew import salted_join
from tessera.plans import batch, hotspots, ratings, spatial
from tessera.session import scratch_path
from tessera.sources import spatial as readers
from tessera.sources import tables


@pytest.mark.parametrize("job", [spatial.spatial_range_count, hotspots.hot_zone_analysis])
def test_reports_refuse_an_existing_folder_unless_asked_to_replace_it(spark, small_dir, job):
    place = scratch_path(spark, "report")
    job(spark, small_dir, place)
    first = sorted(spark.read.text(place).collect())
    with pytest.raises(AnalysisException):
        job(spark, small_dir, place)
    job(spark, small_dir, place, "overwrite")
    assert sorted(spark.read.text(place).collect()) == first != []


def test_fragment_reports_can_be_appended(spark, small_dir):
    place = scratch_path(spark, "report")
    found = ratings.fragment_point_query(spark, small_dir, place).count()
    ratings.fragment_point_query(spark, small_dir, place, "append")
    assert spark.read.text(place).count() == 2 * found > 0


def test_batch_reports_replace_earlier_ones(spark, small_dir):
    prefix = scratch_path(spark, "batch") + "/out"
    for mode in ("errorifexists", "overwrite"):
        batch.spatial_query_batch(spark, small_dir, prefix, mode)
        assert [spark.read.text(f"{prefix}{i}").count() for i in range(4)] == [2] * 4


@pytest.mark.parametrize("job, source", [
    (hotspots.load_trips, "trips"), (hotspots.load_trip_zones, "trip_zones"), (spatial.load_area_points, "area_points"),
    (spatial.load_postal_zones, "postal_zones")])
def test_loaders_keep_every_rejected_row(spark, small_dir, job, source):
    place = scratch_path(spark, "rejected")
    taken = job(spark, small_dir, place).count()
    rejected = spark.read.parquet(place)
    assert taken + rejected.count() == tables.read(spark, small_dir, source).count()
    assert rejected.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("job", [ratings.store_relation_table, ratings.parallel_sort_ratings, ratings.parallel_join_ratings_movies])
def test_table_jobs_refuse_an_existing_table(spark, small_dir, job):
    stored = job(spark, small_dir, job.__name__)
    assert spark.table(job.__name__).count() == stored.count() > 0
    with pytest.raises(AnalysisException):
        job(spark, small_dir, job.__name__)


def test_lenient_times_roll_over(spark):
    cases = {"2019-04-31 10:00:00": (2019, 5, 1, 10), "2019-3-5 7:00:00": (2019, 3, 5, 7), "2019-03-05 12:00:00": (2019, 3, 5, 0),
             "2019-13-01 24:00:00": (2020, 1, 2, 0), " 2019-03-05 13:00:00 x": (2019, 3, 5, 13), "03/15/2019 10:00:00": None,
             "2019-03-05T10:00:00": None, "unknown": None, "": None, None: None}
    rows = with_lenient_timestamp(spark.createDataFrame([(t,) for t in cases], "t string"), F.col("t"), "at").collect()
    assert {r.t: r.at for r in rows} == {t: v and datetime.datetime(*v) for t, v in cases.items()}
    trip = spark.createDataFrame([(1, "2019-04-31 10:00:00", "(-73.9,40.7)", None)],
                                 "trip_id long, pickup_time string, pickup string, ingest_ts timestamp_ntz")
    loaded = readers.load_trips(trip, lenient_times=True).rows
    assert loaded.select(DEFAULT_GRID.time_cell(F.col("pickup_ts"))).first()[0] == 1


@pytest.mark.parametrize("many_left", [True, False])
def test_hot_keys_are_split_on_either_side(spark, many_left):
    many = spark.createDataFrame([(7, i) for i in range(400)] + [(8, 1), (None, 2)], "k long, a long")
    one = spark.createDataFrame([(7, 1), (8, 2), (9, 3), (None, 4)], "k long, b long")
    sides = (many, one) if many_left else (one, many)
    joined = salted_join(*sides, ["k"], hot_rows=50)
    assert sorted(map(tuple, joined.select("k", "a", "b").collect())) == sorted([(7, i, 1) for i in range(400)] + [(8, 1, 2)])
