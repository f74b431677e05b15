"""Streams survive a stop and restart: the final result equals the batch job over all input."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import hotspots
from tessera.session import scratch_path
from tessera.sources import spatial as readers
from tessera.sources import tables
from tessera.streaming import trips as trip_streams


def test_zone_counts_restart_equals_batch(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips")
    zones = readers.load_rectangles(tables.read(spark, small_dir, "trip_zones")).rows
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    root = scratch_path(spark, "zone-stream-test")
    early = F.to_date("ingest_ts") < F.lit("2019-04-01").cast("date")
    trips.where(early).coalesce(1).write.parquet(src)
    first = trip_streams.read_trip_stream(spark, src, files_per_trigger=1)
    trip_streams.start_zone_counts(first, zones, f"{root}/out", f"{root}/ck", True).awaitTermination()
    trips.where(~early).coalesce(1).write.mode("append").parquet(src)
    # Redeliveries of everything, and another shuffle setting, change nothing.
    trips.where(early).coalesce(1).write.mode("append").parquet(src)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    again = trip_streams.read_trip_stream(spark, src, files_per_trigger=1)
    trip_streams.start_zone_counts(again, zones, f"{root}/out", f"{root}/ck", True).awaitTermination()
    spark.conf.set("spark.sql.shuffle.partitions", setting)
    streamed = {r["rectangle"]: r["count"] for r in trip_streams.totals(spark, f"{root}/out", ["rectangle"], "count").collect()}

    rest = [c for c in trips.columns if c not in ("trip_id", "ingest_ts")]
    order = [F.col(c).asc_nulls_first() for c in ["ingest_ts", *rest]]
    firsts = trips.withColumn("_r", F.row_number().over(Window.partitionBy("trip_id").orderBy(*order)))
    firsts = firsts.where("_r = 1").drop("_r")
    batch = {r["rectangle"]: r["count"] for r in hotspots.hot_zones(zones, readers.load_trip_points(firsts).rows).collect()}
    assert streamed == batch


def test_a_tie_split_over_two_batches_keeps_the_least_delivery(spark, small_dir):
    trip = tables.read(spark, small_dir, "trips").where("pickup = '(-73.912345,40.702468)' AND pickup_time LIKE '2019-03-1_ %'").limit(1)
    zones = readers.load_rectangles(spark.createDataFrame(
        [(1, "-74,40,-73.9,41"), (2, "-73.9,40,-73,41")], "zone_id long, rect string")).rows
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    root = scratch_path(spark, "tie-stream-test")
    for pickup in ("(-73.8,40.7)", "(-73.95,40.7)"):  # made up; the second is the lesser as text is ordered
        trip.withColumns({"pickup": F.lit(pickup), "dropoff": F.lit(None).cast("string"), "distance": F.lit(1.0 if "8," in pickup else 0.5)}
                         ).write.mode("append").parquet(src)
        stream = trip_streams.read_trip_stream(spark, src)
        trip_streams.start_zone_counts(stream, zones, f"{root}/out", f"{root}/ck", True).awaitTermination()
    counted = trip_streams.totals(spark, f"{root}/out", ["rectangle"], "count").collect()
    assert [tuple(r) for r in counted] == [("-74,40,-73.9,41", 1)]


def test_hot_cells_restart_equals_batch(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips")
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in"
    root = scratch_path(spark, "hot-stream-test")
    early = F.to_date("ingest_ts") < F.lit("2019-04-01").cast("date")
    trips.where(early).coalesce(1).write.parquet(src)
    first = trip_streams.read_trip_stream(spark, src, files_per_trigger=1)
    trip_streams.start_hot_cells(first, f"{root}/out", f"{root}/ck", 50, available_now=True).awaitTermination()
    trips.where(~early).coalesce(1).write.mode("append").parquet(src)
    again = trip_streams.read_trip_stream(spark, src, files_per_trigger=1)
    trip_streams.start_hot_cells(again, f"{root}/out", f"{root}/ck", 50, available_now=True).awaitTermination()
    streamed = [tuple(r) for r in trip_streams.latest(spark, f"{root}/out").orderBy("rank").collect()]
    batch = [tuple(r) for r in hotspots.hot_cells(readers.load_trips(trips).rows, 50).orderBy("rank").collect()]
    assert streamed == batch


def test_results_of_a_stream_without_input_are_empty(spark):
    out = scratch_path(spark, "never-written")
    assert trip_streams.totals(spark, out, ["rectangle"], "count", "rectangle string, count bigint").count() == 0
    assert trip_streams.latest(spark, out, "rank int, x int, y int, z int, score double").count() == 0
