"""Streaming jobs run to completion over the input tables read as file streams.

Each job streams the table's Parquet files with an available-now trigger (all
input present at start is processed, then the query stops), keeps its
checkpoint under the shared checkpoint folder and returns the final result.
Started with a normal trigger instead, the same queries keep running as
files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments
from tessera.plans.ratings import FRAGMENTS
from tessera.session import scratch_path
from tessera.sources import spatial as readers
from tessera.sources import tables
from tessera.streaming import ratings as feed_streams
from tessera.streaming import trips as trip_streams

TOP_K = 50


def table_stream_path(table_dir: str, name: str) -> str:
    """Path pattern the file stream source reads for one input table."""
    return f"{tables.table_path(table_dir, name)}*"


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_trip_zone_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hot-zone counts kept current over the trip stream, each trip_id counted once."""
    root = scratch_path(spark, "stream-zone-counts")
    trips = trip_streams.read_trip_stream(spark, table_stream_path(table_dir, "trips"))
    zones = readers.load_rectangles(tables.read(spark, table_dir, "trip_zones")).rows
    _wait(trip_streams.start_zone_counts(trips, zones, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return trip_streams.totals(spark, f"{root}/out", ["rectangle"], "count", "rectangle string, count bigint")


def stream_cell_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pickups per grid cell from the trip stream, late records set aside, each trip_id counted once."""
    root = scratch_path(spark, "stream-cell-counts")
    trips = trip_streams.read_trip_stream(spark, table_stream_path(table_dir, "trips"))
    _wait(*trip_streams.start_cell_counts(trips, f"{root}/out", f"{root}/late", f"{root}/checkpoint",
                                          available_now=True))
    return trip_streams.totals(spark, f"{root}/out", ["x", "y", "z"], "c", "x int, y int, z int, c bigint")


def stream_hot_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hot-cell top 50, republished after every batch of the trip stream."""
    root = scratch_path(spark, "stream-hot-cells")
    trips = trip_streams.read_trip_stream(spark, table_stream_path(table_dir, "trips"))
    _wait(trip_streams.start_hot_cells(trips, f"{root}/out", f"{root}/checkpoint", TOP_K, available_now=True))
    return trip_streams.latest(spark, f"{root}/out", "rank int, x int, y int, z int, score double")


def _appended(spark: SparkSession, root: str) -> DataFrame:
    return fragments.appended_rows(spark, root)


def stream_rating_ingest_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed stream routed into the range layout of ratings; returns every appended feed row."""
    root = scratch_path(spark, "stream-range")
    fragments.range_partition(tables.read(spark, table_dir, "ratings"), f"{root}/layout", FRAGMENTS)
    feed = feed_streams.read_feed_stream(spark, table_stream_path(table_dir, "rating_feed"))
    _wait(feed_streams.start_range_ingest(feed, f"{root}/layout", f"{root}/quarantine", f"{root}/checkpoint",
                                          available_now=True))
    return _appended(spark, f"{root}/layout")


def stream_rating_ingest_round_robin(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feed stream dealt into the round-robin layout of ratings; returns every appended feed row."""
    root = scratch_path(spark, "stream-round-robin")
    fragments.round_robin_partition(tables.read(spark, table_dir, "ratings"), f"{root}/layout", FRAGMENTS)
    feed = feed_streams.read_feed_stream(spark, table_stream_path(table_dir, "rating_feed"))
    _wait(feed_streams.start_round_robin_ingest(feed, f"{root}/layout", f"{root}/quarantine",
                                                f"{root}/checkpoint", available_now=True))
    return _appended(spark, f"{root}/layout").select(
        "seq", "userid", "movieid", "rating", "timestamp", F.col("fragment")
    )
