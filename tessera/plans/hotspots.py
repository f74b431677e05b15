"""Hot-spot jobs over the trip tables: loading, binning, cell statistics, rankings and zone counts.

Each job takes the SparkSession and the folder holding the input tables
(``<table_dir>/<name>.parquet``), runs with the default parameters and returns
the result DataFrame. Reports and rejected rows go to the folder the caller
names, under Spark's save mode ``mode``; without one, to a fresh folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cells import DAY_OF_YEAR_GRID, DEFAULT_GRID
from tessera.functions.geometry import with_point
from tessera.functions.parse import epoch_micros, with_timestamp
from tessera.functions.sql import register_cell_functions
from tessera.operators import dedup, hotspots, ordering, quality, zones
from tessera.session import scratch_path, stable
from tessera.sinks.reports import keep_rejects, write_cells, write_sorted_csv
from tessera.sources import spatial, tables

TOP_K = 50
SAMPLE_EVERY = 2
FIRST_DAY, LAST_DAY = date(2019, 3, 1), date(2019, 4, 30)


def _trips(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.read(spark, table_dir, "trips")


def _loaded_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    return spatial.load_trips(_trips(spark, table_dir)).rows


def _zones(spark: SparkSession, table_dir: str) -> DataFrame:
    return spatial.load_rectangles(tables.read(spark, table_dir, "trip_zones")).rows


def load_trips(spark: SparkSession, table_dir: str, quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Typed trip pickups (trip_id, pickup_ts, x, y, ingest_ts); malformed rows are quarantined."""
    return keep_rejects(spark, spatial.load_trips(_trips(spark, table_dir)), "trips", quarantine, mode)


def load_trip_zones(spark: SparkSession, table_dir: str, quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Trip-zone rectangles with ordered corners; malformed rectangles are quarantined."""
    loaded = spatial.load_rectangles(tables.read(spark, table_dir, "trip_zones"))
    return keep_rejects(spark, loaded, "trip-zones", quarantine, mode)


def trip_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Space-time cell of each valid trip; also registers the binning functions for SQL."""
    register_cell_functions(spark, DEFAULT_GRID)
    return hotspots.trip_cells(_loaded_trips(spark, table_dir), DEFAULT_GRID)


def cell_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pickups per occupied grid cell."""
    return hotspots.cell_counts(_loaded_trips(spark, table_dir), DEFAULT_GRID)


def grid_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and population deviation of pickups over every grid cell, empty ones included."""
    return hotspots.grid_moments(cell_counts(spark, table_dir), DEFAULT_GRID)


def neighbourhood_sums(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pickups summed over each cell's 3×3×3 block, with the block size."""
    return hotspots.neighbourhood_sums(cell_counts(spark, table_dir), DEFAULT_GRID)


def cell_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Getis-Ord Gi* score of every grid cell."""
    return hotspots.cell_scores(stable(cell_counts(spark, table_dir)), DEFAULT_GRID)


def hot_cell_analysis(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The 50 hottest cells; the x,y,z report is written in rank order.

    The ranked rows are checkpointed, so the report and the result score the cells once.
    """
    top = stable(hotspots.hot_cells(_loaded_trips(spark, table_dir), TOP_K, DEFAULT_GRID))
    write_cells(top, report or scratch_path(spark, "hot-cells"), mode)
    return top


def hot_cells_day_of_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hot-cell ranking with day of year (1 March to 30 April) as the time axis."""
    return hotspots.hot_cells(_loaded_trips(spark, table_dir), TOP_K, DAY_OF_YEAR_GRID)


def legacy_hot_cell_analysis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The original hot-cell ranking, with its cubic candidate grid unfiltered events and lenient dates, for comparison."""
    loaded = spatial.load_trips(_trips(spark, table_dir), lenient_times=True).rows
    return hotspots.legacy_hot_cells(loaded, TOP_K, DEFAULT_GRID)


def hot_zone_analysis(spark: SparkSession, table_dir: str, report: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Pickups per zone rectangle text, sorted; written as one sorted CSV file."""
    points = spatial.load_trip_points(_trips(spark, table_dir)).rows
    result = stable(hotspots.hot_zones(_zones(spark, table_dir), points))
    write_sorted_csv(result, report or scratch_path(spark, "hot-zones"), ["rectangle"], mode)
    return result


def hot_zone_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pickups per zone and pickup date."""
    return hotspots.hot_zone_daily_counts(_zones(spark, table_dir), _loaded_trips(spark, table_dir))


def daily_top_zones(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three busiest trip zones of each pickup date."""
    return hotspots.daily_top_zones(hot_zone_daily_counts(spark, table_dir), 3)


def emerging_hot_spots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether demand at each location of the trip grid grows, cools down or stays over two months."""
    counts = stable(hotspots.cell_counts(_loaded_trips(spark, table_dir), DAY_OF_YEAR_GRID))
    return hotspots.demand_trends(hotspots.cell_scores(counts, DAY_OF_YEAR_GRID))


def zone_day_hot_spots(spark: SparkSession, table_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Trip zones and days ranked by local demand: the Gi* score over neighbouring zones and days."""
    return zones.zone_day_scores(_zones(spark, table_dir), _loaded_trips(spark, table_dir), first, last)


def zone_trip_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips from each zone to each other zone, with the zones' names and the mean duration."""
    trips = dedup.latest_per_trip(_trips(spark, table_dir))
    trips = with_point(with_point(trips, F.col("pickup"), strip_parentheses=True), F.col("dropoff"), strip_parentheses=True, names=("to_x", "to_y"))
    trips = with_timestamp(with_timestamp(trips, F.col("pickup_time"), "left_at"), F.col("dropoff_time"), "came_at")
    minutes = F.when(F.col("came_at") >= F.col("left_at"), (epoch_micros(F.col("came_at")) - epoch_micros(F.col("left_at"))) / 6e7)
    ends = ("x", "y", "to_x", "to_y")
    return zones.trip_flows(trips.dropna(subset=list(ends)).select(*ends, minutes.alias("minutes")), _zones(spark, table_dir),
                            tables.read(spark, table_dir, "zone_names"))


def trip_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trip records per arrival date by validity outcome."""
    return quality.trip_quality(_trips(spark, table_dir), DEFAULT_GRID)


def arrival_order(trips: DataFrame) -> list:
    """ingest_ts, trip_id, then the other columns in table order, each ascending, NULLs first."""
    rest = [c for c in trips.columns if c not in ("ingest_ts", "trip_id")]
    return [F.col(c).asc_nulls_first() for c in ["ingest_ts", "trip_id", *rest]]


def systematic_sample(spark: SparkSession, table_dir: str, p: int = SAMPLE_EVERY) -> DataFrame:
    """Every p-th trip record in arrival order, with its ordinal."""
    trips = _trips(spark, table_dir)
    return ordering.systematic_sample(trips, p, arrival_order(trips))


def _sampled_trips(spark: SparkSession, table_dir: str, p: int) -> DataFrame:
    return systematic_sample(spark, table_dir, p).drop("ordinal")


def sampled_hot_cells(spark: SparkSession, table_dir: str, p: int = SAMPLE_EVERY) -> DataFrame:
    """Hot-cell ranking over a 1-in-p systematic sample of trips."""
    loaded = spatial.load_trips(_sampled_trips(spark, table_dir, p)).rows
    return hotspots.hot_cells(loaded, TOP_K, DEFAULT_GRID)


def sampled_hot_zones(spark: SparkSession, table_dir: str, p: int = SAMPLE_EVERY) -> DataFrame:
    """Hot-zone counts over a 1-in-p systematic sample of trips against all zones."""
    points = spatial.load_trip_points(_sampled_trips(spark, table_dir, p)).rows
    return hotspots.hot_zones(_zones(spark, table_dir), points)


def trip_dedup_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Curated trips, one row per trip_id, merged batch by batch (one batch per arrival date)."""
    root = scratch_path(spark, "curated-trips")
    trips = _trips(spark, table_dir)
    batches = trips.withColumn("batch", F.date_format("ingest_ts", "yyyyMMdd").cast("bigint"))
    dedup.merge_batches(batches, root)
    return dedup.read_curated(spark, root)
