"""Launches that run several analyses in one go, each writing its result to ``<prefix><index>``.

A launch is a list of words: an analysis name followed by its parameters,
then the next name, and so on. Names match without regard to case; an unknown
name or a wrong number of parameters fails the launch before anything runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.cells import DEFAULT_GRID
from tessera.operators import hotspots as hot_ops
from tessera.operators.near_pairs import near_pair_count
from tessera.plans import spatial as spatial_jobs
from tessera.sinks.reports import write_cells, write_name_count, write_sorted_csv
from tessera.sources import spatial as readers
from tessera.session import scratch_path
from tessera.sources import tables

SPATIAL_QUERIES = {"rangequery": 1, "rangejoinquery": 0, "distancequery": 2, "distancejoinquery": 1}
# Parameters: the trips table and the zones table; the trips table.
HOT_SPOT_ANALYSES = {"hotzoneanalysis": 2, "hotcellanalysis": 1}


@dataclass(frozen=True)
class Call:
    name: str
    params: tuple[str, ...]


def parse_launch(words: list[str], arity: dict[str, int]) -> list[Call]:
    """Group ``words`` into calls: a known name (any case) starts a call, the following words are its parameters."""
    calls: list[Call] = []
    current: list[str] | None = None
    for w in words:
        if w.lower() in arity:
            if current is not None:
                calls.append(Call(current[0], tuple(current[1:])))
            current = [w]
        elif current is None:
            raise ValueError(f"unknown query name {w!r}")
        else:
            current.append(w)
    if current is not None:
        calls.append(Call(current[0], tuple(current[1:])))
    for c in calls:
        want = arity[c.name.lower()]
        if len(c.params) != want:
            raise ValueError(f"{c.name} needs {want} parameters, got {len(c.params)}")
    return calls


DEFAULT_SPATIAL_LAUNCH = [
    "rangequery", spatial_jobs.RANGE_RECTANGLE,
    "rangejoinquery",
    "distancequery", spatial_jobs.DISTANCE_CENTRE, str(spatial_jobs.DISTANCE),
    "distancejoinquery", str(spatial_jobs.JOIN_DISTANCE),
]


def run_spatial_launch(spark: SparkSession, table_dir: str, prefix: str,
                       words: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Run spatial counting queries; query i writes its name-and-count report to ``prefix + i``.

    ``mode`` is the save mode of every report ("overwrite" replaces earlier ones).

    Returns one row per query: idx, query (the name as given) and count.
    """
    calls = parse_launch(words if words is not None else DEFAULT_SPATIAL_LAUNCH, SPATIAL_QUERIES)
    points = readers.load_points(tables.read(spark, table_dir, "area_points")).rows
    zones = readers.load_rectangles(tables.read(spark, table_dir, "postal_zones")).rows
    results = []
    for idx, call in enumerate(calls):
        kind = call.name.lower()
        if kind == "rangequery":
            counted = spatial_jobs.range_count(points, call.params[0])
        elif kind == "rangejoinquery":
            counted = spatial_jobs.range_join_count(zones, points)
        elif kind == "distancequery":
            counted = spatial_jobs.distance_count(points, call.params[0], float(call.params[1]))
        else:
            counted = near_pair_count(points, float(call.params[0]))
        n = counted.first()["count"]
        write_name_count(spark, call.name, n, f"{prefix}{idx}", mode)
        results.append((idx, call.name, n))
    return spark.createDataFrame(results, "idx int, query string, count bigint")


DEFAULT_HOT_SPOT_LAUNCH = ["hotzoneanalysis", "trips", "trip_zones", "hotcellanalysis", "trips"]


def run_hot_spot_launch(spark: SparkSession, table_dir: str, prefix: str,
                        words: list[str] | None = None, k: int = 50, mode: str = "errorifexists") -> DataFrame:
    """Run hot-zone and hot-cell analyses; analysis i writes its result to ``prefix + i``.

    ``hotzoneanalysis`` takes the trips table and the zones table,
    ``hotcellanalysis`` the trips table, each named as in ``table_dir``.

    ``mode`` is the save mode of every result ("overwrite" replaces earlier ones).

    Returns one row per analysis: idx, analysis (the name as given) and rows written.
    """
    calls = parse_launch(words if words is not None else DEFAULT_HOT_SPOT_LAUNCH, HOT_SPOT_ANALYSES)
    results = []
    for idx, call in enumerate(calls):
        path = f"{prefix}{idx}"
        trips = tables.read(spark, table_dir, call.params[0], "trips")
        if call.name.lower() == "hotzoneanalysis":
            zones = readers.load_rectangles(tables.read(spark, table_dir, call.params[1], "trip_zones")).rows
            result = hot_ops.hot_zones(zones, readers.load_trip_points(trips).rows)
            write_sorted_csv(result, path, ["rectangle"], mode)
        else:
            result = hot_ops.hot_cells(readers.load_trips(trips).rows, k, DEFAULT_GRID)
            write_cells(result, path, mode)
        written = spark.read.text(path).count()
        results.append((idx, call.name, written))
    return spark.createDataFrame(results, "idx int, analysis string, rows bigint")


def spatial_query_batch(spark: SparkSession, table_dir: str, prefix: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The default spatial launch: range, range join, distance and distance join counts."""
    return run_spatial_launch(spark, table_dir, prefix or scratch_path(spark, "spatial-batch") + "/out", mode=mode)


def hot_spot_batch(spark: SparkSession, table_dir: str, prefix: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The default hot-spot launch: hot zones, then hot cells."""
    return run_hot_spot_launch(spark, table_dir, prefix or scratch_path(spark, "hot-spot-batch") + "/out", mode=mode)
