"""Readers for trips, zone rectangles and points of interest.

Text coordinates become DoubleType columns once, here, so every later
predicate is a plain column comparison that Spark can push down and codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import with_point, with_rect
from tessera.functions.parse import with_lenient_timestamp, with_timestamp
from tessera.sources.common import PERMISSIVE, Loaded, split_by_reason

BAD_POINT = "bad_point"
BAD_TIME = "bad_time"
BAD_RECT = "bad_rect"


def trip_validity(trips: DataFrame, lenient_times: bool = False) -> DataFrame:
    """Add parsed ``pickup_ts``, ``x``, ``y`` and ``reason`` (NULL when the row is valid).

    A point is checked before the time, so a row bad in both reads 'bad_point'.
    """
    read_time = with_lenient_timestamp if lenient_times else with_timestamp
    parsed = read_time(with_point(trips, F.col("pickup"), strip_parentheses=True), F.col("pickup_time"), "pickup_ts")
    return parsed.withColumn(
        "reason",
        F.when(F.col("x").isNull(), F.lit(BAD_POINT)).when(F.col("pickup_ts").isNull(), F.lit(BAD_TIME)),
    )


def load_trips(trips: DataFrame, mode: str = PERMISSIVE, lenient_times: bool = False) -> Loaded:
    """Typed pickups: trip_id, pickup_ts, x (longitude), y (latitude), ingest_ts.

    Repeats and redeliveries are kept. Rows whose pickup time or point is
    malformed are quarantined with their text and reason. ``lenient_times``
    rolls impossible dates over instead, 2019-04-31 into 1 May.
    """
    parsed = trip_validity(trips, lenient_times)
    return split_by_reason(
        parsed,
        F.col("reason"),
        ["trip_id", "pickup_ts", "x", "y", "ingest_ts"],
        ["trip_id", "pickup_time", "pickup", "ingest_ts", "reason"],
        mode,
        "trip record",
        F.col("trip_id"),
    )


def load_trip_points(trips: DataFrame, mode: str = PERMISSIVE) -> Loaded:
    """Trips whose pickup point is valid, whatever their time: trip_id, x, y.

    Hot-zone counts need only the point, so a bad time does not drop a row.
    """
    parsed = with_point(trips.select("trip_id", "pickup", "ingest_ts"), F.col("pickup"), strip_parentheses=True)
    return split_by_reason(
        parsed,
        F.when(F.col("x").isNull(), F.lit(BAD_POINT)),
        ["trip_id", "x", "y"],
        ["trip_id", "pickup", "ingest_ts", "reason"],
        mode,
        "trip point",
        F.col("trip_id"),
    )


def load_rectangles(zones: DataFrame, mode: str = PERMISSIVE) -> Loaded:
    """Zone rectangles with ordered corners: zone_id, rect, x_min, y_min, x_max, y_max.

    ``rect`` keeps the stored text. Zones sharing a text stay separate rows;
    zero-area and whole-area rectangles are valid.
    """
    parsed = with_rect(zones, F.col("rect"))
    return split_by_reason(
        parsed,
        F.when(F.col("x_min").isNull(), F.lit(BAD_RECT)),
        ["zone_id", "rect", "x_min", "y_min", "x_max", "y_max"],
        ["zone_id", "rect", "reason"],
        mode,
        "rectangle",
        F.col("zone_id"),
    )


def load_points(points: DataFrame, mode: str = PERMISSIVE) -> Loaded:
    """Points of interest: point_id, x, y. Parentheses, ';' and NaN make a location invalid."""
    parsed = with_point(points, F.col("location"))
    return split_by_reason(
        parsed,
        F.when(F.col("x").isNull(), F.lit(BAD_POINT)),
        ["point_id", "x", "y"],
        ["point_id", "location", "reason"],
        mode,
        "point",
        F.col("point_id"),
    )
