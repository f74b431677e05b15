"""Declared schemas of the raw input tables and their readers.

Every reader names its schema instead of inferring one, so a changed upstream
file fails fast rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TRIPS = _schema(
    ("trip_id", LongType()),
    ("vendor", StringType()),
    ("pickup_time", StringType()),
    ("dropoff_time", StringType()),
    ("passengers", IntegerType()),
    ("distance", DoubleType()),
    ("fare", DoubleType()),
    ("pickup", StringType()),
    ("dropoff", StringType()),
    ("ingest_ts", TimestampNTZType()),
)
ZONES = _schema(("zone_id", LongType()), ("rect", StringType()))
AREA_POINTS = _schema(("point_id", LongType()), ("location", StringType()))
RATINGS = _schema(
    ("userid", LongType()),
    ("movieid", LongType()),
    ("rating", DoubleType()),
    ("timestamp", LongType()),
)
RATING_FEED = _schema(("seq", LongType()), ("batch", LongType()), ("line", StringType()))
MOVIES = _schema(("movieid", LongType()), ("title", StringType()), ("genre", StringType()))
TAGGED_LINES = _schema(("line", StringType()))
ZONE_NAMES = _schema(("zone_id", LongType()), ("name", StringType()))
FEED_BATCHES = _schema(("batch", LongType()), ("arrived_at", TimestampNTZType()))
BUSINESS_RECORDS = _schema(("record", StringType()))

SCHEMAS: dict[str, StructType] = {
    "trips": TRIPS,
    "trip_zones": ZONES,
    "postal_zones": ZONES,
    "area_points": AREA_POINTS,
    "ratings": RATINGS,
    "rating_feed": RATING_FEED,
    "movies": MOVIES,
    "tagged_lines": TAGGED_LINES,
    "business_records": BUSINESS_RECORDS,
    "zone_names": ZONE_NAMES,
    "feed_batches": FEED_BATCHES,
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, table_dir: str, name: str, kind: str | None = None) -> DataFrame:
    """Read input table ``name`` from ``table_dir`` with the declared schema of ``kind`` (default: ``name``)."""
    return spread(spark.read.schema(SCHEMAS[kind or name]).parquet(table_path(table_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in a single split, at most ``spark.sql.files.maxPartitionBytes`` long.

    Else one task would read it and run every parse after it. Scans with
    several splits are returned unchanged, so no larger table is ever shuffled.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
