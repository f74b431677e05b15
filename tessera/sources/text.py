"""Readers for the delimited text files the analyses also accept.

Each reader declares its schema and returns the raw text columns the typed
loaders in :mod:`tessera.sources.spatial`, :mod:`tessera.sources.ratings`
and :mod:`tessera.sources.businesses` expect, so text files and Parquet
tables go through the same parsing:

- points and rectangles: headerless, tab-delimited, the text in field 0
  (``x,y`` or ``x1,y1,x2,y2``; the commas are inside the field);
- trips: headerless, ``;``-delimited, pickup time in field 1 and the
  ``(x,y)`` pickup point in field 5;
- ratings: ``user::movie::rating::timestamp`` lines;
- businesses: JSON Lines, or one document ``{"BusinessRecords": [...]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.ratings import parse_feed

_TEXT = StructType([StructField("value", StringType(), True)])


def _fields(n: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(n)])


def read_point_text(spark: SparkSession, path: str, id_col: str = "point_id") -> DataFrame:
    """Tab-delimited point file: ``id_col`` (the row's position in the file) and ``location``."""
    raw = spark.read.schema(_fields(1)).option("sep", "\t").option("quote", "").csv(path)
    return raw.select(F.monotonically_increasing_id().alias(id_col), F.col("_c0").alias("location"))


def read_rect_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-delimited rectangle file: ``zone_id`` (a row id) and ``rect``."""
    raw = spark.read.schema(_fields(1)).option("sep", "\t").option("quote", "").csv(path)
    return raw.select(F.monotonically_increasing_id().alias("zone_id"), F.col("_c0").alias("rect"))


def read_trip_text(spark: SparkSession, path: str) -> DataFrame:
    """``;``-delimited trip file: only pickup time (field 1) and pickup point (field 5) are read.

    Returns trip_id (a row id), pickup_time and pickup, the columns the trip
    loaders need; rows with fewer than six fields get NULLs and are quarantined.
    """
    raw = spark.read.schema(_fields(6)).option("sep", ";").option("quote", "").option("mode", "PERMISSIVE").csv(path)
    return raw.select(
        F.monotonically_increasing_id().alias("trip_id"),
        F.col("_c1").alias("pickup_time"),
        F.col("_c5").alias("pickup"),
    )


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """``user::movie::rating::timestamp`` lines parsed as the feed is: adds userid, movieid,
    rating, timestamp and the load ``reason`` (NULL for lines that parse)."""
    lines = spark.read.schema(_TEXT).text(path).withColumnRenamed("value", "line")
    return parse_feed(lines)


def read_business_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines business file: one ``record`` per line."""
    return spark.read.schema(_TEXT).text(path).withColumnRenamed("value", "record")


def read_business_document(spark: SparkSession, path: str) -> DataFrame:
    """A ``{"BusinessRecords": [...]}`` document: one ``record`` (JSON text) per array element.

    A single JSON document cannot be split, so each file is read by one task;
    prefer JSON Lines for large inputs.
    """
    whole = spark.read.schema(_TEXT).option("wholetext", True).text(path)
    items = F.try_variant_get(F.try_parse_json(F.col("value")), "$.BusinessRecords", "array<variant>")
    return whole.select(F.explode(items).alias("_v")).select(F.to_json(F.col("_v")).alias("record"))
