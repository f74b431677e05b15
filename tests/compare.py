"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = [
    "trips", "trip_zones", "postal_zones", "area_points", "ratings", "rating_feed",
    "movies", "tagged_lines", "business_records", "zone_names", "feed_batches",
]


def duck_rows(table_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck: list[tuple], places: int = 6) -> tuple[Counter, Counter]:
    a = normalise([tuple(r) for r in spark_rows], places)
    b = normalise(duck, places)
    return a - b, b - a
