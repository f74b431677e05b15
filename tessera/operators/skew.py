"""Equi-joins with keys that hold a large share of the rows.

Adaptive execution splits skewed partitions of an ordinary join by their
measured size, on either side, so that is the default. Where it is turned off
or a key needs finer splitting, ``hot_rows`` asks for salts: each side's rows
of a hot key are dealt over as many salts as that side needs, and repeated for
the other side's salts, so each pair meets exactly once. The table of hot keys
stays a DataFrame; Spark broadcasts it only if its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], hot_rows: int | None = None) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys``.

    With ``hot_rows``, a key with more rows than that on a side is split there
    into parts of about ``hot_rows``. A row's salt is a hash of its values: a
    recomputed task deals it the same way, and identical rows share a salt.
    """
    if hot_rows is None:
        return left.join(right, keys)

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / hot_rows).cast("int").alias(name))

    salts = parts(left, "_of_left").join(parts(right, "_of_right"), keys).where("_of_left > 1 OR _of_right > 1")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        row_hash = F.xxhash64(*side.columns)
        count = {c: F.coalesce(F.col(f"_of{c}"), F.lit(1)) for c in (own, other)}
        return (side.join(salts, keys, "left")
                .withColumn(own, F.pmod(row_hash, count[own]).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), count[other] - 1)))
                .drop("_of_left", "_of_right"))

    return dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), [*keys, "_left", "_right"]).drop("_left", "_right")
