"""Global row numbering, distributed sort, key extent and systematic sampling.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Instead, rows are range-partitioned on the *whole* ordering key
(Spark samples the partition bounds), sorted within each partition and
checkpointed to the shared checkpoint folder, which fixes the partition
contents and order for the passes that follow. Then:

1. count rows per partition (one small aggregate of at most P rows);
2. prefix-sum those counts into per-partition offsets (P rows, broadcast);
3. ordinal = offset of the partition + position within it, read from
   ``monotonically_increasing_id`` (partition id in the upper bits).

Because the range bounds are sampled over every ordering column plus a row
id as the last tie-break, a leading key holding a third of all rows, or even
a third of all rows being identical, is still spread over many partitions.
Rows equal in every ordering column are interchangeable, so ordering them by
row id changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stable

_LOW_BITS = (1 << 33) - 1


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0 .. n−1 following ``order`` (a total order up to identical rows).

    Output columns: ``name`` first, then the columns of ``df``. The sorted
    data is split into ``num_partitions`` ranges, by default as many as the
    session shuffles into.
    """
    n_parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*order, F.col("_tie").asc()]
    ranged = tied.repartitionByRange(n_parts, *full).sortWithinPartitions(*full)
    fixed = stable(ranged).drop("_tie")
    tagged = fixed.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftrightunsigned(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_off") + F.col("_pos")).alias(name), *df.columns)


def global_sort(df: DataFrame, column: str, tie_break: list[str] | None = None,
                position: str = "position") -> DataFrame:
    """Rows sorted ascending on ``column`` (NULLs last), ties by ``tie_break``; adds ``position``."""
    tie_break = tie_break if tie_break is not None else [c for c in df.columns if c != column]
    order = [F.col(column).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return with_ordinal(df, order, position)


def key_extent(df: DataFrame, column: str) -> DataFrame:
    """One row: min_value, max_value (NULL when no value) and non_null, the count of non-NULL values."""
    c = F.col(column)
    return df.agg(
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.count(c).alias("non_null"),
    )


def systematic_sample(df: DataFrame, p: int, order: list[Column], ordinal: str = "ordinal") -> DataFrame:
    """Rows whose ordinal in ``order`` is a multiple of ``p``: ordinal, then the columns of ``df``.

    Deterministic thinning: n rows give ceil(n / p) rows.
    """
    if not isinstance(p, int) or isinstance(p, bool) or p < 1:
        raise ValueError(f"p must be a positive integer, not {p!r}")
    numbered = with_ordinal(df, order, ordinal)
    return numbered.where(F.col(ordinal) % p == 0)
