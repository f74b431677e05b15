"""A curated trips table with one row per ``trip_id``, the latest delivery winning.

The winner for an id is the delivery with the greatest ``ingest_ts``; ties are
broken by the remaining columns in table order, NULLs smallest. Because
"keep the greatest" is associative, commutative and idempotent, the table is
kept merge-on-read:

- each arriving batch is appended as its own ``batch=<id>`` partition of
  ``<root>/deltas``, and a batch stored before receives only its missing rows, so
  re-merging changes nothing and no file is ever rewritten or removed. Only the
  partitions of the arriving batches are read for that;
- :func:`compact` writes the reduced table to ``<root>/base``, spread over folders by
  a hash of ``trip_id``, and notes in ``<root>/_compacted`` up to which merge it goes
  (``<root>/_merges`` lists which batches each merge touched);
- reading takes the latest base as it is and reduces only it and the batches
  merged since with ``max(struct(...))`` per id, an aggregate with a map-side partial
  step, so an id delivered many times is combined before the shuffle.

Merging in any grouping, merging a batch twice, or resuming after a stop all
give the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import stable
from tessera.sources.tables import TRIPS

TRIP_COLUMNS = [f.name for f in TRIPS.fields]


def latest_per_trip(rows: DataFrame) -> DataFrame:
    """One row per trip_id: the greatest (ingest_ts, then the other columns in order)."""
    rest = [c for c in TRIP_COLUMNS if c not in ("trip_id", "ingest_ts")]
    best = F.max(F.struct(F.col("ingest_ts"), *[F.col(c) for c in rest])).alias("_best")
    reduced = rows.groupBy("trip_id").agg(best)
    return reduced.select("trip_id", *[F.col(f"_best.{c}").alias(c) for c in TRIP_COLUMNS if c != "trip_id"]).select(
        *TRIP_COLUMNS
    )


def merge_batches(batches: DataFrame, root: str, batch_col: str = "batch") -> list[int]:
    """Upsert trip rows tagged with ``batch_col`` into the curated table at ``root``.

    A new batch is appended whole; of a batch that is stored already, however
    many rows it has, exactly the missing rows are appended (a multiset
    difference read from that batch's partition alone). So a rerun changes
    nothing, and a batch may arrive in any pieces and order. Returns the ids of
    the batches that received rows.
    """
    spark = batches.sparkSession
    rows = batches.select(*TRIP_COLUMNS, F.col(batch_col).cast("bigint").alias("batch"))
    number = 1
    if applied_batches(spark, root) is not None:
        rows = stable(rows.exceptAll(_of_batches(spark, root, _batch_ids(rows), rows.schema)))
        number += _merges(spark, root).agg(F.coalesce(F.max("merge"), F.lit(0))).first()[0]
    touched = _batch_ids(rows)
    # The note comes first: a batch noted but not stored costs a reader some rows to look at, the reverse would lose them.
    spark.createDataFrame([(number, b) for b in touched], _MERGE).coalesce(1).write.mode("append").json(f"{root}/_merges")
    rows.write.mode("append").partitionBy("batch").parquet(f"{root}/deltas")
    return sorted(b for b in touched if b is not None)


_MERGE = "merge long, batch long"


def _batch_ids(rows: DataFrame) -> list[int | None]:
    return [r[0] for r in rows.select("batch").distinct().collect()]


def _merges(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_MERGE).json(f"{root}/_merges")


def _of_batches(spark: SparkSession, root: str, ids: list[int | None], schema: StructType) -> DataFrame:
    """Stored deliveries of some batches; the ids are constants, so no other partition is read."""
    wanted = F.col("batch").isin([b for b in ids if b is not None])
    wanted = wanted | F.col("batch").isNull() if None in ids else wanted
    return spark.read.schema(schema).parquet(f"{root}/deltas").where(wanted).select(*schema.names)


def applied_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Batch ids merged so far, read from the partition listing; None before the first merge."""
    try:
        deltas = spark.read.parquet(f"{root}/deltas")
    except AnalysisException:
        return None
    return deltas.select("batch").distinct()


def _compacted(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """Folder of the latest base and the last merge in it; None if there is no base."""
    try:
        last = spark.read.schema("folder string, merge long").json(f"{root}/_compacted").orderBy(F.col("merge").desc()).first()
    except AnalysisException:
        return None
    return last and (f"{root}/base/{last.folder}", last.merge)


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated table: one row per trip_id, latest delivery wins (empty before the first merge)."""
    if applied_batches(spark, root) is None:
        return spark.createDataFrame([], TRIPS)
    base = _compacted(spark, root)
    if base is None:
        return latest_per_trip(spark.read.parquet(f"{root}/deltas").select(*TRIP_COLUMNS))
    folder, merge = base
    kept = spark.read.schema(TRIPS).parquet(folder).select(*TRIP_COLUMNS)
    since = _batch_ids(_merges(spark, root).where(F.col("merge") > merge))
    if not since:
        return kept
    schema = StructType([*TRIPS.fields, StructField("batch", LongType())])
    return latest_per_trip(kept.unionByName(_of_batches(spark, root, since, schema).select(*TRIP_COLUMNS)))


def compact(spark: SparkSession, root: str, folders: int = 64) -> DataFrame:
    """Store the curated table as it is now, in ``folders`` parts by a hash of trip_id, and return it.

    Later reads start from it. Earlier bases and the batches in it stay for whoever
    is reading them.
    """
    merge = _merges(spark, root).agg(F.max("merge")).first()[0]
    name = uuid.uuid4().hex
    part = F.pmod(F.xxhash64("trip_id"), F.lit(folders)).cast("int")
    read_curated(spark, root).withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{root}/base/{name}")
    spark.createDataFrame([(name, merge)], "folder string, merge long").write.mode("append").json(f"{root}/_compacted")
    return read_curated(spark, root)
