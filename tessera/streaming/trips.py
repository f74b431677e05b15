"""Structured Streaming versions of the trip jobs: zone counts, cell counts and the hot-cell top k.

Trip records arrive as Parquet files in a folder (or any path pattern the
file source accepts). Every query keeps its progress and state in a
checkpoint folder, so a stop and restart from it neither loses nor repeats
input. State is held by Spark's state store, partitioned by key:

- "count each trip once" keeps the least delivery of every trip_id
  (ingest_ts, then the other columns, NULLs first) as a stateful aggregate.
  A micro-batch brings the ids whose least delivery is new or has changed;
  their counts are added and those of the deliveries they replace are taken
  off again, so the sum of all published counts is always that of the first
  deliveries, in whatever order and batches the records arrive;
- the hot-cell top k needs all counts, so it keeps them as a stateful
  ``groupBy`` in complete mode: one row per grid cell, a size fixed by the
  grid.

Results are published after every micro-batch by ``foreachBatch`` into
``<output>/batch_id=<n>``; replaying a batch rewrites its own folder, so
publishing is idempotent. :func:`latest` reads the newest snapshot and
:func:`totals` sums per-batch count changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.cells import DEFAULT_GRID, CellGrid
from tessera.operators import hotspots
from tessera.sources import spatial as readers
from tessera.sources.tables import TRIPS

LATE_AFTER = "48 hours"


def read_trip_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Trip records as a stream from the Parquet files at ``path`` (declared schema)."""
    reader = spark.readStream.schema(TRIPS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def latest(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """The newest snapshot published under ``output``; empty (with ``schema``) before the first one."""
    try:
        snapshots = spark.read.parquet(output)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Each trip_id once, with its least row by :func:`trip_order` (NULLs first); for tables and streams."""
    order = trip_order(rows)
    least = rows.groupBy("trip_id").agg(F.min(F.struct(*order)).alias("least"))
    return least.select("trip_id", *[F.col(f"least.{c}").alias(c) for c in order])


def trip_order(rows: DataFrame) -> list[str]:
    """ingest_ts, then the remaining columns in table order."""
    return ["ingest_ts"] + [c for c in rows.columns if c not in ("trip_id", "ingest_ts")]


def totals(spark: SparkSession, output: str, keys: list[str], value: str, schema: str | None = None) -> DataFrame:
    """Sum the per-batch count changes published under ``output``; empty (with ``schema``) before any."""
    try:
        deltas = spark.read.parquet(f"{output}/changes")
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return deltas.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)).where(F.col(value) != 0)


def _start_changes(rows: DataFrame, to_counts, value: str, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Publish, per micro-batch, the new first deliveries and what they change in the counts."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{output}/firsts/batch_id={batch_id}")
        stored = spark.read.schema(f"{batch.schema.toDDL()}, batch_id bigint").parquet(f"{output}/firsts")
        now = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = stored.where(F.col("batch_id") < batch_id).drop("batch_id").join(now.select("trip_id"), "trip_id", "left_semi")
        taken = to_counts(first_deliveries(earlier)).withColumn(value, -F.col(value))
        to_counts(now).unionByName(taken).write.mode("overwrite").parquet(f"{output}/changes/batch_id={batch_id}")

    firsts = first_deliveries(rows)
    writer = firsts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_zone_counts(trips: DataFrame, zones: DataFrame, output: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Hot-zone count changes per micro-batch, each trip_id counted once via its first delivery.

    ``zones`` is a static DataFrame of loaded rectangles. Read the running
    result with ``totals(spark, output, ["rectangle"], "count")``.
    """

    def counts(batch: DataFrame) -> DataFrame:
        return hotspots.hot_zones(zones, readers.load_trip_points(batch).rows)

    return _start_changes(trips, counts, "count", output, checkpoint, available_now)


def _on_time(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("ingest_ts") <= F.col("pickup_ts") + F.expr(f"INTERVAL {LATE_AFTER}"))


def _late(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("ingest_ts") > F.col("pickup_ts") + F.expr(f"INTERVAL {LATE_AFTER}"))


def start_cell_counts(trips: DataFrame, output: str, late_output: str, checkpoint: str,
                      grid: CellGrid = DEFAULT_GRID, available_now: bool = False) -> list[StreamingQuery]:
    """Cell count changes per micro-batch (rows outside the grid and late rows dropped, each trip_id
    counted once via its first on-time delivery of the rest), and a side query appending late rows to ``late_output``.

    Read the running result with ``totals(spark, output, ["x", "y", "z"], "c")``.
    """
    loaded = readers.load_trips(trips).rows
    inside = grid.in_grid(grid.coordinate_cell(F.col("x")), grid.coordinate_cell(F.col("y")), grid.time_cell(F.col("pickup_ts")))
    counts = _start_changes(_on_time(loaded.where(inside)), lambda rows: hotspots.cell_counts(rows, grid), "c", output,
                            f"{checkpoint}/counts", available_now)
    late = _late(readers.load_trips(trips).rows)
    writer = late.writeStream.format("parquet").option("path", late_output).option(
        "checkpointLocation", f"{checkpoint}/late"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [counts, writer.start()]


def start_hot_cells(trips: DataFrame, output: str, checkpoint: str, k: int = 50,
                    grid: CellGrid = DEFAULT_GRID, available_now: bool = False) -> StreamingQuery:
    """Keep the hot-cell top ``k`` current: counts are stateful, scores are recomputed per batch.

    The complete-mode counts hold at most one row per grid cell, so scoring
    them in each micro-batch costs the same however long the stream runs.
    """
    counts = hotspots.cell_counts(readers.load_trips(trips).rows, grid)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            top = hotspots.rank_cells(hotspots.cell_scores(batch, grid), k)
            top.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
