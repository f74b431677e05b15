"""Streaming ingestion of the rating feed into the fragment layouts.

Each micro-batch of feed rows is loaded (unparsable lines go to a
quarantine folder) and handed to the layout's append, which skips batches
and ``seq`` values already stored. Together with the stream checkpoint this
appends every accepted row exactly once across stops and restarts; for the
round-robin layout the rotation continues from the stored row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import fragments
from tessera.sources import ratings as feed_reader
from tessera.sources.tables import RATING_FEED


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows (seq, batch, line) as a stream from the Parquet files at ``path``."""
    reader = spark.readStream.schema(RATING_FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _ingest(feed: DataFrame, root: str, quarantine: str, checkpoint: str, append, available_now: bool) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            loaded = feed_reader.load_ratings(batch)
            loaded.rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            append(loaded.rows, root)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_range_ingest(feed: DataFrame, range_root: str, quarantine: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Route each micro-batch into the range layout at ``range_root`` (out-of-range rows to its rejects)."""
    return _ingest(feed, range_root, quarantine, checkpoint, fragments.range_append, available_now)


def start_round_robin_ingest(feed: DataFrame, rr_root: str, quarantine: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Deal each micro-batch, in seq order, into the round-robin layout at ``rr_root``."""
    return _ingest(feed, rr_root, quarantine, checkpoint, fragments.round_robin_append, available_now)
