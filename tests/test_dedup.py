"""The curated trips table: any grouping of batches, repeated merges and resumes give the same table."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import dedup
from tessera.session import scratch_path
from tessera.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_agree_whatever_the_grouping(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips").withColumn(
        "batch", F.date_format("ingest_ts", "yyyyMMdd").cast("bigint"))
    at_once = scratch_path(spark, "curated-once")
    dedup.merge_batches(trips, at_once)
    expected = rows(dedup.read_curated(spark, at_once))
    assert len(expected) == trips.select("trip_id").distinct().count()

    stepwise = scratch_path(spark, "curated-steps")
    early = F.col("batch") < 20190401
    dedup.merge_batches(trips.where(early), stepwise)
    dedup.merge_batches(trips.where(early), stepwise)
    added = dedup.merge_batches(trips, stepwise)
    assert added and min(added) >= 20190401
    assert rows(dedup.read_curated(spark, stepwise)) == expected
    assert rows(dedup.latest_per_trip(trips.drop("batch"))) == expected


def test_a_batch_merged_in_pieces_ends_up_whole(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips").withColumn("batch", F.lit(1).cast("bigint"))
    root = scratch_path(spark, "curated-pieces")
    dedup.merge_batches(trips.where(F.col("trip_id") % 2 == 0), root)
    dedup.merge_batches(trips, root)
    dedup.merge_batches(trips, root)
    stored = spark.read.parquet(f"{root}/deltas").drop("batch")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, trips.drop("batch").collect()))


def test_a_batch_merged_as_disjoint_parts_loses_no_trip(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips").withColumn("batch", F.lit(1).cast("bigint"))
    small = F.col("trip_id") % 5 == 0
    expected = rows(dedup.latest_per_trip(trips))
    for parts in ([small, ~small], [~small, small, small]):
        root = scratch_path(spark, "curated-parts")
        for part in parts:
            dedup.merge_batches(trips.where(part), root)
        assert rows(dedup.read_curated(spark, root)) == expected


def test_merges_read_only_their_own_batches(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips").withColumn("batch", F.dayofmonth("ingest_ts").cast("bigint"))
    root = scratch_path(spark, "curated-pruned")
    dedup.merge_batches(trips, root)
    read = dedup._of_batches(spark, root, [3], trips.schema)
    scan = read._jdf.queryExecution().executedPlan().collectLeaves().head()
    read.collect()
    assert "batch=3" in "".join(read.inputFiles()) and "PartitionFilters: [isnotnull(batch" in scan.toString()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_a_compacted_table_goes_on_taking_merges(spark, small_dir):
    trips = tables.read(spark, small_dir, "trips").withColumn("batch", F.dayofmonth("ingest_ts").cast("bigint"))
    root = scratch_path(spark, "curated-compacted")
    expected = rows(dedup.latest_per_trip(trips))
    for part in ("batch % 3 = 0", "batch < 20", "trip_id % 2 = 0", "true"):
        dedup.merge_batches(trips.where(part), root)
        assert rows(dedup.compact(spark, root, folders=3)) == rows(dedup.latest_per_trip(spark.read.parquet(f"{root}/deltas")))
        dedup.merge_batches(trips.where("batch = 7"), root)
    assert rows(dedup.read_curated(spark, root)) == expected
    assert len({f.split("part=")[1][0] for f in dedup.compact(spark, root, folders=3).inputFiles()}) == 3
