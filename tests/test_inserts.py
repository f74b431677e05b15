"""Ratings inserted into stored layouts: plain ones, and batches that arrive in parts."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tessera.operators import fragments
from tessera.session import scratch_path


def test_a_plain_rating_is_stored_in_its_fragment(spark):
    stored = spark.createDataFrame([(1, 1, 1.0), (1, 2, 4.5)], "userid long, movieid long, rating double").withColumn("timestamp", F.lit(0).cast("long"))
    rating = stored.limit(1).withColumns({"userid": F.lit(100).cast("long"), "rating": F.lit(3.0)})
    for partition, append, fragment in ((fragments.range_partition, fragments.range_append, 2),
                                        (fragments.round_robin_partition, fragments.round_robin_append, 2)):
        root = scratch_path(spark, "plain-insert")
        partition(stored, root, 5)
        append(rating, root)
        rows = fragments.layout_rows(spark, root)
        assert rows.count() == 3 and [r.fragment for r in rows.where("userid = 100").collect()] == [fragment]


def feed_rows(spark, rows=12):
    return spark.range(rows).select(F.col("id").alias("seq"), (F.col("id") / 4).cast("long").alias("batch"), F.col("id").alias("userid"),
                                    F.lit(1).cast("long").alias("movieid"), F.lit(3.0).alias("rating"), F.lit(0).cast("long").alias("timestamp"))


def sizes(spark, root):
    found = {r.fragment: r["count"] for r in fragments.read_fragments(spark, root).groupBy("fragment").count().collect()}
    return [found.get(k, 0) for k in range(5)]


@pytest.mark.parametrize("parts", [["seq > 3 AND seq < 6", "seq < 6"], ["seq = 9", "seq < 2", "seq IN (1, 5, 9)", "seq > 0"]])
def test_the_rotation_goes_on_in_any_order_of_arrival(spark, parts):
    feed, root = feed_rows(spark), scratch_path(spark, "part-insert")
    fragments.round_robin_partition(feed.drop("seq", "batch").limit(2), root, 5)
    stored = 2
    for part in parts:
        added = fragments.round_robin_append(feed.where(part), root)
        assert [r.fragment for r in added.orderBy("seq").collect()] == [(stored + j) % 5 for j in range(added.count())]
        stored += added.count()
        assert max(sizes(spark, root)) - min(sizes(spark, root)) <= 1 and sum(sizes(spark, root)) == stored
    assert fragments.round_robin_append(feed.where(parts[-1]), root).count() == 0
    assert fragments.read_meta(spark, root).rows == stored


@pytest.mark.parametrize("written", ["false", "seq IN (1, 2, 6)", "true"])
def test_an_interrupted_deal_is_finished_as_planned(spark, written):
    """Only some of the noted rows reached their fragments when the append stopped."""
    feed, root = feed_rows(spark), scratch_path(spark, "stopped-insert")
    fragments.round_robin_partition(feed.drop("seq", "batch").limit(3), root, 5)
    noted = fragments._note_deal(feed.where("seq < 8"), root, fragments.read_meta(spark, root))
    planned = spark.read.parquet(f"{root}/_dealt/{noted.pending}")
    planned.where(written).write.mode("append").partitionBy("fragment").parquet(root)
    added = {r.seq: r.fragment for r in fragments.round_robin_append(feed, root).collect()}
    expected = {seq: (3 + seq) % 5 for seq in range(12)}
    assert {r.seq: r.fragment for r in fragments.appended_rows(spark, root).collect()} == expected
    assert added == {s: f for s, f in expected.items() if s > 7 or s in {r.seq for r in planned.where(f"NOT ({written})").collect()}}
    assert fragments.read_meta(spark, root).rows == 15 and {r.rows for r in fragments.applied_batches(spark, root).collect()} == {4}


def test_range_rows_are_counted_again_only_after_an_interruption(spark):
    feed, root = feed_rows(spark), scratch_path(spark, "range-insert")
    fragments.range_partition(feed.drop("seq", "batch").limit(3), root, 5)
    fragments.range_append(feed.where("seq < 4"), root)
    meta = fragments.read_meta(spark, root)
    assert meta.rows == 7 and meta.pending is None
    fragments._write_meta(spark, root, replace(meta, version=meta.version + 1, pending="rows"))
    feed.where("seq IN (4, 5)").withColumn("fragment", F.lit(2)).write.mode("append").partitionBy("fragment").parquet(root)
    assert fragments.range_append(feed, root).count() == 6 and fragments.read_meta(spark, root).rows == 15
