"""Benchmark items found in documents, with DataFrame functions only.

Windows of an item's size are laid over a document wherever it shares a
five-word shingle with the item; a window without one has similarity zero. Their
SimHash fingerprints are looked up among those of the items in a multi-index:
with one block of bits more than the radius, two fingerprints within the radius
agree on at least one block. What is found is verified by the exact similarity of
the shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Differing bits up to which windows are verified. Sets at similarity 0.8 differ in 10 bits of 64 on average, with a deviation of 3.
RADIUS = 20
#: Item shingles (16 bytes each and a little more) up to which their table is broadcast; a larger one is joined by shuffling.
BROADCAST_SHINGLES = 1_000_000


def _words(text: str) -> Column:
    """Words of a text column, A to Z lower-cased; none for null."""
    lowered = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _shingles(words: str) -> str:
    """SQL for the hashes of all shingles of an array of words, in order."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    return f"if(size({words}) < {SHINGLE_WORDS}, array(), transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({parts})))"


def _fingerprint(shingles: str) -> str:
    """SQL for the SimHash of an array of hashes: the bits set in over half of them."""
    return (f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if(2 * size(filter({shingles}, h -> getbit(h, b) = 1)) > size({shingles}), "
            "shiftleft(1L, b), 0L))")


def _blocks(fingerprint: str) -> Column:
    """Number and bits of each block of a fingerprint."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("bits"))
                     for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
          item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, text_hash, item_id, similarity, first_word``.

    One row per document and item, with its most similar window (the first of
    equals) and the number of that window's first word, from 0. ``text_hash``
    tells documents apart that share an id; rows with the same id and text are
    one document. Items of fewer than five words, null and empty texts match
    nothing; items that repeat are reported once per item_id.
    """
    items = (items.select(F.col(item_id).alias("item_id"), _words(item_text).alias("words")).distinct()
             .select("item_id", F.size("words").alias("item_words"), F.expr(_shingles("words")).alias("own"))
             .filter(F.size("own") > 0).withColumn("item", F.xxhash64("item_id", "own")))
    items = stored(items.withColumn("item_print", F.expr(_fingerprint("own"))), "items")
    index = items.select("item", "item_words", F.posexplode("own").alias("place", "shingle"))
    small = index.count() <= BROADCAST_SHINGLES
    near = F.broadcast if small else lambda df: df
    read = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), _words(text).alias("words"))
    windows = (read.select("doc_id", "text_hash", F.posexplode(F.expr(_shingles("words"))).alias("at", "shingle"))
               .join(near(index), "shingle")
               .select(F.xxhash64("doc_id", "text_hash").alias("document"), "item", "item_words", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"))
               .distinct().groupBy("document").agg(F.collect_list(F.struct("item", "item_words", "first_word")).alias("windows")))
    # Every window gets its own shingles; a document's words are split once.
    part = _shingles("w.words")
    cut = (read.withColumn("document", F.xxhash64("doc_id", "text_hash")).join(windows, "document").dropDuplicates(["document"])
           .select("doc_id", "text_hash", F.explode(F.expr("transform(windows, w -> struct(w.item, w.first_word, slice(words, w.first_word + 1, w.item_words) AS words))")).alias("w"))
           .select("doc_id", "text_hash", "w.item", "w.first_word", F.expr(part).alias("shingles"))
           .withColumn("print", F.expr(_fingerprint("shingles"))))
    prints = items.select("item", "item_id", "own", "item_print")
    found = (cut.withColumn("key", F.explode(_blocks("print"))).join(
        near(prints.withColumn("key", F.explode(_blocks("item_print")))), ["item", "key"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .dropDuplicates(["doc_id", "text_hash", "item", "first_word"]))
    times = "size(filter({0}, h -> h = s))"
    shared = f"aggregate(array_distinct(own), 0, (n, s) -> n + least({times.format('own')}, {times.format('shingles')}))"
    return (found.withColumn("shared", F.expr(shared))
            .withColumn("similarity", F.col("shared") / (F.size("own") + F.size("shingles") - F.col("shared")))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best"))
            .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word")))
