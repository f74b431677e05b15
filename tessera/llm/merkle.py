"""Fixity audit of WARC replicas with Merkle trees.

Every record is a leaf: the SHA-256 of its bytes with its place in the file.
Leaves are joined into nodes by ordered offset ranges, ranges into ranges 1,024
times as long, and so up to one root per file. Two replicas are compared at the
roots; only the children of nodes that differ are looked at, down to the records
that were changed, lost, added or moved. All sizes of nodes are bounded by the
range length, however long a file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.session import stored

#: Bytes of the smallest ranges, and how many ranges make a longer one.
RANGE_BYTES = 1 << 20
FANOUT = 1 << 10
#: Range levels under the root of a file: enough for files of 2**50 bytes.
LEVELS = 3


def response_record(url: Column, body: Column) -> Column:
    """Bytes of an uncompressed WARC/1.1 resource record of a text body; null url and body are empty."""
    payload = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), payload, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def leaves(records: DataFrame) -> DataFrame:
    """Leaf per record of ``file, offset, record`` (bytes): its length and hash.

    A null record is an empty one. Records that share a file and offset are all
    kept. Rows without a file or an offset have no place in a tree and raise an
    error when read.
    """
    placed = F.when(F.col("file").isNotNull() & F.col("offset").isNotNull(), F.col("offset").cast("long")).otherwise(
        F.raise_error(F.lit("a WARC record needs a file and an offset")).cast("long"))
    record = F.coalesce(F.col("record"), F.lit(b""))
    return records.select("file", placed.alias("offset"), F.octet_length(record).cast("long").alias("size"),
                          F.sha2(record, 256).alias("hash"))


def _joined(nodes: DataFrame, level: int) -> DataFrame:
    """Parents of nodes (file, at, hash): the hash of their children's places and hashes in order."""
    span = RANGE_BYTES if level == 1 else FANOUT
    parent = F.floor(F.col("at") / span).alias("at") if level <= LEVELS else F.lit(0).cast("long").alias("at")
    children = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))),
                                        lambda c: F.concat_ws(":", c["place"].cast("string"), c["hash"])), "\n")
    return (nodes.select("file", parent, F.col("at").alias("place"), "hash").groupBy("file", "at")
            .agg(F.sha2(children, 256).alias("hash")))


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees of all files, leaves first and roots last, each stored in the shared folder."""
    levels = [stored(leaves(records), "merkle")]
    nodes = levels[0].select("file", F.col("offset").alias("at"), F.concat_ws(":", F.col("size").cast("string"), "hash").alias("hash"))
    for level in range(1, LEVELS + 2):
        levels.append(stored(_joined(nodes, level), "merkle"))
        nodes = levels[-1]
    return levels


def differences(ours: list[DataFrame], theirs: list[DataFrame]) -> DataFrame:
    """Records in which two replicas differ, found from the roots down.

    Returns ``file, offset, state`` with the size and hash on either side:
    ``changed`` where both have a record at the offset, else ``missing`` (not
    in theirs) or ``added`` (only in theirs). Records that share an offset are
    compared in order of their hashes. Replicas without a difference, empty
    ones included, give an empty table.
    """
    suspects = None
    for level in range(LEVELS + 1, 0, -1):
        a, b = (t[level] if suspects is None else _below(t[level], suspects, level + 1) for t in (ours, theirs))
        suspects = stored(a.withColumnRenamed("hash", "ours").join(b.withColumnRenamed("hash", "theirs"), ["file", "at"], "full")
                          .filter(~F.col("ours").eqNullSafe(F.col("theirs"))).select("file", "at"), "suspects")
    a, b = (_below(t[0].withColumn("at", F.col("offset")), suspects, 1).drop("at")
            .withColumn("copy", F.row_number().over(W.partitionBy("file", "offset").orderBy("hash", "size"))) for t in (ours, theirs))
    both = a.withColumnsRenamed({"size": "our_size", "hash": "our_hash"}).join(
        b.withColumnsRenamed({"size": "their_size", "hash": "their_hash"}), ["file", "offset", "copy"], "full")
    state = F.when(F.col("their_hash").isNull(), "missing").when(F.col("our_hash").isNull(), "added").otherwise("changed")
    return (both.filter(~(F.col("our_hash").eqNullSafe(F.col("their_hash")) & F.col("our_size").eqNullSafe(F.col("their_size"))))
            .select("file", "offset", state.alias("state"), "our_size", "their_size", "our_hash", "their_hash"))


def _below(nodes: DataFrame, parents: DataFrame, level: int) -> DataFrame:
    """Nodes whose parent, at the given level, is among those that differ."""
    span = RANGE_BYTES if level == 1 else FANOUT
    up = F.floor(F.col("at") / span) if level <= LEVELS else F.lit(0).cast("long")
    return nodes.withColumn("up", up).join(parents.withColumnRenamed("at", "up"), ["file", "up"], "left_semi").drop("up")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Compare two replicas given as records of ``file, offset, record``; see :func:`differences`."""
    return differences(tree(ours), tree(theirs))
