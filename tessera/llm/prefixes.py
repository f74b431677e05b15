"""Tree of the shared beginnings of conversations, built as a burst trie.

Training and serving can compute a beginning that many conversations share once.
Every different beginning is a node. Conversations lie in containers below the
heads of a trie: a container holds what follows its head. One with too many turns
bursts: its head becomes an inner node, and each conversation moves on to the
container of its next turn. Bursting is done on Spark for all containers at once,
until each fits in one task; the rest of a container is sorted and swept into
nodes. Equal conversations are merged before, so copies don't weigh on a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Turns that a container may hold before it bursts.
CONTAINER_TURNS = 5_000
#: Inner heads up to this number are sent to every task (about 100 bytes each).
BROADCAST_HEADS = 50_000
_ID = 16  # bytes of a turn's id
_NODE = ("head binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows of one conversation key: their ids as text, how many, the first id."""
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        spans = list(zip(starts, [*starts[1:], len(keys)]))
        first = batch.take(pa.array(starts, pa.int64()))
        yield pa.RecordBatch.from_arrays([*first.columns, pa.array([e - s for s, e in spans], pa.int64()), pa.array([",".join(map(str, ids[s:e])) for s, e in spans], pa.string())],
                                         names=[*first.schema.names, "n", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each conversation key; the checksum runs on from row to row."""
    held, sha, count = None, None, 0

    def merged(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.string()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["conv_id", "turns", "words", "n", "ends"])

    for batch in batches:
        done = []
        for key, conv_id, turns, words, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if held and key == held[0]:
                sha.update(b"," + ids.encode())
                count += n
                continue
            if held:
                done.append((*held[1:], count, sha.hexdigest()))
            held, sha, count = (key, conv_id, turns, words), hashlib.sha256(ids.encode()), n
        if done:
            yield merged(done)
    if held:
        yield merged([(*held[1:], count, sha.hexdigest())])


def _distinct(conversations: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """Different conversations: their turn ids and word counts, how many there are, the smallest id, and a checksum of all ids."""
    part = lambda t, name: F.coalesce(t[name].cast("string"), F.lit(""))
    said = F.transform(F.coalesce(F.col(turns), F.array()), lambda t: F.struct(part(t, "role").alias("role"), part(t, "text").alias("text")))
    # The role's length keeps role and text apart.
    ids = F.transform("said", lambda t: F.md5(F.concat_ws(" ", F.length(t["role"]), t["role"], t["text"]).cast("binary")))
    coded = stored(conversations.select(F.col(conv_id).cast("long").alias("conv_id"), said.alias("said")).filter("conv_id IS NOT NULL").select(
        "conv_id", F.unhex(F.array_join(ids, "")).alias("turns"),
        F.transform("said", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+"))).alias("words")), "conversations")
    # Sorting by id within the key spreads a crowd of copies over tasks; what moves on is one row per batch of copies.
    spread = coded.select(F.unhex(F.md5("turns")).alias("key"), "conv_id", "turns", "words").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    runs = spread.mapInArrow(_runs, "key binary, conv_id long, turns binary, words array<int>, n long, ids string")
    return runs.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "conv_id long, turns binary, words array<int>, n long, ends string")


_NO_ENDS = hashlib.sha256().hexdigest()


def _sweep(rows: list[tuple]) -> list[list]:
    """Nodes of one container from its sorted conversations; the head comes first.

    A row holds: depth of the head, words of its last turn, the ids and word counts
    of the turns that follow, number of conversations, smallest id, checksum.
    """
    depth, last_words = rows[0][:2]
    nodes = [[depth, None, 0, None, 0, 0, 0, _NO_ENDS, last_words]]  # depth, parent, n_convs, conv_id, n_children, n_leaves, saved, ends, words
    path, before = [0], b""
    for _, _, turns, words, n, conv_id, ends in rows:
        shared, most = 0, min(len(turns), len(before)) // _ID
        while shared < most and turns[shared * _ID:(shared + 1) * _ID] == before[shared * _ID:(shared + 1) * _ID]:
            shared += 1
        del path[shared + 1:]
        for k in range(shared, len(turns) // _ID):
            nodes.append([depth + k + 1, path[-1], 0, None, 0, 0, 0, _NO_ENDS, words[k]])
            path.append(len(nodes) - 1)
        node = nodes[path[-1]]
        node[2], node[3], node[7] = n, conv_id, ends
        before = turns
    for node in reversed(nodes):  # children come after their parents
        node[5] = node[5] or 1
        node[6] += (node[2] - 1) * node[8]
        if node[1] is not None:
            above = nodes[node[1]]
            above[2] += node[2]
            above[3] = node[3] if above[3] is None else min(above[3], node[3])
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]
    return nodes


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose rows follow one another; only heads carry their own and their parent's key."""
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))

    out: list[tuple] = []

    def full() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[c.split()[0] for c in _NODE.split(", ")])
        out.clear()
        return batch

    for (head, parent), container in groupby(rows(), lambda r: r[:2]):
        nodes = _sweep([r[2:] for r in container])
        for k, (depth, above, n, conv_id, children, leaves, saved, ends, _) in enumerate(nodes):
            out.append((None if k else head, None if k else parent, conv_id, depth, nodes[above][3] if k else None, n, children, leaves, saved, ends))
        if len(out) >= 5000:
            yield full()
    if out:
        yield full()


def prefix_nodes(conversations: DataFrame, container_turns: int = CONTAINER_TURNS, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``conversations`` has one row each, with an array of turns that have a ``role``
    and a ``text``; null ones are empty, and so is a null array. Rows without an id
    are left out; a repeated row is a conversation of its own. An empty table has no
    nodes.

    Returns per node ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (below it or
    itself), ``saved_tokens`` (words that need not be read again when all shared
    turns from here on are read once) and ``ends_sha256`` (checksum of the sorted
    ids of the conversations that end here).
    """
    level = stored(_distinct(conversations, conv_id, turns).select(
        F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("last_words"),
        "turns", "words", "n", "conv_id", "ends"), "containers")
    small, burst = [], []
    while True:
        heads = stored(level.groupBy("head").agg(
            F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"),
            F.sum("n").alias("n_convs"), F.any_value("last_words").alias("last_words"),
            F.coalesce(F.max(F.when(F.length("turns") == 0, F.col("ends"))), F.lit(_NO_ENDS)).alias("ends_sha256"),
            F.sum(F.size("words") + 1).alias("held"), F.count("*").alias("rows"))
            .filter((F.col("held") > container_turns) & (F.col("rows") > 1)).drop("held", "rows"), "heads")
        number = heads.count()
        if not number:
            small.append(level)
            break
        keys = heads.select("head")
        keys = F.broadcast(keys) if number <= BROADCAST_HEADS else keys
        small.append(level.join(keys, "head", "left_anti"))
        burst.append((heads, number))
        following = F.expr(f"substring(turns, 1, {_ID})")
        level = stored(level.join(keys, "head", "left_semi").filter(F.length("turns") > 0).select(
            F.unhex(F.md5(F.concat("head", following))).alias("head"), F.col("head").alias("parent"), (F.col("depth") + 1).alias("depth"),
            F.col("words")[0].alias("last_words"), F.expr(f"substring(turns, {_ID + 1})").alias("turns"),
            F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("words"), "n", "conv_id", "ends"), "containers")
    nodes = stored(reduce(DataFrame.unionByName, small).select("head", "parent", "depth", "last_words", "turns", "words", "n", "conv_id", "ends")
                   .repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_swept, _NODE), "nodes")
    done = nodes.filter("head IS NULL OR parent IS NULL")
    tops = nodes.filter("parent IS NOT NULL")
    inner = None
    for depth in range(len(burst) - 1, -1, -1):  # what burst in round k has depth k
        heads, number = burst[depth]
        children = tops.filter(F.col("depth") == depth + 1)
        children = children if inner is None else children.unionByName(inner)
        below = children.groupBy(F.col("parent").alias("head")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        names = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        names = F.broadcast(names) if number <= BROADCAST_HEADS else names
        done = done.unionByName(children.drop("parent_conv_id").join(names, "parent"))
        inner = stored(heads.join(below, "head").select(
            "head", "parent", "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_words")).alias("saved_tokens"), "ends_sha256"), "inner")
    done = done if inner is None else done.unionByName(inner)
    return done.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
