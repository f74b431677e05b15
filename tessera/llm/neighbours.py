"""Approximate nearest neighbours by cross-polytope hashing.

A table turns every vector by a pseudo-rotation (three rounds of random signs and
a fast Hadamard transform) and files it under the signed axis that it is nearest
to. A query looks up several axes per table, nearest first, and what it finds
there is ranked by the exact inner product. Tables see directions only. A long
vector can have a large inner product from far off the query's direction, so
vectors are grouped into bands of similar length: those of a band with few vectors
are compared with every query, and in a fuller band the nearest also lie near in
direction. Equal vectors are searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.llm.meeting import in_blocks
from tessera.session import stored

#: Tables and axes per table that a query looks up: recall 0.98 on random directions of 64 dimensions, the hardest case.
TABLES = 6
PROBES = 24
#: Ratio of the lengths at the two ends of a band, and vectors from which a band is searched by direction.
BAND_RATIO = 1.25
BAND_ROWS = 1 << 10
BLOCK_ROWS = 1 << 12


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, size) / np.sqrt(size)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by the table's pseudo-rotation, padded to a power of two."""
    size = 1 << max(0, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        x = _hadamard(x * signs)
    return x


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` doubles; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return flat.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _filed(batches: Iterator[pa.RecordBatch], size: int, tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    """A row for every axis under which a point is filed or, if it is a query, looks; points of sparse bands and all queries meet under -1."""
    for batch in batches:
        for at in range(0, len(batch), 2048):
            part = batch.slice(at, 2048)
            point, query, sparse = _matrix(part.column(1), size), *(np.asarray(part.column(k)) for k in (2, 3))
            rows = [np.flatnonzero(sparse), np.flatnonzero(query)]
            keys, home = [np.full(len(r), -1) for r in rows], [np.full(len(r), own) for r, own in zip(rows, (False, True))]
            for table in range(tables):
                every = rotated(point, table)
                turned = every[~sparse]
                axis = np.abs(turned).argmax(axis=1)
                keys.append(2 * axis + (turned[np.arange(len(turned)), axis] < 0))
                rows.append(np.flatnonzero(~sparse))
                turned = every[query]
                both = np.stack([turned, -turned], axis=2).reshape(len(turned), 2 * turned.shape[1])
                near = np.argsort(-both, axis=1)[:, :probes]
                keys.append(near.ravel())
                rows.append(np.repeat(np.flatnonzero(query), near.shape[1]))
                home += [np.zeros(len(keys[-2]), bool), np.ones(len(keys[-1]), bool)]
                keys[-2:] = [k + table * both.shape[1] for k in keys[-2:]]
            rows = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(home)), part.column(0).take(rows),
                                              part.column(1).take(rows)], names=["axis", "home", "point", "vector"])


def _ranked(batches: Iterator[pa.RecordBatch], size: int, most: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best points of each block for each query in it; the last, perhaps unfinished block is held back."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        name = np.stack([held["axis"].to_numpy(), held["block"].to_numpy()])
        edges = np.flatnonzero((np.diff(name) != 0).any(axis=0)) + 1
        for s, e in zip([0, *edges[:-1]], edges):
            yield from _best(held.slice(s, e - s).combine_chunks(), size, most)
        if len(edges):
            held = held.slice(edges[-1])
    if held is not None and len(held):
        yield from _best(held.combine_chunks(), size, most)


def _best(block: pa.Table, size: int, most: int) -> Iterator[pa.RecordBatch]:
    home, point = block["home"].to_numpy(), block["point"].to_numpy()
    if not home.any() or home.all():
        return
    vector = _matrix(block["vector"].chunk(0), size)
    others = np.flatnonzero(~home)
    others = others[np.argsort(point[others])]
    asked, theirs, names = vector[home], vector[others], point[others]
    most = min(most, len(names))
    longest = np.sqrt((theirs * theirs).sum(axis=1).max())
    for at in range(0, len(asked), 512):
        query = asked[at:at + 512]
        rough = query @ theirs.T
        near = np.argpartition(-rough, most - 1, axis=1)[:, :most]
        score = (query[:, None, :] * theirs[near]).sum(axis=2)  # the same sum in every block
        # Where more points than these reach the last place, but for rounding, the smaller ids take it.
        last = np.take_along_axis(rough, near, axis=1).min(axis=1) - 1e-12 * longest * np.sqrt((query * query).sum(axis=1))
        for q in np.flatnonzero((rough >= last[:, None]).sum(axis=1) > most):
            tied = np.flatnonzero(rough[q] >= last[q])
            exact = (query[q] * theirs[tied]).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:most]  # points are in the order of their ids
            near[q], score[q] = tied[best], exact[best]
        flat = pa.StructArray.from_arrays([pa.array(-score.ravel()), pa.array(names[near].ravel())], names=["minus", "point"])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, most, dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays([pa.array(point[home][at:at + 512]), lists], names=["query", "near"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vector_id: str = "vec_id", vector: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest found vectors of each query: ``query_id, rank, vec_id, score``.

    ``queries`` holds ids of ``vectors`` in its one column. Nearest is the
    largest inner product, ties go to the smaller id, and a query's own id is
    never found. Ids are whole numbers. Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do null ids; shorter vectors
    count as ending in zeros; repeated rows count once. A query that finds fewer
    than ``k`` although there are more is compared with all vectors.
    """
    v = F.col("vector")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector")).filter(F.col("id").isNotNull() & v.isNotNull()).filter(good)
    asked = rows.join(queries.select(F.col(queries.columns[0]).cast("long").alias("id")).distinct(), "id", "left_semi")
    # Of equal vectors only the first k + 1 ids can be among the nearest; the first one names them all.
    first = (rows.distinct().withColumn("place", F.row_number().over(W.partitionBy("vector").orderBy("id"))).filter(F.col("place") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    points = stored(first.join(asked.select("vector").distinct().withColumn("query", F.lit(True)), "vector", "left")
                    .select("point", "vector", F.coalesce("query", F.lit(False)).alias("query"), "ids"), "points")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # Rounded lengths, so that equal ones are not parted by their last digits; a length too small for a double has none.
    band = F.coalesce(F.floor(F.round(F.log(length) / math.log(BAND_RATIO), 6) + 0.5), F.lit(-1 << 20))
    bands = points.groupBy(band.alias("band")).agg(F.count("*").alias("points"), F.max(F.size("vector")).alias("size")).collect()
    count, size = sum(b.points for b in bands), max((b["size"] for b in bands), default=0)
    sparse = band.isin([b.band for b in bands if b.points < BAND_ROWS])

    def search(rows: DataFrame, tables: int, probes: int) -> DataFrame:
        kind = dict(points.dtypes)["vector"]
        filed = rows.select("point", "vector", "query", sparse.alias("sparse")).mapInArrow(
            lambda b: _filed(b, size, tables, probes), f"axis long, home boolean, point long, vector {kind}")
        blocks = in_blocks(filed, "axis", "point", BLOCK_ROWS, least_others=1).select("axis", "block", "home", "point", "vector")
        found = blocks.mapInArrow(lambda b: _ranked(b, size, k + 1), "query long, near array<struct<minus: double, point: long>>")
        # A point found in several tables has the same score each time, so its copies lie side by side.
        found = found.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("all"))
        once = F.filter("all", lambda x, i: (i == 0) | (x["point"] != F.get("all", i - 1)["point"]))
        return found.select("query", F.slice(once, 1, k + 1).alias("near"))

    found = stored(search(points, tables, probes), "neighbours")
    enough = found.filter(F.size("near") >= min(k + 1, count))
    short = points.filter("query").join(enough.select(F.col("query").alias("point")), "point", "left_anti")
    if not short.isEmpty():
        again = points.drop("query").join(short.select("point", F.lit(True).alias("query")), "point", "left").withColumn("query", F.coalesce("query", F.lit(False)))
        found = enough.union(search(again, 1, 1 << 30))
    # From different vectors to ids, and from searched vectors to the queries that hold them.
    ids = (found.select("query", F.explode("near").alias("near")).join(points.select(F.col("point").alias("near_point"), "ids"), F.col("near.point") == F.col("near_point"))
           .select("query", F.explode(F.transform("ids", lambda i: F.struct(F.col("near.minus").alias("minus"), i.alias("id")))).alias("near"))
           .groupBy("query").agg(F.slice(F.sort_array(F.collect_list("near")), 1, k + 1).alias("near")))
    named = asked.distinct().join(points.select("vector", "point"), "vector").select("id", "point")
    return (named.join(ids, F.col("point") == F.col("query"))
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)).alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.minus")).alias("score")))
