"""Density-based clusters of points in the plane, without comparing all pairs.

Points are gathered in grid cells that know their count and their bounding box.
Most questions are settled for whole cells at once: how many points are surely
near, and which cells surely belong together. Cells that remain open are split
into smaller ones as long as comparing their points would cost more than a fixed
number of comparisons a place, so the work does not grow with the square of the density.

Box distances are computed by the same operations as point distances, and these
round monotonically, so a judgement on boxes holds exactly for their points.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import planar_distance
from tessera.operators.components import components
from tessera.session import stable

#: Comparisons for each place, on average, up to which open cells are compared instead of split.
COMPARED_PER_PLACE = 200
_SPLITS = 12


def _cell_size(d: float) -> float:
    """A power of two, so that positions divide by it exactly, for which touching cells lie within ``d`` as a whole."""
    return 2.0 ** math.floor(math.log2(d / math.sqrt(8)))


def _at(x: str, size: float) -> Column:
    """Number of the cell that holds a coordinate; beyond 2^52 every number is whole already."""
    q = F.col(x) / size
    return F.when(F.abs(q) < 2.0**52, F.floor(q).cast("double")).otherwise(q)


def _cells(places: DataFrame, size: float, name: str) -> DataFrame:
    """Occupied cells of one size, each as a struct."""
    found = places.groupBy(_at("x", size).alias("cx"), _at("y", size).alias("cy")).agg(
        F.sum("n").alias("n"), F.count("*").alias("places"), F.min("first").alias("first"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    return found.select(F.struct(*found.columns).alias(name))


def _low(a: Column, b: Column) -> Column:
    """Least distance that points of two boxes can have."""
    return planar_distance(*(F.greatest(a[f"{c}0"] - b[f"{c}1"], b[f"{c}0"] - a[f"{c}1"], F.lit(0.0)) for c in "xy"), F.lit(0.0), F.lit(0.0))


def _high(a: Column, b: Column) -> Column:
    """Largest distance that points of two boxes can have."""
    return planar_distance(*(F.greatest(a[f"{c}1"] - b[f"{c}0"], b[f"{c}1"] - a[f"{c}0"]) for c in "xy"), F.lit(0.0), F.lit(0.0))


def _neighbours(left: DataFrame, right: DataFrame, d: float) -> DataFrame:
    """Pairs of cells ``a`` and ``b`` that can hold points closer than ``d``, a cell and itself included."""
    size = _cell_size(d)
    reach = math.floor(d / size) + 1
    along = lambda c: F.explode(F.array_distinct(F.transform(F.sequence(F.lit(-reach), F.lit(reach)), lambda i: F.col(f"a.{c}") + i))).alias(c)
    around = _cells(left, size, "a").select("a", along("cx")).select("a", "cx", along("cy"))
    return (around.join(_cells(right, size, "b"), (F.col("cx") == F.col("b.cx")) & (F.col("cy") == F.col("b.cy")))
            .select("a", "b").where(_low(F.col("a"), F.col("b")) < d))


def _narrowed(left: DataFrame, right: DataFrame, d: float, judge: Callable[[DataFrame], DataFrame], per_place: int) -> tuple[list[DataFrame], DataFrame]:
    """Places of ``left`` that ``judge`` settles by their cell, and the near pairs of places (``p``, ``q``) that the others need.

    ``judge`` gets every cell ``a`` with what it has gathered (``base``) and the cells
    ``near`` it (``b``, ``low``, ``high``). It returns these with fewer cells, and
    ``settled`` for those whose places are done; a cell left with none is dropped.
    """
    size, limit, settled = _cell_size(d), per_place * left.count(), []
    pairs = _neighbours(left, right, d).withColumn("base", F.lit(0).cast("bigint"))
    for depth in range(_SPLITS + 1):
        a, b = F.col("a"), F.col("b")
        around = pairs.groupBy("a").agg(F.first("base").alias("base"), F.collect_list(F.struct("b", _low(a, b).alias("low"), _high(a, b).alias("high"))).alias("near"))
        judged = stable(judge(around).where("settled or size(near) > 0"))
        keyed = left.withColumn("cx", _at("x", size)).withColumn("cy", _at("y", size))
        settled.append(keyed.join(judged.where("settled").select("a.cx", "a.cy"), ["cx", "cy"], "left_semi").drop("cx", "cy"))
        left_open = judged.where("not settled").select("a", "base", F.explode("near").alias("to")).select("a", "base", "to.b")
        work = left_open.agg(F.sum(F.col("a.places").cast("double") * F.col("b.places"))).first()[0] or 0
        ends = left_open.select(F.struct("a.cx", "a.cy").alias("ca"), F.struct("b.cx", "b.cy").alias("cb"), "base")
        if work <= limit or depth == _SPLITS:
            break
        size /= 2
        inner = lambda places, name: _cells(places, size, name).withColumn(
            f"c{name}", F.struct(_at(f"{name}.x0", 2 * size).alias("cx"), _at(f"{name}.y0", 2 * size).alias("cy")))
        pairs = ends.join(inner(left, "a"), "ca").join(inner(right, "b"), "cb").select("a", "b", "base")
    p, q = (places.select(F.struct(*places.columns).alias(name), F.struct(_at("x", size).alias("cx"), _at("y", size).alias("cy")).alias(cell))
            for places, name, cell in ((left, "p", "ca"), (right, "q", "cb")))
    distance = planar_distance(F.col("p.x"), F.col("p.y"), F.col("q.x"), F.col("q.y"))
    return settled, ends.join(p, "ca").join(q, "cb").select("p", "q", "base", distance.alias("distance")).where(F.col("distance") < d)


def _core(places: DataFrame, d: float, min_points: int, per_place: int) -> DataFrame:
    """Places with at least ``min_points`` points closer than ``d``, their own included."""
    total = lambda cells: F.aggregate(cells, F.lit(0).cast("bigint"), lambda n, c: n + c["b"]["n"])

    def judge(around: DataFrame) -> DataFrame:
        sure, open_ = F.filter("near", lambda c: c["high"] < d), F.filter("near", lambda c: (c["low"] < d) & ~(c["high"] < d))
        counted = around.select("a", (F.col("base") + total(sure)).alias("base"), open_.alias("near"))
        return (counted.withColumn("settled", F.col("base") >= min_points)
                .where(F.col("settled") | (F.col("base") + total(F.col("near")) >= min_points)))

    settled, compared = _narrowed(places, places, d, judge, per_place)
    enough = compared.groupBy("p").agg((F.first("base") + F.sum("q.n")).alias("around")).where(F.col("around") >= min_points).select("p.*")
    return stable(reduce(DataFrame.unionByName, settled, enough))


def _joined(core: DataFrame, d: float) -> DataFrame:
    """Core places with their ``cluster``: the least point_id that near core places lead to."""
    size = _cell_size(d)
    a, b = F.col("a"), F.col("b")
    pairs = stable(_neighbours(core, core, d).where(a["first"] < b["first"]).withColumn("sure", _high(a, b) < d))
    roots = components(pairs.where("sure").select(a["first"].alias("one"), b["first"].alias("other")))
    root = lambda name: roots.select(F.col("node").alias(f"{name}_node"), F.col("root").alias(f"{name}_root"))
    # Cells that the distance cuts through matter only where they would join two clusters.
    apart = (pairs.where("not sure").join(root("a"), a["first"] == F.col("a_node"), "left").join(root("b"), b["first"] == F.col("b_node"), "left")
             .select("a", "b", F.coalesce("a_root", a["first"]).alias("a_root"), F.coalesce("b_root", b["first"]).alias("b_root")).where("a_root <> b_root"))
    spot = lambda name: core.select(F.struct(F.col("x").alias("x0"), F.col("x").alias("x1"), F.col("y").alias("y0"), F.col("y").alias("y1")).alias(name),
                                    _at("x", size).alias(f"{name}x"), _at("y", size).alias(f"{name}y"))
    p, q = F.col("p"), F.col("q")
    bridges = (apart.join(spot("p"), (F.col("px") == a["cx"]) & (F.col("py") == a["cy"])).where(_low(p, b) < d)
               .join(spot("q"), (F.col("qx") == b["cx"]) & (F.col("qy") == b["cy"])).where(_low(q, a) < d).where(_low(p, q) < d)
               .select("a_root", "b_root").distinct())
    merged = components(bridges).select(F.col("node").alias("root"), F.col("root").alias("cluster"))
    cells = (_cells(core, size, "a").join(root("a"), a["first"] == F.col("a_node"), "left")
             .select("a.cx", "a.cy", F.coalesce("a_root", a["first"]).alias("root")).join(merged, "root", "left")
             .select("cx", "cy", F.coalesce("cluster", "root").alias("cluster")))
    return stable(core.withColumn("cx", _at("x", size)).withColumn("cy", _at("y", size)).join(cells, ["cx", "cy"]).drop("cx", "cy"))


def density_clusters(points: DataFrame, d: float, min_points: int, compared_per_place: int = COMPARED_PER_PLACE) -> DataFrame:
    """Cluster of every point: ``point_id, cluster, core``.

    A point is core when at least ``min_points`` points lie closer than ``d``, itself and others
    at its place included. Chains of near core points form a cluster, named by its
    smallest core point_id. Other points join the cluster of their closest core
    point closer than ``d`` (of equally close ones, that with the smaller point_id); without one, ``cluster`` is null.
    Every row of ``points`` (``point_id, x, y``) gives one row, but for null and non-finite coordinates.
    """
    if not 0 < d < math.inf:
        raise ValueError("the distance must be positive and finite")
    finite = (F.abs("x") < math.inf) & (F.abs("y") < math.inf)
    points = points.where(finite).select("point_id", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
    places = stable(points.groupBy("x", "y").agg(F.count("*").alias("n"), F.min("point_id").alias("first")))
    core = _joined(_core(places, d, min_points, compared_per_place), d)

    def closest(around: DataFrame) -> DataFrame:
        within = F.array_min(F.transform("near", lambda c: c["high"]))
        kept = around.withColumn("within", within).withColumn("near", F.filter("near", lambda c: (c["low"] < d) & (c["low"] <= F.col("within"))))
        return kept.select("a", "base", "near", F.lit(False).alias("settled"))

    others = stable(places.join(core, ["x", "y"], "left_anti"))
    _, compared = _narrowed(others, core, d, closest, compared_per_place)
    joined = (compared.groupBy("p.x", "p.y").agg(F.min(F.struct("distance", "q.first", "q.cluster")).alias("best"))
              .select("x", "y", "best.cluster", F.lit(False).alias("core")))
    found = core.select("x", "y", "cluster", F.lit(True).alias("core")).unionByName(joined)
    return points.join(found, ["x", "y"], "left").select("point_id", "cluster", F.coalesce("core", F.lit(False)).alias("core"))
