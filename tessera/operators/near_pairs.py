"""Number of pairs of points closer than a distance, without listing the pairs.

Points are gathered in grid cells that know their count and their bounding box.
Two cells whose boxes lie wholly within the distance add the product of their
counts; two that lie wholly beyond it add nothing. Only pairs of cells that the
distance cuts through are looked at more closely: those with few points are
compared point by point, the others are split into smaller cells and judged
again. So the work follows the length of the border around each point and not the
number of points inside it.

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
from tessera.session import stable

#: Pairs of places that two cells may hold to be compared one by one.
COMPARED_PLACES = 10_000
#: Pairs that one task compares or makes, about.
TASK_PAIRS = 20_000_000
_SPLIT_BITS = 2  # each split cuts a cell into 4 x 4
_ALL_BITS = 12 * _SPLIT_BITS
# The coarsest cells are a little larger than the distance, so near points never lie two cells apart.
_SLACK = 1.001
_HALF_NEIGHBOURS = [(0, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]


def _cells(places: DataFrame, bits: int, name: str) -> DataFrame:
    """Occupied cells at one size, each as a struct."""
    at = F.shiftright("gx", bits).alias("cx"), F.shiftright("gy", bits).alias("cy")
    found = places.groupBy(*at).agg(
        F.sum("n").alias("n"), F.count("*").alias("places"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    return found.select(F.struct("cx", "cy", "n", "places", "x0", "x1", "y0", "y1").alias(name))


def _judged(pairs: DataFrame, near: Callable[[Column], Column], compared: int, last: bool) -> DataFrame:
    """Pairs of cells (``a``, ``b``, ``times``) that can hold near points, and whether to ``add``, ``compare`` or ``split`` them."""
    a, b, zero = F.col("a"), F.col("b"), F.lit(0.0)
    apart = [F.greatest(a[f"{c}0"] - b[f"{c}1"], b[f"{c}0"] - a[f"{c}1"], zero) for c in "xy"]
    across = [F.greatest(a[f"{c}1"] - b[f"{c}0"], b[f"{c}1"] - a[f"{c}0"]) for c in "xy"]
    few = F.lit(True) if last else a["places"] * b["places"] <= compared
    step = F.when(near(planar_distance(*across, zero, zero)), "add").when(few, "compare").otherwise("split")
    return pairs.where(near(planar_distance(*apart, zero, zero))).withColumn("step", step)


def _corners() -> list[Column]:
    """Grid position of both cells of a pair: acx, acy, bcx, bcy."""
    return [F.col(f"{s}.{c}").alias(f"{s}{c}") for s in "ab" for c in ("cx", "cy")]


def near_pair_count(points: DataFrame, d: float, inclusive: bool = False, compared_places: int = COMPARED_PLACES) -> DataFrame:
    """One row ``count``: ordered pairs (a, b) of ``points`` (``x, y``) closer than ``d``, a = b included.

    With ``inclusive``, pairs exactly ``d`` apart count too. Points at one place
    are merged first. Null and non-finite coordinates match nothing.
    """
    spark = points.sparkSession
    if math.isnan(d) or d < 0 or (d == 0 and not inclusive):
        return spark.range(1).select(F.lit(0).cast("bigint").alias("count"))
    fine = max(min(d, 1e300), 1e-12) * _SLACK / 2**_ALL_BITS
    finite = (F.abs("x") < math.inf) & (F.abs("y") < math.inf)
    places = stable(points.where(finite).groupBy("x", "y").agg(F.count("*").alias("n"))
                    .select("*", F.floor(F.col("x") / fine).alias("gx"), F.floor(F.col("y") / fine).alias("gy")))

    def near(distance: Column) -> Column:
        return distance <= d if inclusive else distance < d

    bits, found = _ALL_BITS, []
    around = F.inline(F.array(*(F.struct((F.col("a.cx") + i).alias("bx"), (F.col("a.cy") + j).alias("by")) for i, j in _HALF_NEIGHBOURS)))
    pairs = (_cells(places, bits, "a").select("a", around).join(_cells(places, bits, "b"), (F.col("bx") == F.col("b.cx")) & (F.col("by") == F.col("b.cy")))
             .select("a", "b", F.when((F.col("a.cx") == F.col("bx")) & (F.col("a.cy") == F.col("by")), 1).otherwise(2).alias("times")))
    while True:
        pairs = stable(_judged(pairs, near, compared_places, bits == 0))
        found.append(pairs.where("step = 'add'").select((F.col("times") * F.col("a.n") * F.col("b.n")).alias("pairs")))
        # A few pairs of cells can mean much work, so they are dealt out by what follows from them and not by their size.
        work = F.when(F.col("step") == "split", F.lit(float(4**(2 * _SPLIT_BITS)))).otherwise(F.col("a.places").cast("double") * F.col("b.places"))
        steps = {r.step: math.ceil(r.work / TASK_PAIRS) for r in pairs.groupBy("step").agg(F.sum(work).alias("work")).collect()}
        if "compare" in steps:
            close = pairs.where("step = 'compare'").select(*_corners(), "times").repartition(steps["compare"])
            p, q = (places.select(*(F.col(c).alias(f"{s}{c}") for c in ("x", "y", "n")), F.shiftright("gx", bits).alias(f"{cell}cx"),
                                  F.shiftright("gy", bits).alias(f"{cell}cy")) for s, cell in ("pa", "qb"))
            found.append(close.join(p, ["acx", "acy"]).join(q, ["bcx", "bcy"])
                         .where(near(planar_distance(F.col("px"), F.col("py"), F.col("qx"), F.col("qy"))))
                         .select((F.col("times") * F.col("pn") * F.col("qn")).alias("pairs")))
        if "split" not in steps:
            break
        bits -= _SPLIT_BITS
        split = pairs.where("step = 'split'").select(*_corners(), "times").repartition(steps["split"])

        def parts(side: str) -> DataFrame:
            inner = _cells(places, bits, side)
            return inner.select(side, *(F.shiftright(f"{side}.{c}", _SPLIT_BITS).alias(f"{side}{c}") for c in ("cx", "cy")))

        order = lambda side: F.struct(F.col(f"{side}.cx"), F.col(f"{side}.cy"))
        # A cell paired with itself meets each two of its parts twice; one of the two is kept and counts double.
        pairs = (split.join(parts("a"), ["acx", "acy"]).join(parts("b"), ["bcx", "bcy"]).where((F.col("times") == 2) | (order("a") <= order("b")))
                 .select("a", "b", F.when(order("a") == order("b"), 1).otherwise(2).alias("times")))
    return reduce(DataFrame.union, found).agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("count"))
