"""Spatial filters and joins over typed points and rectangles.

Spark has no spatial join, and a theta condition such as "rectangle contains
point" is planned as a nested loop over all pairs. These operators turn both
joins into equi-joins on grid cells, apply the exact predicate as a residual
filter, and never need ``distinct``: every qualifying pair meets in exactly
one cell.

Range join (rectangles × points)
    Each rectangle is given a grid *level*: the finest power-of-two multiple
    of the base cell size at which it touches at most ``max_cells`` cells, so a
    rectangle covering the whole area cannot explode into millions of rows.
    The rectangle is listed once per cell it touches at its level; each point
    is listed once per level in use (a handful), in the one cell holding it.
    Equi-join on (level, cx, cy).

Distance join (points × points, distance < d)
    Cells of side slightly over ``d``; the left point sits in its one cell,
    the right point is listed in the 3×3 block around its cell. Any pair
    closer than ``d`` shares exactly one (left cell, right listing). A cell
    holding too many left rows is split over salts (the right rows of that
    cell are repeated once per salt).

Scale: rectangles come from small fixed tables and are broadcast only after
their exploded size is counted against ``broadcast_max_rows``; beyond it the
join shuffles on the cell and points are first pre-aggregated per exact
coordinate, so a location holding a large share of all rows becomes one row.
Counting variants always pre-aggregate identical coordinates with a weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import contains, planar_distance
from tessera.operators.skew import salted_join

DEFAULT_MAX_CELLS = 64
DEFAULT_BROADCAST_MAX_ROWS = 500_000
# Cells a little larger than d keep floating-point rounding from splitting a pair
# across non-adjacent cells.
_CELL_SLACK = 1.0 + 1e-9


# -- single-shape filters ---------------------------------------------------------


def rect_of(x1: float, y1: float, x2: float, y2: float) -> tuple[float, float, float, float]:
    """Order two opposite corners into (x_min, y_min, x_max, y_max)."""
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def parse_rect_text(text: str) -> tuple[float, float, float, float]:
    """Read a ``x1,y1,x2,y2`` parameter (corners in any order); raises on malformed text."""
    parts = [p.strip() for p in text.split(",")]
    if len(parts) != 4:
        raise ValueError(f"rectangle needs four numbers: {text!r}")
    vals = [float(p) for p in parts]
    if not all(math.isfinite(v) for v in vals):
        raise ValueError(f"rectangle needs finite numbers: {text!r}")
    return rect_of(*vals)


def parse_point_text(text: str) -> tuple[float, float]:
    """Read a ``x,y`` parameter; raises on malformed text."""
    parts = [p.strip() for p in text.split(",")]
    if len(parts) != 2:
        raise ValueError(f"point needs two numbers: {text!r}")
    x, y = (float(p) for p in parts)
    if not (math.isfinite(x) and math.isfinite(y)):
        raise ValueError(f"point needs finite numbers: {text!r}")
    return x, y


def points_in_rect(points: DataFrame, rect: tuple[float, float, float, float]) -> DataFrame:
    """Points inside a closed rectangle (edges included)."""
    x_min, y_min, x_max, y_max = rect
    return points.where(F.col("x").between(x_min, x_max) & F.col("y").between(y_min, y_max))


def points_within(points: DataFrame, centre: tuple[float, float], d: float) -> DataFrame:
    """Points strictly closer than ``d`` to ``centre``; a bounding box filter runs first."""
    if not d > 0:
        return points.where(F.lit(False))
    cx, cy = centre
    box = F.col("x").between(cx - d, cx + d) & F.col("y").between(cy - d, cy + d)
    dist = planar_distance(F.col("x"), F.col("y"), F.lit(cx), F.lit(cy))
    return points.where(box & ~F.isnan(dist) & (dist < d))


# -- range join -----------------------------------------------------------------------


def _level_size(cell: float, level: Column | int) -> Column:
    return F.lit(cell) * F.pow(F.lit(2.0), level)


def default_cell_size(rects: DataFrame) -> float:
    """Median longer side of the rectangles (a small aggregate over a small table)."""
    side = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    row = rects.agg(F.percentile_approx(side, 0.5).alias("m")).first()
    m = row["m"] if row is not None else None
    return float(m) if m is not None and m > 0 else 0.01


def assign_levels(rects: DataFrame, cell: float, max_cells: int = DEFAULT_MAX_CELLS) -> DataFrame:
    """Add ``_lvl``: the finest level whose cells number at most ``max_cells`` for the rectangle.

    With ``m = floor(sqrt(max_cells))`` cells per axis, a side of length L
    touches at most ``L / s + 2`` cells, so ``L <= s·(m − 2)`` is enough.
    """
    per_axis = max(int(math.isqrt(max_cells)), 3)
    reach = cell * (per_axis - 2)
    longest = F.greatest(F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min"))
    lvl = F.when(longest <= reach, F.lit(0)).otherwise(
        F.ceil(F.log2(longest / F.lit(reach))).cast("int")
    )
    return rects.withColumn("_lvl", F.greatest(lvl, F.lit(0)))


def explode_rect_cells(rects: DataFrame, cell: float) -> DataFrame:
    """List each rectangle once per cell (at its level) that it touches: ``_cx``, ``_cy``."""
    s = _level_size(cell, F.col("_lvl"))
    return rects.withColumn(
        "_cx", F.explode(F.sequence(F.floor(F.col("x_min") / s), F.floor(F.col("x_max") / s)))
    ).withColumn(
        "_cy", F.explode(F.sequence(F.floor(F.col("y_min") / s), F.floor(F.col("y_max") / s)))
    )


def explode_point_cells(points: DataFrame, cell: float, levels: list[int]) -> DataFrame:
    """List each point once per level in ``levels``, in the cell holding it."""
    entries = []
    for lvl in levels:
        s = cell * (2.0 ** lvl)
        entries.append(
            F.struct(
                F.lit(lvl).alias("_lvl"),
                F.floor(F.col("x") / F.lit(s)).alias("_cx"),
                F.floor(F.col("y") / F.lit(s)).alias("_cy"),
            )
        )
    return points.select("*", F.inline(F.array(*entries)))


def range_join(
    rects: DataFrame,
    points: DataFrame,
    cell: float | None = None,
    max_cells: int = DEFAULT_MAX_CELLS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_rows: int | None = None,
) -> DataFrame:
    """All (rectangle, point) pairs with the point inside the closed rectangle.

    ``rects`` needs ``x_min, y_min, x_max, y_max``; ``points`` needs ``x, y``.
    Other columns of both sides are carried through (names must not clash).
    Each qualifying pair appears exactly once. When the rectangle listing is
    too large to broadcast, cells holding more than ``hot_rows`` points are
    split over salts.
    """
    index = index_rects(rects, rects.columns, cell, max_cells, broadcast_max_rows)
    if not index.levels:
        return _empty_pairs(rects, points)
    pts = explode_point_cells(points, index.cell, index.levels)
    keys = ["_lvl", "_cx", "_cy"]
    if index.broadcast:
        joined = pts.join(F.broadcast(index.cells), keys)
    else:
        joined = salted_join(pts, index.cells, keys, hot_rows)
    cond = contains(F.col("x_min"), F.col("y_min"), F.col("x_max"), F.col("y_max"), F.col("x"), F.col("y"))
    return joined.where(cond).drop("_lvl", "_cx", "_cy")


def _empty_pairs(rects: DataFrame, points: DataFrame) -> DataFrame:
    """An empty result with the columns of ``points`` then ``rects``."""
    nulls = [F.lit(None).cast(t).alias(n) for n, t in rects.dtypes]
    return points.select("*", *nulls).where(F.lit(False))


@dataclass(frozen=True)
class RectIndex:
    """Rectangles listed per grid cell, ready to join with points (see :func:`index_rects`)."""

    cells: DataFrame
    levels: list[int]
    cell: float
    broadcast: bool


def index_rects(
    rects: DataFrame,
    keep_cols: list[str],
    cell: float | None = None,
    max_cells: int = DEFAULT_MAX_CELLS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> RectIndex:
    """List each rectangle (with ``keep_cols``) once per cell it touches at its level.

    The listing is counted once against ``broadcast_max_rows`` to decide
    whether joins may broadcast it.
    """
    cell = cell or default_cell_size(rects)
    keep = list(dict.fromkeys(keep_cols + ["x_min", "y_min", "x_max", "y_max"]))
    cells = explode_rect_cells(assign_levels(rects.select(*keep), cell, max_cells), cell)
    summary = cells.agg(F.collect_set("_lvl").alias("levels"), F.count(F.lit(1)).alias("rows")).first()
    levels = sorted(summary["levels"])
    return RectIndex(cells, levels, cell, bool(levels) and summary["rows"] <= broadcast_max_rows)


def count_in_rects(
    points: DataFrame,
    index: RectIndex,
    group_cols: list[str],
    count_name: str = "count",
    point_cols: list[str] | None = None,
    pre_aggregate: bool = True,
    hot_rows: int | None = None,
) -> DataFrame:
    """Contained (rectangle, point) pairs counted per rectangle group and point columns.

    With a broadcast index the join is map-side and the points are never
    shuffled before the partial aggregate. Otherwise (and if
    ``pre_aggregate``) points with identical coordinates and point columns
    are merged into one weighted row before the shuffle, so one location
    holding a large share of the rows becomes a single row, and cells still
    holding more than ``hot_rows`` rows are split over salts.
    """
    point_cols = point_cols or []
    out_cols = group_cols + point_cols
    cond = contains(F.col("x_min"), F.col("y_min"), F.col("x_max"), F.col("y_max"), F.col("x"), F.col("y"))
    keys = ["_lvl", "_cx", "_cy"]
    if index.broadcast:
        pts = explode_point_cells(points.select("x", "y", *point_cols), index.cell, index.levels)
        joined = pts.join(F.broadcast(index.cells), keys).where(cond)
        return joined.groupBy(*out_cols).agg(F.count(F.lit(1)).alias(count_name))
    if not pre_aggregate:
        pts = explode_point_cells(points.select("x", "y", *point_cols), index.cell, index.levels)
        joined = salted_join(pts, index.cells, keys, hot_rows).where(cond)
        return joined.groupBy(*out_cols).agg(F.count(F.lit(1)).alias(count_name))
    weighted = points.groupBy("x", "y", *point_cols).agg(F.count(F.lit(1)).alias("_w"))
    pts = explode_point_cells(weighted, index.cell, index.levels)
    joined = salted_join(pts, index.cells, keys, hot_rows).where(cond)
    return joined.groupBy(*out_cols).agg(F.sum("_w").cast("bigint").alias(count_name))


def range_join_counts(
    rects: DataFrame,
    points: DataFrame,
    group_cols: list[str],
    count_name: str = "count",
    point_cols: list[str] | None = None,
    cell: float | None = None,
    max_cells: int = DEFAULT_MAX_CELLS,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Contained (rectangle, point) pairs counted per rectangle group and optional point columns.

    ``group_cols`` are rectangle columns, ``point_cols`` point columns (such as
    a pickup day). See :func:`count_in_rects` for the join strategy.
    """
    point_cols = point_cols or []
    index = index_rects(rects, group_cols, cell, max_cells, broadcast_max_rows)
    if not index.levels:
        return _empty_counts(rects, points, group_cols, point_cols, count_name)
    return count_in_rects(points, index, group_cols, count_name, point_cols, hot_rows=hot_rows)


def _empty_counts(rects, points, group_cols, point_cols, count_name) -> DataFrame:
    types = dict(rects.dtypes)
    types.update({c: t for c, t in points.dtypes if c in point_cols})
    cols = [F.lit(None).cast(types[c]).alias(c) for c in group_cols + point_cols]
    return rects.select(*cols, F.lit(0).cast("bigint").alias(count_name)).where(F.lit(False))


# -- distance join ---------------------------------------------------------------------

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _home_cell(points: DataFrame, size: float) -> DataFrame:
    return points.withColumn("_cx", F.floor(F.col("x") / F.lit(size))).withColumn(
        "_cy", F.floor(F.col("y") / F.lit(size))
    )


def _neighbour_cells(points: DataFrame, size: float) -> DataFrame:
    cx = F.floor(F.col("x") / F.lit(size))
    cy = F.floor(F.col("y") / F.lit(size))
    entries = [F.struct((cx + dx).alias("_cx"), (cy + dy).alias("_cy")) for dx, dy in _NEIGHBOURS]
    return points.select("*", F.inline(F.array(*entries)))


def distance_join(left: DataFrame, right: DataFrame, d: float, inclusive: bool = False,
                  hot_cell_rows: int | None = None) -> DataFrame:
    """All ordered pairs (left, right) closer than ``d`` (``<= d`` if ``inclusive``).

    Both sides need ``x, y``; their other columns must not clash. The output
    adds ``distance``. NaN distances never match and ``d <= 0`` yields nothing
    (with ``inclusive``, ``d == 0`` pairs identical points).

    Hot cells are split as :func:`tessera.operators.skew.salted_join` does.
    """
    if d < 0 or (d == 0 and not inclusive) or math.isnan(d):
        return _renamed_pairs(left, right).withColumn("distance", F.lit(None).cast("double")).where(F.lit(False))
    size = max(d, 1e-12) * _CELL_SLACK
    a = _home_cell(left, size).withColumnRenamed("x", "ax").withColumnRenamed("y", "ay")
    b = _neighbour_cells(right, size).withColumnRenamed("x", "bx").withColumnRenamed("y", "by")
    dist = planar_distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    test = dist <= d if inclusive else dist < d
    joined = salted_join(a, b, ["_cx", "_cy"], hot_cell_rows).withColumn("distance", dist)
    return joined.where(~F.isnan(F.col("distance")) & test).drop("_cx", "_cy")


def _renamed_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """An empty pair result: left columns (x, y as ax, ay), then right columns (bx, by)."""
    a = left.withColumnRenamed("x", "ax").withColumnRenamed("y", "ay")
    b = right.withColumnRenamed("x", "bx").withColumnRenamed("y", "by")
    nulls = [F.lit(None).cast(t).alias(n) for n, t in b.dtypes]
    return a.select("*", *nulls).where(F.lit(False))
