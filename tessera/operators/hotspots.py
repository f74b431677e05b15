"""Hot-zone counts and space-time hot-cell ranking (Getis-Ord Gi*).

Plan shape for hot cells, chosen so the only pass over the trips is one scan
with a map-side partial aggregate:

1. parse, bin and keep in-grid pickups; ``groupBy(x, y, z).count()``. The
   shuffle carries at most one partial row per cell per map task, so a
   location holding a third of all rows costs nothing extra;
2. everything after works on at most one row per grid cell (the grid is a
   fixed parameter, 102,951 cells by default), however large the input:
   block sums are taken one axis after the other, the dense
   grid is generated with ``range`` and left-joined, and the grid moments are
   a one-row aggregate attached as a scalar subquery.

Work is linear in trips plus cells; no join pairs cells with cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID, CellGrid, gi_star
from tessera.operators.spatial import range_join_counts
from tessera.session import stable


# -- binning and counts --------------------------------------------------------------


def trip_cells(trips: DataFrame, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """Cell of each loaded trip: trip_id, x_cell, y_cell, z_cell, in_grid.

    ``trips`` are loaded trips (``x``, ``y``, ``pickup_ts``).
    """
    xc = grid.coordinate_cell(F.col("x"))
    yc = grid.coordinate_cell(F.col("y"))
    zc = grid.time_cell(F.col("pickup_ts"))
    binned = trips.select("trip_id", xc.alias("x_cell"), yc.alias("y_cell"), zc.alias("z_cell"))
    return binned.withColumn("in_grid", grid.in_grid(F.col("x_cell"), F.col("y_cell"), F.col("z_cell")))


def cell_counts(trips: DataFrame, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """Pickups per occupied grid cell: x, y, z, c. Out-of-grid rows are dropped first."""
    cells = trip_cells(trips, grid).where(F.col("in_grid"))
    return cells.groupBy(
        F.col("x_cell").alias("x"), F.col("y_cell").alias("y"), F.col("z_cell").alias("z")
    ).agg(F.count(F.lit(1)).alias("c"))


def grid_moments(counts: DataFrame, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """One row: n (all grid cells), total, mean and population deviation s over all n cells.

    Empty cells count as 0, so the sums over occupied cells are divided by n.
    """
    n = float(grid.n)
    agg = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col("c").cast("double") * F.col("c")), F.lit(0.0)).alias("_sq"),
    )
    mean = F.col("total") / F.lit(n)
    return agg.select(
        F.lit(grid.n).cast("bigint").alias("n"),
        "total",
        mean.alias("mean"),
        F.sqrt(F.col("_sq") / F.lit(n) - mean * mean).alias("s"),
    )


def _block_sums(counts: DataFrame, grid: CellGrid) -> DataFrame:
    """x, y, z, s (block sum) and c (the cell's own count) for cells whose block holds a count.

    A block is summed one axis after the other: each step sends a sum to three
    cells, so a count is sent nine times and not to all 27 cells of its block.
    """
    sums = counts.select("x", "y", "z", F.col("c").alias("s"), "c")
    for axis, lo, hi in (("x", grid.x_lo, grid.x_hi), ("y", grid.y_lo, grid.y_hi), ("z", grid.z_lo, grid.z_hi)):
        targets = F.array(*(
            F.struct((F.col(axis) + step).alias("_to"), (F.lit(0).cast("bigint") if step else F.col("c")).alias("_own")) for step in (-1, 0, 1)))
        spread = sums.select(*(a for a in "xyz" if a != axis), "s", F.inline(targets)).where(F.col("_to").between(lo, hi))
        sums = spread.withColumnRenamed("_to", axis).groupBy("x", "y", "z").agg(
            F.sum("s").cast("bigint").alias("s"), F.sum("_own").cast("bigint").alias("c"))
    return sums


def neighbourhood_sums(counts: DataFrame, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """Block sums: x, y, z, s (sum of c over the block) and w (cells in the block).

    One row per grid cell whose block holds at least one count.
    """
    sums = _block_sums(counts, grid).select("x", "y", "z", "s")
    return sums.withColumn("w", grid.block_size(F.col("x"), F.col("y"), F.col("z")))


def cell_scores(counts: DataFrame, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """Gi* score for every grid cell: x, y, z, c, s, w, score.

    One aggregate spreads every count over its block and also keeps each
    cell's own count (an occupied cell is always in its own block). The dense
    grid comes from ``range`` (its size is fixed by the grid, not the data)
    and is left-joined once. The moments are one row, attached as a scalar
    subquery rather than a join. Pass counts that are cheap to read twice
    (for example checkpointed), since the subquery reads them too.
    """
    spark = counts.sparkSession
    sums = _block_sums(counts, grid)
    stats = grid_moments(counts, grid).select(F.struct("mean", "s").alias("m")).scalar()
    joined = grid.dense(spark).join(sums, ["x", "y", "z"], "left")
    w = grid.block_size(F.col("x"), F.col("y"), F.col("z"))
    scored = joined.select(
        "x",
        "y",
        "z",
        F.coalesce(F.col("c"), F.lit(0)).cast("bigint").alias("c"),
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("s"),
        w.alias("w"),
    )
    return scored.withColumn(
        "score",
        gi_star(F.col("s").cast("double"), F.col("w"), F.lit(grid.n), stats.getField("mean"), stats.getField("s")),
    )


def rank_cells(scores: DataFrame, k: int) -> DataFrame:
    """The first ``k`` cells: rank (from 1), x, y, z, score.

    Order: score descending compared after rounding to 6 places, NULL scores
    last, ties by x, y, z ascending. Planned as a distributed top-k
    (``TakeOrderedAndProject``); only ``k`` rows reach the ranking window.
    """
    order = [F.round("score", 6).desc_nulls_last(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]
    top = scores.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "x", "y", "z", "score")


def hot_cells(trips: DataFrame, k: int = 50, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """The ``k`` hottest grid cells of loaded trips by Gi* score.

    The per-cell counts (at most one row per grid cell) are checkpointed, so
    the single pass over the trips is never repeated by the later steps.
    """
    return rank_cells(cell_scores(stable(cell_counts(trips, grid)), grid), k)


def demand_trends(scores: DataFrame, hot: float = 1.96) -> DataFrame:
    """How demand develops at each location of the grid: x, y, hot_days, rises, trend, pattern.

    ``scores`` has a score per cell and day (``z``), as :func:`cell_scores` gives
    them; they are compared after rounding to 6 decimals. ``rises`` counts the day
    pairs whose later score is greater, less those whose later score is smaller, and
    ``trend`` is the Mann-Kendall statistic of it. A location's days are bounded by
    the grid's time axis, so each fits in one row.
    """
    days = scores.groupBy("x", "y").agg(F.array_sort(F.collect_list(F.struct("z", F.coalesce(F.round("score", 6), F.lit(-math.inf)).alias("score")))).alias("d"))
    days = days.select("x", "y", F.transform("d", lambda d: d["score"]).alias("d"))
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    later = lambda v, i: total(F.transform(F.slice("d", i + 2, F.size("d")), lambda w: F.when(w > v, 1).when(w < v, -1).otherwise(0)))
    equal = lambda v: F.size(F.filter("d", lambda w: w == v)).cast("bigint")
    # A group of t equal scores adds t (t - 1) (2 t + 5), here one share for each of its members.
    ties = total(F.transform("d", lambda v: (equal(v) - 1) * (2 * equal(v) + 5)))
    n = F.size("d")
    found = days.select("x", "y", F.size(F.filter("d", lambda v: v >= hot)).alias("hot_days"), total(F.transform("d", later)).cast("int").alias("rises"),
                        F.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18.0).alias("dev"))
    found = found.withColumn("trend", F.when(F.col("rises") == 0, 0.0).otherwise((F.col("rises") - F.signum("rises")) / F.col("dev")))
    pattern = F.when(F.col("hot_days") == 0, "none").when(F.col("trend") >= hot, "growing").when(F.col("trend") <= -hot, "cooling").otherwise("steady")
    return found.select("x", "y", "hot_days", "rises", "trend", pattern.alias("pattern"))


# -- hot zones --------------------------------------------------------------------------


def hot_zones(zones: DataFrame, points: DataFrame, **join_options) -> DataFrame:
    """Contained pickups per rectangle text: rectangle, count, in ascending binary order.

    ``zones`` are loaded rectangles (``rect`` text plus ordered corners);
    ``points`` are pickups with ``x, y``. Each (zone row, point) pair counts
    once, so a text listed under two zone ids counts each point twice;
    rectangles without points are absent.
    """
    counts = range_join_counts(zones, points, ["rect"], "count", **join_options)
    return counts.select(F.col("rect").alias("rectangle"), "count").orderBy("rectangle")


def hot_zone_daily_counts(zones: DataFrame, trips: DataFrame, **join_options) -> DataFrame:
    """Pickups per zone and pickup date: zone_id, rect, day, pickups.

    ``trips`` are loaded trips (valid time and point).
    """
    points = trips.select("x", "y", F.to_date("pickup_ts").alias("day"))
    return range_join_counts(
        zones, points, ["zone_id", "rect"], "pickups", point_cols=["day"], **join_options
    ).select("zone_id", "rect", "day", "pickups")


def daily_top_zones(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest zones of each pickup date: day, rank, zone_id, rect, pickups.

    ``daily`` is the output of :func:`hot_zone_daily_counts`. Ties are broken
    by zone_id. The ranking window is partitioned by day, so each window
    group holds at most one row per zone, a size fixed by the zone table.
    """
    w = Window.partitionBy("day").orderBy(F.col("pickups").desc(), F.col("zone_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "zone_id", "rect", "pickups")


# -- reproduction of the original hot-cell ranking -----------------------------------------


def legacy_hot_cells(trips: DataFrame, k: int = 50, grid: CellGrid = DEFAULT_GRID) -> DataFrame:
    """Hot cells as the original version of this analysis computed them, quirks included.

    - the candidate cells form a cube that uses the x extent on every axis:
      x in [x_lo, x_hi], y in [y_lo, y_lo + nx − 1], z in [z_lo, z_lo + nx − 1];
    - events are never restricted to the grid, so out-of-grid pickups enter
      the totals and the block sums of cells next to them;
    - n, the mean and the deviation use the declared grid size;
    - the block size counts how many axes sit on a declared bound
      (27, 18, 12 or 8), even for cube cells outside the declared grid.

    Only the tie order is fixed (x, y, z ascending after the score), which the
    original left undefined. Output: rank, x, y, z, score of the first ``k``.
    """
    spark = trips.sparkSession
    binned = trips.select(
        grid.coordinate_cell(F.col("x")).alias("x"),
        grid.coordinate_cell(F.col("y")).alias("y"),
        grid.time_cell(F.col("pickup_ts")).alias("z"),
    )
    counts = stable(binned.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("c")))
    cube = CellGrid(
        x_lo=grid.x_lo, x_hi=grid.x_hi,
        y_lo=grid.y_lo, y_hi=grid.y_lo + grid.nx - 1,
        z_lo=grid.z_lo, z_hi=grid.z_lo + grid.nx - 1,
        step=grid.step, time_axis=grid.time_axis,
    )
    sums = _block_sums(counts, cube).select("x", "y", "z", "s")
    n = float(grid.n)
    agg = counts.agg(F.sum("c").alias("t"), F.sum(F.col("c").cast("double") * F.col("c")).alias("q"))
    mean = F.col("t") / F.lit(n)
    stats = agg.select(
        F.struct(mean.alias("mean"), F.sqrt(F.col("q") / F.lit(n) - mean * mean).alias("s")).alias("m")
    ).scalar()

    def on_bound(v, lo, hi):
        return F.when((v == lo) | (v == hi), 1).otherwise(0)

    edges = (
        on_bound(F.col("x"), grid.x_lo, grid.x_hi)
        + on_bound(F.col("y"), grid.y_lo, grid.y_hi)
        + on_bound(F.col("z"), grid.z_lo, grid.z_hi)
    )
    w = F.element_at(F.array(F.lit(27), F.lit(18), F.lit(12), F.lit(8)), edges + 1)
    scored = (
        cube.dense(spark)
        .join(sums, ["x", "y", "z"], "left")
        .select("x", "y", "z", F.coalesce(F.col("s"), F.lit(0)).cast("double").alias("s"), w.alias("w"))
        .withColumn(
            "score",
            gi_star(F.col("s"), F.col("w"), F.lit(grid.n), stats.getField("mean"), stats.getField("s")),
        )
    )
    return rank_cells(scored, k)
