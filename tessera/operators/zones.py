"""Zones as neighbours and as places that trips go between.

Overlapping rectangles are found by an equi-join on grid cells. Each rectangle is
listed in the cells that it touches at the grid level of its size, and again at
every coarser level in use. Two rectangles meet at the coarser one's level; of the
cells that both touch, only the one with the lower left corner of their common part
keeps the pair, so none is found twice.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.cells import gi_star
from tessera.operators.hotspots import hot_zone_daily_counts
from tessera.operators.ordering import with_ordinal
from tessera.operators.spatial import assign_levels, default_cell_size, explode_rect_cells
from tessera.session import stable

_CORNERS = ["x_min", "y_min", "x_max", "y_max"]


def overlapping(rects: DataFrame, key: str = "zone_id") -> DataFrame:
    """Ordered pairs of different closed rectangles that share a point: ``a`` and ``b``, structs of key and corners."""
    cell = default_cell_size(rects)
    listed = assign_levels(rects.select(key, *_CORNERS), cell)
    levels = sorted(r[0] for r in listed.select("_lvl").distinct().collect())
    shape = F.struct(key, *_CORNERS)
    own = explode_rect_cells(listed, cell).select(shape.alias("a"), "_lvl", "_cx", "_cy")
    coarser = F.explode(F.filter(F.array(*map(F.lit, levels)), lambda level: level >= F.col("_own")))
    other = explode_rect_cells(listed.withColumnRenamed("_lvl", "_own").withColumn("_lvl", coarser), cell).select(shape.alias("b"), "_own", "_lvl", "_cx", "_cy")
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("_lvl"))
    a, b = F.col("a"), F.col("b")
    share = (a["x_min"] <= b["x_max"]) & (b["x_min"] <= a["x_max"]) & (a["y_min"] <= b["y_max"]) & (b["y_min"] <= a["y_max"])
    here = (F.floor(F.greatest(a["x_min"], b["x_min"]) / size) == F.col("_cx")) & (F.floor(F.greatest(a["y_min"], b["y_min"]) / size) == F.col("_cy"))
    found = own.join(other, ["_lvl", "_cx", "_cy"]).where(share & here & (a[key] != b[key]))
    # Rectangles of one level find each other both ways; a finer one is only found by the coarser.
    turned = F.when(F.col("_own") == F.col("_lvl"), F.array(F.struct("a", "b"))).otherwise(F.array(F.struct("a", "b"), F.struct(b.alias("a"), a.alias("b"))))
    return found.select(F.inline(turned))


def zone_neighbours(rects: DataFrame, key: str = "zone_id") -> DataFrame:
    """Ordered pairs ``zone_id, neighbour`` of rectangles that share a point without one containing the other."""
    def holds(a: Column, b: Column) -> Column:
        return (a["x_min"] <= b["x_min"]) & (a["y_min"] <= b["y_min"]) & (a["x_max"] >= b["x_max"]) & (a["y_max"] >= b["y_max"])

    a, b = F.col("a"), F.col("b")
    return overlapping(rects, key).where(~holds(a, b) & ~holds(b, a)).select(a[key].alias("zone_id"), b[key].alias("neighbour"))


def zone_day_scores(zones: DataFrame, trips: DataFrame, first: date, last: date) -> DataFrame:
    """Gi* score of every zone on every day from ``first`` to ``last``: zone_id, day, pickups, s, w, score, rank.

    The block of a zone and day holds the zone and its neighbours on that day and
    the days beside it. Everything after the daily counts works on zones and days,
    whatever the number of trips.
    """
    days = (last - first).days + 1
    day = F.datediff("day", F.lit(first))
    counts = stable(hot_zone_daily_counts(zones, trips).where(F.col("day").between(F.lit(first), F.lit(last)))
                    .select("zone_id", day.alias("at"), "pickups"))
    n = zones.count() * days
    mean_of = lambda value: F.coalesce(F.sum(value), F.lit(0)) / F.lit(float(max(n, 1)))
    moments = counts.agg(mean_of(F.col("pickups")).alias("mean"), mean_of(F.col("pickups").cast("double") * F.col("pickups")).alias("square"))
    moments = moments.select(F.struct("mean", F.sqrt(F.col("square") - F.col("mean") * F.col("mean")).alias("s"))).scalar()
    around = F.explode(F.sequence(F.greatest(F.col("at") - 1, F.lit(0)), F.least(F.col("at") + 1, F.lit(days - 1))))
    daily = counts.select("zone_id", "pickups", around.alias("at")).groupBy("zone_id", "at").agg(F.sum("pickups").alias("s"))
    neighbours = stable(zone_neighbours(zones))
    sent = neighbours.withColumnsRenamed({"zone_id": "to", "neighbour": "zone_id"}).join(daily, "zone_id").select(F.col("to").alias("zone_id"), "at", "s")
    sums = daily.unionByName(sent).groupBy("zone_id", "at").agg(F.sum("s").alias("s"))
    sizes = neighbours.groupBy("zone_id").agg(F.count("*").alias("others"))
    every = zones.select("zone_id").join(sizes, "zone_id", "left").withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    near_days = F.least(F.col("at") + 1, F.lit(days - 1)) - F.greatest(F.col("at") - 1, F.lit(0)) + 1
    blocks = every.join(counts, ["zone_id", "at"], "left").join(sums, ["zone_id", "at"], "left").select(
        "zone_id", F.date_add(F.lit(first), F.col("at")).alias("day"), zero("pickups").alias("pickups"), zero("s").alias("s"),
        ((zero("others") + 1) * near_days).alias("w"))
    scored = blocks.withColumn("score", gi_star(F.col("s").cast("double"), F.col("w"), F.lit(n), moments["mean"], moments["s"]))
    ranked = with_ordinal(scored, [F.round("score", 6).desc_nulls_last(), F.col("zone_id").asc(), F.col("day").asc()])
    return ranked.select("zone_id", "day", "pickups", "s", "w", "score", (F.col("ordinal") + 1).alias("rank"))


def smallest_zones(zones: DataFrame) -> list[tuple[float, DataFrame]]:
    """Grids for finding the smallest zone that contains a point: the side of the cells, and per cell its zones by size.

    A cell leaves out zones larger than one that covers it all, so its list stays short
    however many zones overlap there. Zones too large for a grid go into one of
    larger cells; each takes at least half of the zones that are left.
    """
    width, height = F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min")
    zones, grids = zones.select((width * height).alias("area"), "zone_id", *_CORNERS), []
    while (median := zones.agg(F.percentile_approx(F.greatest(width, height), 0.5)).first()[0]) is not None:
        # Powers of two make the cells' edges exact.
        side = 2.0 ** max(math.floor(math.log2(median)) - 2, -40) if median > 0 else 2.0**-10
        small = F.greatest(width, height) <= max(64 * side, median)
        cells = zones.where(small)
        for c in "xy":
            cells = cells.withColumn(f"c{c}", F.explode(F.sequence(F.floor(F.col(f"{c}_min") / side), F.floor(F.col(f"{c}_max") / side))))
        covers = [(F.col(f"{c}_min") <= F.col(f"c{c}") * side) & (F.col(f"{c}_max") >= (F.col(f"c{c}") + 1) * side) for c in "xy"]
        zone = F.struct("area", "zone_id", *_CORNERS)
        listed = cells.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(zone)).alias("zones"), F.min(F.when(covers[0] & covers[1], zone)).alias("last"))
        grids.append((side, listed.select("cx", "cy", F.filter("zones", lambda z: F.col("last").isNull() | (z <= F.col("last"))).alias("zones"))))
        zones = zones.where(~small)
    return grids


def with_zone(points: DataFrame, grids: list[tuple[float, DataFrame]], x: str, y: str, name: str) -> DataFrame:
    """Points in some zone, with the smallest zone that contains them, ties to the smaller zone_id, as column ``name``."""
    holds = lambda z: (z["x_min"] <= F.col(x)) & (z["x_max"] >= F.col(x)) & (z["y_min"] <= F.col(y)) & (z["y_max"] >= F.col(y))
    kept, best = points.columns, []
    for k, (side, listed) in enumerate(grids):
        cell = {"cx": F.floor(F.col(x) / side), "cy": F.floor(F.col(y) / side)}
        points = points.withColumns(cell).join(listed, ["cx", "cy"], "left").withColumn(f"_zone{k}", F.get(F.filter("zones", holds), F.lit(0))).drop("cx", "cy", "zones")
        best.append(F.col(f"_zone{k}"))
    if not best:
        return points.withColumn(name, F.lit(None).cast("bigint")).where(F.lit(False))
    return points.select(*kept, (F.least(*best) if len(best) > 1 else best[0])["zone_id"].alias(name)).where(F.col(name).isNotNull())


def trip_flows(trips: DataFrame, zones: DataFrame, names: DataFrame) -> DataFrame:
    """Trips between zones: from_zone, to_zone, from_name, to_name, trips, minutes.

    ``trips`` has one row per trip with ``x, y, to_x, to_y`` and ``minutes`` (null if
    unknown). A point belongs to the smallest zone that contains it, ties to the
    smaller zone_id.
    """
    grids = [(side, stable(listed)) for side, listed in smallest_zones(zones)]
    placed = with_zone(trips, grids, "x", "y", "from_zone").drop("x", "y")
    placed = with_zone(placed, grids, "to_x", "to_y", "to_zone")
    flows = placed.groupBy("from_zone", "to_zone").agg(F.count("*").alias("trips"), F.avg("minutes").alias("minutes"))
    called = lambda side: names.select(F.col("zone_id").alias(f"{side}_zone"), F.col("name").alias(f"{side}_name"))
    return flows.join(called("from"), "from_zone", "left").join(called("to"), "to_zone", "left").select(
        "from_zone", "to_zone", "from_name", "to_name", "trips", "minutes")
