"""Points stored by place, so that spatial queries read only what lies near.

Points are sorted along a Z-order curve, which visits one quarter of the area after
the other at every scale, and written in small row groups. Each row group then
covers a small box, which Parquet keeps as the least and greatest x and y. A filter
on a rectangle skips all row groups, and all files, whose boxes lie outside: the
plain filters of :mod:`tessera.operators.spatial` need no index to look up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are read or skipped together.
ROW_GROUP_ROWS = 20_000
_BITS = 20  # steps per axis, as a power of two


def _spread(value: Column) -> Column:
    """The low 20 bits of a number with a gap after each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def curve_position(x: Column, y: Column, extent: tuple[float, float, float, float]) -> Column:
    """Position along the Z-order curve over ``extent`` (x_min, y_min, x_max, y_max); outside points go to its edge."""
    x_min, y_min, x_max, y_max = extent

    def step(value: Column, low: float, high: float) -> Column:
        share = (value - low) / (high - low) if high > low else F.lit(0.0)
        return F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (2**_BITS - 1)).cast("bigint")

    return _spread(step(x, x_min, x_max)).bitwiseOR(F.shiftleft(_spread(step(y, y_min, y_max)), 1))


def store_by_place(points: DataFrame, path: str, mode: str = "errorifexists", row_group_rows: int = ROW_GROUP_ROWS) -> None:
    """Write points (``x, y`` and any other columns) to a Parquet folder in the order of their places.

    Points at one place may fill several files, so a crowded place is no single
    task's work. Points without coordinates come first; no query finds them.
    """
    low_high = points.agg(*(f(F.when(F.abs(c) < math.inf, F.col(c))) for f in (F.min, F.max) for c in ("x", "y"))).first()
    extent = tuple(0.0 if v is None else float(v) for v in low_high)
    placed = points.withColumns({"_at": curve_position(F.col("x"), F.col("y"), extent), "_tie": F.xxhash64(*points.columns)})
    ordered = placed.repartitionByRange("_at", "_tie").sortWithinPartitions("_at").drop("_at", "_tie")
    ordered.write.mode(mode).option("parquet.block.row.count.limit", row_group_rows).parquet(path)
