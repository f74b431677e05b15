"""Space-time cells and the Getis-Ord Gi* statistic as column expressions.

A :class:`CellGrid` fixes the cell size, the index bounds of each axis and the
time axis. Cell indexes are ``floor(coordinate / step)`` computed on doubles,
so -73.985 falls in -7399 and 40.51 in 4050.

The statistic follows Ord and Getis, "Local Spatial Autocorrelation
Statistics: Distributional Issues and an Application", Geographical Analysis
27(4), 1995, with binary weights over each cell's 3×3×3 block::

    score = (s − mean·w) / (S · sqrt((n·w − w²) / (n − 1)))

where ``s`` is the block's sum of counts, ``w`` the number of grid cells in the
block, ``n`` the number of grid cells and ``mean``/``S`` the mean and population
deviation of counts over all ``n`` cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"


@dataclass(frozen=True)
class CellGrid:
    """Index bounds (inclusive) of a space-time grid, its cell size and time axis.

    The defaults are the analysis grid of the trip data: longitude −74.50 to
    −73.70 and latitude 40.50 to 40.90 in 0.01° cells (indexes −7450…−7370
    and 4050…4090), and day of month 1…31.
    """

    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    z_lo: int = 1
    z_hi: int = 31
    step: float = 0.01
    time_axis: str = DAY_OF_MONTH

    @property
    def nx(self) -> int:
        return self.x_hi - self.x_lo + 1

    @property
    def ny(self) -> int:
        return self.y_hi - self.y_lo + 1

    @property
    def nz(self) -> int:
        return self.z_hi - self.z_lo + 1

    @property
    def n(self) -> int:
        return self.nx * self.ny * self.nz

    # -- binning -------------------------------------------------------------

    def coordinate_cell(self, c: Column) -> Column:
        """``floor(c / step)`` on doubles, as INT (NULL when it does not fit)."""
        return F.floor(c / F.lit(float(self.step))).try_cast("int")

    def time_cell(self, ts: Column) -> Column:
        if self.time_axis == DAY_OF_MONTH:
            return F.dayofmonth(ts)
        if self.time_axis == DAY_OF_YEAR:
            return F.dayofyear(ts)
        raise ValueError(f"unknown time axis {self.time_axis!r}")

    def in_grid(self, x: Column, y: Column, z: Column) -> Column:
        inside = (
            x.between(self.x_lo, self.x_hi)
            & y.between(self.y_lo, self.y_hi)
            & z.between(self.z_lo, self.z_hi)
        )
        return F.coalesce(inside, F.lit(False))

    # -- block weights -------------------------------------------------------

    def block_size(self, x: Column, y: Column, z: Column) -> Column:
        """Number of grid cells in the 3×3×3 block around (x, y, z), itself included.

        27 inside, 18 on a face, 12 on an edge, 8 at a corner; also right for
        axes only one or two cells long.
        """

        def span(v: Column, lo: int, hi: int) -> Column:
            return F.least(v + 1, F.lit(hi)) - F.greatest(v - 1, F.lit(lo)) + 1

        return (
            span(x, self.x_lo, self.x_hi)
            * span(y, self.y_lo, self.y_hi)
            * span(z, self.z_lo, self.z_hi)
        ).cast("int")

    # -- the dense grid ------------------------------------------------------

    def dense(self, spark: SparkSession, num_partitions: int | None = None) -> DataFrame:
        """Every cell of the grid as (x, y, z), generated in parallel from ``range``."""
        ids = spark.range(0, self.n, 1, num_partitions) if num_partitions else spark.range(self.n)
        i = F.col("id")
        plane = self.ny * self.nz
        return ids.select(
            (F.floor(i / plane) + self.x_lo).cast("int").alias("x"),
            (F.floor((i % plane) / self.nz) + self.y_lo).cast("int").alias("y"),
            ((i % self.nz) + self.z_lo).cast("int").alias("z"),
        )


DEFAULT_GRID = CellGrid()
DAY_OF_YEAR_GRID = CellGrid(z_lo=60, z_hi=120, time_axis=DAY_OF_YEAR)


def gi_star(s: Column, w: Column, n: Column, mean: Column, dev: Column) -> Column:
    """Getis-Ord Gi* score; NULL when the denominator is zero, negative or undefined."""
    wd = w.cast("double")
    nd = n.cast("double")
    denom = dev * F.sqrt(F.try_divide(nd * wd - wd * wd, nd - 1))
    usable = denom.isNotNull() & ~F.isnan(denom) & (denom > 0)
    return F.when(usable, F.try_divide(s - mean * wd, denom))
