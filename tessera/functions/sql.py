"""SQL-callable versions of the spatial predicates and the space-time cell functions.

They are registered as temporary SQL functions whose bodies are built-in
expressions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``), so queries that
call them stay in the JVM and keep whole-stage code generation; no Python
worker is involved.

As join conditions they are still opaque theta predicates: Spark plans them as
a nested-loop join. Use :mod:`tessera.operators.spatial` for joins at scale.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.functions.cells import DEFAULT_GRID, DAY_OF_MONTH, CellGrid

# White space trimmed from text fields: space, tab, LF, VT, FF, CR.
_WS = "concat(' ', char(9), char(10), char(11), char(12), char(13))"
# A plain decimal number with an optional exponent (same rule as the readers).
_DECIMAL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_TIMESTAMP = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _number_at(text: str, i: int, n: int) -> str:
    """SQL for: the i-th of exactly n comma-separated parts of ``text``, as a finite double."""
    part = f"trim(BOTH {_WS} FROM get(split({text}, ',', -1), {i}))"
    return (
        f"(CASE WHEN size(split({text}, ',', -1)) = {n} AND {part} RLIKE {_DECIMAL} "
        f"AND abs(try_cast({part} AS DOUBLE)) <= 1.7976931348623157E308 "
        f"THEN try_cast({part} AS DOUBLE) END)"
    )


def spatial_function_sql() -> list[str]:
    """``st_contains(rect, point)`` and ``st_within(point1, point2, d)`` over text arguments."""
    r = [_number_at("rect", i, 4) for i in range(4)]
    p = [_number_at("point", i, 2) for i in range(2)]
    contains = (
        "CREATE OR REPLACE TEMPORARY FUNCTION st_contains(rect STRING, point STRING) "
        "RETURNS BOOLEAN RETURN coalesce("
        f"{r[0]} IS NOT NULL AND {r[1]} IS NOT NULL AND {r[2]} IS NOT NULL AND {r[3]} IS NOT NULL "
        f"AND {p[0]} BETWEEN least({r[0]}, {r[2]}) AND greatest({r[0]}, {r[2]}) "
        f"AND {p[1]} BETWEEN least({r[1]}, {r[3]}) AND greatest({r[1]}, {r[3]}), false)"
    )
    a = [_number_at("point1", i, 2) for i in range(2)]
    b = [_number_at("point2", i, 2) for i in range(2)]
    dist = f"sqrt(({a[0]} - {b[0]}) * ({a[0]} - {b[0]}) + ({a[1]} - {b[1]}) * ({a[1]} - {b[1]}))"
    within = (
        "CREATE OR REPLACE TEMPORARY FUNCTION st_within(point1 STRING, point2 STRING, d DOUBLE) "
        f"RETURNS BOOLEAN RETURN coalesce(NOT isnan({dist}) AND {dist} < d, false)"
    )
    return [contains, within]


def cell_function_sql(grid: CellGrid = DEFAULT_GRID) -> list[str]:
    """Cell binning, neighbourhood test, block size and Gi* score, fixed to ``grid``."""
    step = f"{float(grid.step)!r}D"
    point = "translate(point, '()', '')"
    t = f"trim(BOTH {_WS} FROM pickup_time)"
    ts = (
        f"(CASE WHEN {t} RLIKE {_TIMESTAMP} AND cast(substr({t}, 18, 2) AS INT) < 60 "
        f"THEN try_make_timestamp_ntz(cast(substr({t}, 1, 4) AS INT), cast(substr({t}, 6, 2) AS INT), "
        f"cast(substr({t}, 9, 2) AS INT), cast(substr({t}, 12, 2) AS INT), "
        f"cast(substr({t}, 15, 2) AS INT), cast(substr({t}, 18, 2) AS INT)) END)"
    )
    day = "dayofmonth" if grid.time_axis == DAY_OF_MONTH else "dayofyear"

    def span(v: str, lo: int, hi: int) -> str:
        return f"(least({v} + 1, {hi}) - greatest({v} - 1, {lo}) + 1)"

    block = (
        f"{span('x', grid.x_lo, grid.x_hi)} * {span('y', grid.y_lo, grid.y_hi)} "
        f"* {span('z', grid.z_lo, grid.z_hi)}"
    )
    n = float(grid.n)
    denom = f"(dev * sqrt(try_divide({n!r}D * w - w * w, {n - 1!r}D)))"
    return [
        "CREATE OR REPLACE TEMPORARY FUNCTION cell_x(point STRING) RETURNS INT RETURN "
        f"try_cast(floor({_number_at(point, 0, 2)} / {step}) AS INT)",
        "CREATE OR REPLACE TEMPORARY FUNCTION cell_y(point STRING) RETURNS INT RETURN "
        f"try_cast(floor({_number_at(point, 1, 2)} / {step}) AS INT)",
        f"CREATE OR REPLACE TEMPORARY FUNCTION cell_z(pickup_time STRING) RETURNS INT RETURN {day}({ts})",
        "CREATE OR REPLACE TEMPORARY FUNCTION is_neighbor(x1 INT, y1 INT, z1 INT, x2 INT, y2 INT, z2 INT) "
        "RETURNS BOOLEAN RETURN greatest(abs(x1 - x2), abs(y1 - y2), abs(z1 - z2)) <= 1",
        f"CREATE OR REPLACE TEMPORARY FUNCTION block_size(x INT, y INT, z INT) RETURNS INT RETURN {block}",
        "CREATE OR REPLACE TEMPORARY FUNCTION gi_score(mean DOUBLE, dev DOUBLE, s DOUBLE, w DOUBLE) "
        f"RETURNS DOUBLE RETURN CASE WHEN {denom} > 0 AND NOT isnan({denom}) "
        f"THEN try_divide(s - mean * w, {denom}) END",
    ]


def register_spatial_functions(spark: SparkSession) -> None:
    """Register ``st_contains`` and ``st_within`` for this session."""
    for stmt in spatial_function_sql():
        spark.sql(stmt)


def register_cell_functions(spark: SparkSession, grid: CellGrid = DEFAULT_GRID) -> None:
    """Register ``cell_x``, ``cell_y``, ``cell_z``, ``is_neighbor``, ``block_size`` and ``gi_score``."""
    for stmt in cell_function_sql(grid):
        spark.sql(stmt)
