"""Planar and geographic geometry as column expressions.

Points are two DoubleType columns (x = longitude, y = latitude); rectangles are
four, with the corners already ordered (``x_min <= x_max``, ``y_min <= y_max``).
Text forms are read with :func:`with_point` and :func:`with_rect`.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import all_present, with_number_fields

# Mean Earth radius in miles used by the great-circle distance.
EARTH_RADIUS_MILES = 3959.0


def with_point(df: DataFrame, text: Column, strip_parentheses: bool = False, names=("x", "y")) -> DataFrame:
    """Add ``x``, ``y`` read from ``x,y`` text; both NULL unless exactly two finite numbers.

    With ``strip_parentheses`` every '(' and ')' is removed first, as trip
    records write points as ``(x,y)``.
    """
    src = F.translate(text, "()", "") if strip_parentheses else text
    out = with_number_fields(df, src, ",", list(names))
    ok = all_present(list(names))
    return out.withColumns({n: F.when(ok, F.col(n)) for n in names})


def with_rect(df: DataFrame, text: Column) -> DataFrame:
    """Add ordered corners ``x_min, y_min, x_max, y_max`` read from ``x1,y1,x2,y2`` text.

    Any two opposite corners in any order; all four NULL unless the text has
    exactly four finite numbers (``least``/``greatest`` would skip a NULL).
    """
    raw = ["_r__x1", "_r__y1", "_r__x2", "_r__y2"]
    out = with_number_fields(df, text, ",", raw)
    ok = all_present(raw)
    c = [F.col(r) for r in raw]
    return out.withColumns(
        {
            "x_min": F.when(ok, F.least(c[0], c[2])),
            "y_min": F.when(ok, F.least(c[1], c[3])),
            "x_max": F.when(ok, F.greatest(c[0], c[2])),
            "y_max": F.when(ok, F.greatest(c[1], c[3])),
        }
    ).drop(*raw)


def contains(x_min: Column, y_min: Column, x_max: Column, y_max: Column, x: Column, y: Column) -> Column:
    """Closed rectangle containment: edges included."""
    return x.between(x_min, x_max) & y.between(y_min, y_max)


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance ``sqrt(dx*dx + dy*dy)`` in double precision."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def within(x1: Column, y1: Column, x2: Column, y2: Column, d, inclusive: bool = False) -> Column:
    """Planar distance below ``d`` (boundary excluded unless ``inclusive``); NaN never matches."""
    dist = planar_distance(x1, y1, x2, y2)
    test = dist <= d if inclusive else dist < d
    return ~F.isnan(dist) & test


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two (latitude, longitude) points in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)``, capped at 1, and
    ``miles = R · 2 · atan2(√a, √(1 − a))``.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    s1 = F.sin(dp / 2)
    s2 = F.sin(dl / 2)
    a = s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2
    a = F.least(a, F.lit(1.0))
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_sphere_miles(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """3-D Cartesian position on the Earth sphere, in miles.

    The straight-line (chord) distance between two such positions never
    exceeds their great-circle distance, so a 3-D grid of side ``r`` finds every
    pair within ``r`` miles among neighbouring cells.
    """
    p = F.radians(lat)
    lam = F.radians(lon)
    r = F.lit(EARTH_RADIUS_MILES)
    return r * F.cos(p) * F.cos(lam), r * F.cos(p) * F.sin(lam), r * F.sin(p)
