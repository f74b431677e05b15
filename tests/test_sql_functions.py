"""The SQL-callable functions agree with the DataFrame expressions they mirror."""

from __future__ import annotations

import math

import pytest

from tessera.functions.cells import CellGrid
from tessera.functions.sql import register_cell_functions, register_spatial_functions


@pytest.fixture(scope="module")
def registered(spark):
    register_spatial_functions(spark)
    register_cell_functions(spark, CellGrid())
    return spark


@pytest.mark.parametrize(
    "rect,point,expected",
    [("2,2,0,0", "0,0", True), ("2,2,0,0", "2,1", True), ("2,2,0,0", "2.0001,1", False),
     ("0,0,x,2", "0,1", False), ("0,0,2,2", "(1,1)", False), ("0,0,2,2", None, False), (" 0 , 0 ,2,2", "1, 1\t", True)],
)
def test_st_contains(registered, rect, point, expected):
    got = registered.sql("SELECT st_contains(:r, :p) AS v", args={"r": rect, "p": point}).first()["v"]
    assert got is expected


@pytest.mark.parametrize(
    "a,b,d,expected",
    [("0,0", "3,4", 5.0, False), ("0,0", "3,4", 5.0001, True), ("0,0", "x,4", 10.0, False), ("0,0", "NaN,1", 10.0, False)],
)
def test_st_within(registered, a, b, d, expected):
    got = registered.sql("SELECT st_within(:a, :b, :d) AS v", args={"a": a, "b": b, "d": d}).first()["v"]
    assert got is expected


def test_cell_functions(registered):
    row = registered.sql(
        "SELECT cell_x('(-73.985,40.51)') AS x, cell_y('(-73.985,40.51)') AS y, "
        "cell_z('2019-03-15 13:10:00') AS z, cell_z('2019-04-31 10:00:00') AS bad, "
        "is_neighbor(1, 1, 1, 2, 0, 1) AS near, is_neighbor(1, 1, 1, 3, 1, 1) AS far, "
        "block_size(-7400, 4070, 15) AS inner, block_size(-7450, 4050, 1) AS corner"
    ).first()
    assert (row["x"], row["y"], row["z"], row["bad"]) == (-7399, 4050, 15, None)
    assert row["near"] is True and row["far"] is False
    assert (row["inner"], row["corner"]) == (27, 8)


def test_gi_score_matches_formula(registered):
    n = 102951
    mean, dev, s, w = 0.5, 2.0, 30.0, 27.0
    expected = (s - mean * w) / (dev * math.sqrt((n * w - w * w) / (n - 1)))
    got = registered.sql(f"SELECT gi_score({mean}D, {dev}D, {s}D, {w}D) AS v").first()["v"]
    assert got == pytest.approx(expected, rel=1e-12)
    assert registered.sql("SELECT gi_score(0.5D, 0D, 1D, 27D) AS v").first()["v"] is None
