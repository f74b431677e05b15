"""Pairs of near points counted by cells, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.near_pairs import near_pair_count


def places(kind):
    rng = np.random.default_rng(8)
    if kind == "lattice":  # many pairs exactly one distance apart
        return np.stack(np.meshgrid(np.arange(-12, 13) / 4, np.arange(-12, 13) / 4), -1).reshape(-1, 2)
    crowd = np.concatenate([rng.normal(0, 0.05, (500, 2)), rng.normal(3, 1, (300, 2)), rng.uniform(-1e6, 1e6, (50, 2))])
    return np.concatenate([crowd, np.tile([[0.01, 0.02]], (200, 1)), [[1e300, 0], [-0.0, 0.0]]])


@pytest.mark.parametrize("kind", ["lattice", "crowd"])
@pytest.mark.parametrize("compared", [1, 40, 10_000])
def test_count_equals_comparison_of_all_pairs(spark, kind, compared):
    xy = places(kind)
    odd = [(None, 1.0), (float("nan"), 0.0), (float("inf"), 0.0)]
    df = spark.createDataFrame([*map(tuple, xy.tolist()), *odd], "x double, y double")
    with np.errstate(over="ignore"):
        apart = np.sqrt((xy[:, None, 0] - xy[None, :, 0]) ** 2 + (xy[:, None, 1] - xy[None, :, 1]) ** 2)
    assert near_pair_count(df, 0.5, compared_places=compared).first()[0] == (apart < 0.5).sum()
    assert near_pair_count(df, 0.5, inclusive=True, compared_places=compared).first()[0] == (apart <= 0.5).sum()


def test_no_distance_and_no_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)], "x double, y double")
    assert near_pair_count(df, 0.0).first()[0] == near_pair_count(df.limit(0), 1.0).first()[0] == 0
    assert near_pair_count(df, 0.0, inclusive=True).first()[0] == 5
    assert near_pair_count(df, float("inf")).first()[0] == 9
