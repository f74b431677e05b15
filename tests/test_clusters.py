"""Density-based clusters against a comparison of all points."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.clusters import density_clusters


def plain_clusters(ids, xy, d, least):
    """Clusters found by comparing every two points."""
    with np.errstate(over="ignore"):
        apart = np.sqrt((xy[:, None, 0] - xy[None, :, 0]) ** 2 + (xy[:, None, 1] - xy[None, :, 1]) ** 2)
    near = apart < d
    core = near.sum(axis=1) >= least
    label = np.where(core, ids, np.iinfo(np.int64).max)
    while True:
        least_near = np.where(near & core[None, :], label[None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.where(core, least_near, label)
        if (new == label).all():
            break
        label = new
    out = {}
    for i, own in enumerate(ids):
        beside = [(apart[i, j], ids[j], label[j]) for j in np.flatnonzero(near[i] & core)]
        out[int(own)] = (int(label[i]) if core[i] else int(min(beside)[2]) if beside else None, bool(core[i]))
    return out


def scattered(kind):
    rng = np.random.default_rng(5)
    if kind == "lattice":  # many points exactly one distance apart, and many equally close core points
        return np.stack(np.meshgrid(np.arange(-9, 10) / 4, np.arange(-9, 10) / 4), -1).reshape(-1, 2)[rng.random(361) < 0.6]
    ring = rng.uniform(0, 2 * np.pi, 250)
    return np.concatenate([
        rng.normal(0, 0.4, (250, 2)), 3 * np.stack([np.cos(ring), np.sin(ring)], 1) + rng.normal(0, 0.1, (250, 2)), rng.uniform(-6, 6, (100, 2)),
        np.tile([[5.0, 5.0]], (40, 1)), [[5.3, 5.0], [1e300, 0], [1e17, 3], [-0.0, 0.0]]])


@pytest.mark.parametrize("kind, d, least, compared", [("lattice", 0.5, 5, 200), ("lattice", 0.26, 3, 200), ("crowd", 0.3, 1, 200), ("crowd", 0.5, 12, 12), ("crowd", 0.35, 40, 12)])
def test_clusters_equal_comparison_of_all_points(spark, kind, d, least, compared):
    xy = scattered(kind)
    ids = np.random.default_rng(1).permutation(len(xy))
    rows = [(int(i), float(x), float(y)) for i, (x, y) in zip(ids, xy)]
    odd = [(-1, None, 1.0), (-2, float("nan"), 0.0), (-3, 0.0, float("inf"))]
    found = density_clusters(spark.createDataFrame(rows + odd, "point_id long, x double, y double"), d, least, compared).collect()
    assert len(found) == len(rows)
    assert {r.point_id: (r.cluster, r.core) for r in found} == plain_clusters(ids, xy, d, least)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id long, x double, y double"), 1.0, 5).collect() == []
