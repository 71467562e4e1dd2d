"""Place jobs against plain loops, partly on points made up here."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.functions import kernels
from centrum.operators import globe, outline
from centrum.operators.density import dense_areas

USABLE_SQL = """
SELECT line_id, x, y FROM (
    SELECT line_id, try_cast(trim(f[6]) AS DOUBLE) x, try_cast(trim(f[7]) AS DOUBLE) y
    FROM (SELECT *, string_split(line, ',') f FROM read_parquet('{}/city_lines.parquet')))
WHERE isfinite(x) AND isfinite(y)"""


@pytest.fixture(scope="module")
def usable(small):
    return duckdb.connect().execute(USABLE_SQL.format(small)).fetchall()


def plain_areas(points, reach, least):
    """All pairs; returns {key: (kind, area)}."""
    keys, X = [p[0] for p in points], np.array([p[1:] for p in points], float)
    d = ((X[:, None] - X[None]) ** 2).sum(axis=2)
    core, area = (d <= reach).sum(axis=1) >= least, {}
    for i in sorted(np.flatnonzero(core), key=lambda i: keys[i]):
        if i not in area:
            todo, number = [i], len(set(area.values())) + 1
            while todo:
                j = todo.pop()
                if j not in area:
                    area[j] = number
                    todo += np.flatnonzero(core & (d[j] <= reach)).tolist()
    out = {}
    for i, key in enumerate(keys):
        near = min(((d[i, j], area[j]) for j in np.flatnonzero(core & (d[i] <= reach))), default=None)
        out[key] = ("core", area[i]) if core[i] else ("border", near[1]) if near else ("noise", None)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_areas_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    spread = (3, 1.2, 0.6, 8)[seed]
    points = [(i, rng.uniform(0, spread), rng.uniform(0, spread)) for i in range(400)]
    if seed == 3:  # one very crowded cell, two more a hair within and beyond reach of it, equal and huge values
        points = [(i, rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for i in range(600)] + [(600 + i, 0.1 + 0.173 * (i % 2 + 1), 0.05) for i in range(20)]
        points += [(700, 1e300, 1.0), (701, 1e16, -5.0), *((710 + i, 1e300, 7.0) for i in range(5))]
    with np.errstate(over="ignore", invalid="ignore"):
        want = plain_areas(points, 0.03, 5)
    got = dense_areas(spark.createDataFrame(points, "line_id long, x double, y double"), 0.03, 5)
    assert {r.line_id: (r.kind, r.area) for r in got.collect()} == want


def test_areas_without_points(spark):
    assert dense_areas(spark.createDataFrame([], "line_id long, x double, y double"), 0.03, 5).count() == 0


def test_distance_sums_hold_for_equal_and_far_off_points():
    rng = np.random.default_rng(4)
    X, Y, v, w = rng.normal(size=(300, 8)) + 1e6, rng.normal(size=(1500, 8)) + 1e6, rng.random(300), rng.random(1500)
    Y[:200], Y[1400] = X[:200], 1e9
    d = np.sqrt(((X[:, None] - Y[None]) ** 2).sum(axis=2))
    to_x, to_y = kernels.distance_sums(X, Y, v, w)
    assert np.allclose(to_x, d @ w, rtol=1e-12) and np.allclose(to_y, v @ d, rtol=1e-12)
    assert kernels.distance_sums(X[:1], X[:1], v[:1], w[:1])[0] == 0


def test_neighbours_across_the_date_line_share_a_cluster(spark):
    rows = [(i, 10.0, s * (179.0 + i / 100)) for i in range(50) for s in (1, -1)] + [(i, 10.0, 0.5 + i / 100) for i in range(50)]
    points = spark.createDataFrame(rows, "i int, a double, o double").withColumn("direction", globe.direction(F.col("a"), F.col("o")))
    result = globe.fit(points, globe.directions(np.array([[10.0, 170.0], [10.0, 20.0]])))
    assert sorted(result.n_rows.tolist()) == [50, 100]
    assert abs(abs(globe.places(result.model.centroids)[0, 1]) - 180) < 0.1


def inside(outline, points):
    """True for points within or on a convex outline, give or take rounding."""
    a, b = np.array(outline), np.roll(outline, -1, axis=0)
    side = (b - a)[:, 0] * (points[:, None, 1] - a[:, 1]) - (b - a)[:, 1] * (points[:, None, 0] - a[:, 0])
    return (side >= -1e-9).all(axis=1) | (side <= 1e-9).all(axis=1)


def test_outlines_of_lines_and_single_points():
    assert outline.corners(np.array([[1.0, 1.0], [1.0, 1.0]])).tolist() == [[1, 1]]
    assert outline.corners(np.array([[0.0, 0.0], [2.0, 2.0], [1.0, 1.0], [2.0, 2.0]])).tolist() == [[0, 0], [2, 2]]
    square = np.array([[x, y] for x in range(4) for y in range(4)], float)
    assert len(outline.corners(square)) == 4 and outline.area(outline.corners(square)) == 9
