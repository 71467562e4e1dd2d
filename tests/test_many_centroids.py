"""Assignment that skips distances must choose what comparing everything chooses."""

import numpy as np
import pyarrow as pa
import pytest

from centrum.functions.kernels import MANY_ROWS, nearest, nearest_in_blocks, pack_points, packed_stats, partial_stats, squared_distances
from centrum.operators import lloyd
from centrum.operators.model import CentroidModel


@pytest.mark.parametrize("n", [1, 2, 8])
def test_blocks_choose_the_same_centroids(n):
    rng = np.random.default_rng(n)
    C = np.round(rng.uniform(-90, 90, (100, n)), 1)
    C[50] = C[20]  # ties
    X = np.round(rng.uniform(-90, 90, (100_000, n)), 1)
    X = np.vstack([X[np.lexsort((X[:, 0], nearest(X, C)[0] * (n > 1)))], C, [[1e300] * n]])
    with np.errstate(over="ignore"):
        (i, d), (j, e, taken) = nearest(X, C), nearest_in_blocks(X, C)
    assert np.array_equal(i, j) and np.array_equal(d, e)
    assert n > 2 or taken < len(X) * len(C) / 4


def test_fit_with_many_centroids_equals_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    X, C = rng.normal(size=(5000, 2)) * 50, rng.normal(size=(100, 2)) * 50
    points = spark.createDataFrame([(x.tolist(),) for x in X], "features array<double>").repartition(6)
    result, rounds = lloyd.fit_dataframe(points, CentroidModel(np.arange(100), C)), 0
    while True:
        rounds, own, old = rounds + 1, ((X[:, None] - C[None]) ** 2).sum(2).argmin(1), C.copy()
        for c in np.unique(own):
            C[c] = X[own == c].mean(axis=0)
        if (((C - old) ** 2).sum(1) < 0.1).all():
            break
    assert result.rounds == rounds and np.allclose(result.model.centroids, C)


@pytest.mark.parametrize("k, n", [(1, 1), (12, 2), (300, 8)])
def test_many_rows_choose_the_same_centroids(k, n):
    rng = np.random.default_rng(k)
    C, X = np.round(rng.uniform(-9, 9, (k, n)), 1), np.round(rng.uniform(-9, 9, (2 * MANY_ROWS, n)), 1)
    C[k // 2] = C[0]  # ties
    d = squared_distances(X, C)
    idx, least = nearest(X, C)
    assert np.array_equal(idx, d.argmin(axis=1)) and np.array_equal(least, d.min(axis=1))


@pytest.mark.parametrize(("rows", "k", "n", "weight"), [(1, 1, 1, None), (5000, 100, 2, "w"), (30_001, 7, 2, None), (3000, 100, 1, "w"), (3000, 10, 12, None)])
def test_packed_points_give_the_same_totals(rows, k, n, weight):
    rng = np.random.default_rng(k)
    C, X = np.round(rng.uniform(-90, 90, (k, n)), 1), np.round(rng.uniform(-90, 90, (rows, n)), 1)
    C[k // 2] = C[0]  # ties
    cols, model = [f"x{j}" for j in range(n)], CentroidModel(np.arange(k), C)
    batch = pa.RecordBatch.from_pydict({c: X[:, j] for j, c in enumerate(cols)} | {"w": rng.uniform(0, 3, rows)})
    plain = pa.Table.from_batches(partial_stats(model, cols, weight)(iter([batch])))
    packed = pa.Table.from_batches(packed_stats(model)(pack_points(cols, weight)(iter([batch, batch.slice(0, 0)]))))
    assert packed["cluster"].equals(plain["cluster"]) and packed["n_rows"].equals(plain["n_rows"])
    assert all(np.allclose(packed[c], plain[c]) for c in plain.column_names)


def test_points_far_from_other_centroids_are_not_compared():
    x = np.concatenate([np.linspace(0, 1, 1280), np.linspace(100, 101, 1280)])
    (packed,) = pack_points(["x"])(iter([pa.RecordBatch.from_pydict({"x": x})]))
    without = packed.set_column(1, "points", pa.array([bytes(8 * len(x))]))
    (got,) = packed_stats(CentroidModel([1, 2], [[0.0], [100.0]]))(iter([without]))
    assert got["n_rows"].to_pylist() == [1280, 1280] and np.allclose(got["s0"], [640, 128_640])
