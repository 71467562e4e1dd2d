import numpy as np
import pytest

from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.operators.model import CentroidModel
from centrum.plans.common import vector_points
from centrum.sources.models import load_centroid_set


def points(spark, values):
    rows = [(i, [float(x) for x in (v if isinstance(v, (list, tuple)) else [v])]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, features array<double>")


def model(cents):
    c = np.array([[x] if np.isscalar(x) else list(x) for x in cents], dtype=float)
    return CentroidModel(np.arange(1, len(c) + 1), c)


def test_full_fit_settles_after_a_centroid_moves_again(spark):
    pts = points(spark, [1, 2, 3, 10, 11, 12])
    res = lloyd.fit_dataframe(pts, model([1, 2]))
    assert res.rounds == 3 and res.converged
    assert res.model.centroids[:, 0].tolist() == [2.0, 11.0]
    assert [h.n_settled for h in res.history] == [1, 0, 2]
    labels = [r.cluster for r in assign_clusters(pts, res.model).orderBy("id").collect()]
    assert labels == [1, 1, 1, 2, 2, 2]


def test_round_cap_reports_not_converged_and_labels_with_final_centroids(spark):
    pts = points(spark, [1, 2, 3, 10, 11, 12])
    res = lloyd.fit_dataframe(pts, model([1, 2]), max_iter=1)
    assert res.rounds == 1 and not res.converged
    labels = [r.cluster for r in assign_clusters(pts, res.model).orderBy("id").collect()]
    assert labels == [1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize(
    "values, start, rounds, final, labels, kw",
    [
        ([0, 1, 2], [0, 2], 2, [0.5, 2], [1, 1, 2], {}),
        ([0, 2], [0, 100], 2, [1, 100], [1, 1], {}),
        ([0, 0.6], [0], 1, [0.3], [1, 1], {}),
        ([0, 0.64], [0], 2, [0.32], [1, 1], {}),
        ([0, 1], [0], 2, [0.5], [1, 1], {"epsilon": 0.25}),
    ],
)
def test_edge_cases(spark, values, start, rounds, final, labels, kw):
    pts = points(spark, values)
    res = lloyd.fit_dataframe(pts, model(start), **kw)
    assert res.rounds == rounds
    assert np.allclose(res.model.centroids[:, 0], final, rtol=0, atol=1e-12)
    assert [r.cluster for r in assign_clusters(pts, res.model).orderBy("id").collect()] == labels


def test_three_dimensions(spark):
    pts = points(spark, [(0, 0, 0), (2, 2, 2), (10, 10, 10), (12, 12, 12)])
    res = lloyd.fit_dataframe(pts, model([(0, 0, 0), (10, 10, 10)]))
    assert res.rounds == 2
    assert res.model.centroids.tolist() == [[1, 1, 1], [11, 11, 11]]


def test_empty_cluster_can_be_an_error(spark):
    with pytest.raises(ValueError):
        lloyd.fit_dataframe(points(spark, [0, 2]), model([0, 100]), on_empty="error")


def test_ties_go_to_lowest_cluster(spark):
    pts = points(spark, [1.0])
    m = CentroidModel(np.array([3, 1, 2]), np.array([[0.0], [2.0], [0.0]]))
    assert assign_clusters(pts, m).collect()[0].cluster == 1


def numpy_fit(X, C, max_iter=100, eps=0.1):
    for r in range(1, max_iter + 1):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
        a = d.argmin(1)
        new = C.copy()
        for j in range(len(C)):
            if (a == j).any():
                new[j] = X[a == j].mean(0)
        done = (((new - C) ** 2).sum(1) < eps).all()
        C = new
        if done:
            return C, r, True
    return C, max_iter, False


def test_matches_independent_numpy_loop(spark, small):
    start = load_centroid_set(spark, small, "vectors_k12")
    pts = vector_points(spark, small, 8)
    X = np.array([r.features for r in pts.select("features").collect()])
    C, rounds, conv = numpy_fit(X, start.centroids.copy())
    res = lloyd.fit_dataframe(pts, start)
    assert (res.rounds, res.converged) == (rounds, conv)
    assert np.allclose(res.model.centroids, C, rtol=1e-12, atol=1e-9)
    assert int(res.n_rows.sum()) == len(X)


def test_error_never_rises_over_rounds(spark, small):
    start = load_centroid_set(spark, small, "vectors_k12")
    res = lloyd.fit_dataframe(vector_points(spark, small, 8), start)
    sse = [h.sse for h in res.history]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sse, sse[1:]))
