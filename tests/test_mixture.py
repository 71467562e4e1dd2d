import numpy as np

from centrum.operators import mixture


def plain_fit(X, means):
    """Expectation-maximisation over all rows at once."""
    k, n = means.shape
    w, m, c = np.full(k, 1 / k), means.copy(), np.repeat(np.cov(X.T, bias=True)[None], k, axis=0)
    history = []
    while True:
        away = X[:, None] - m
        log = np.log(w) - 0.5 * (np.einsum("rki,kij,rkj->rk", away, np.linalg.inv(c), away) + np.log(np.linalg.det(c)) + n * np.log(2 * np.pi))
        total = np.logaddexp.reduce(log, axis=1)
        history.append(total.mean())
        if len(history) > 100 or (len(history) > 1 and history[-1] - history[-2] < 0.001):
            return np.exp(log - total[:, None]), history
        p = np.exp(log - total[:, None])
        w, m = p.mean(axis=0), p.T @ X / p.sum(axis=0)[:, None]
        c = np.array([np.cov(X.T, bias=True, aweights=p[:, i]) + 0.01 * np.eye(n) for i in range(k)])


def test_component_without_rows_keeps_its_shape(spark):
    points = spark.createDataFrame([([float(i % 7), float(i % 5)],) for i in range(70)], "features array<double>")
    fitted, history = mixture.fit(points, np.array([[3.0, 2.0], [1e6, 1e6]]))
    assert np.isfinite(history).all() and fitted.weights[1] < 1e-9 and np.isfinite(fitted.means).all()
