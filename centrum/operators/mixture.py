"""Overlapping clusters: a mixture of normal distributions with full covariances.

Each round is one pass over the cached points.  A task adds up the weighted
counts, sums and products of its own rows, one small row per component; these
add up over all tasks and are all that the next mixture needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.kernels import to_matrix
from centrum.operators import lloyd

MAX_ROUNDS, LEAST_GAIN, ADDED_VARIANCE = 100, 0.001, 0.01


@dataclass
class Mixture:
    """``k`` components in ``n`` dimensions: weights (k), means (k, n), covariances (k, n, n)."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def probabilities(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's probability of belonging to each component, and its log-likelihood."""
        score = np.empty((len(X), len(self.weights)))
        with np.errstate(divide="ignore"):
            logs = np.log(self.weights)
        for c, (mean, covariance) in enumerate(zip(self.means, self.covariances, strict=True)):
            root = np.linalg.cholesky(covariance)
            apart = np.linalg.solve(root, (X - mean).T)
            score[:, c] = logs[c] - (apart * apart).sum(axis=0) / 2 - np.log(np.diag(root)).sum() - len(mean) * np.log(2 * np.pi) / 2
        most = score.max(axis=1, keepdims=True)
        likely = np.exp(score - most)
        total = likely.sum(axis=1, keepdims=True)
        return likely / total, (most + np.log(total))[:, 0]


def _sums(mixture: Mixture, columns: list[str]):
    """Task-side step: per component the sums of probability, p (x - m) and p (x - m)(x - m)', and of the log-likelihood."""
    k, n = mixture.means.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, 2 + n + n * n))
        for batch in batches:
            X = to_matrix([batch.column(c) for c in columns], n)
            p, likelihood = mixture.probabilities(X)
            total[0, 0] += likelihood.sum()
            for c in range(k):
                away = X - mixture.means[c]
                total[c, 1] += p[:, c].sum()
                total[c, 2 : 2 + n] += p[:, c] @ away
                total[c, 2 + n :] += ((p[:, c, None] * away).T @ away).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(total.tolist())], ["component", "sums"])

    return step


def _pass(points: DataFrame, mixture: Mixture) -> tuple[float, np.ndarray]:
    """Log-likelihood of all points, and the summed rows of :func:`_sums`."""
    k, n = mixture.means.shape
    width = 2 + n + n * n
    parts = points.mapInArrow(_sums(mixture, lloyd.feature_columns(n)), "component int, sums array<double>")
    rows = parts.groupBy("component").agg(*[F.sum(F.get("sums", i)) for i in range(width)]).collect()
    sums = np.array([r[1:] for r in sorted(rows)]).reshape(-1, width)
    return float(sums[0, 0]), sums[:, 1:]


def _refit(mixture: Mixture, sums: np.ndarray, rows: float, added: float) -> Mixture:
    """The components that the sums describe; one without any weight keeps its shape."""
    n = mixture.means.shape[1]
    weight = sums[:, 0]
    held = np.maximum(weight, 1e-300)[:, None]
    away, product = sums[:, 1 : 1 + n] / held, (sums[:, 1 + n :] / held).reshape(-1, n, n)
    covariance = product - away[:, :, None] * away[:, None] + added * np.eye(n)
    some = weight > 1e-12
    return Mixture(weight / rows, np.where(some[:, None], mixture.means + away, mixture.means), np.where(some[:, None, None], covariance, mixture.covariances))


def fit(points: DataFrame, means: np.ndarray, features: str = "features", max_rounds: int = MAX_ROUNDS) -> tuple[Mixture, list[float]]:
    """Fit from given means, equal weights and the covariance of all points.

    Returns the mixture and the mean log-likelihood at the start and after every
    round.  The last round is the first that gains less than ``LEAST_GAIN``.
    """
    k, n = means.shape
    cached = lloyd.prepare_points(points, n, features, k=k * n)
    try:
        one = Mixture(np.ones(1), means[:1], np.eye(n)[None])
        _, sums = _pass(cached, one)
        rows = sums[0, 0]
        spread = _refit(one, sums, rows, 0).covariances
        mixture, history = Mixture(np.full(k, 1 / k), means, np.repeat(spread, k, axis=0)), []
        while True:
            likelihood, sums = _pass(cached, mixture)
            history.append(likelihood / float(rows))
            if len(history) > max_rounds or (len(history) > 1 and history[-1] - history[-2] < LEAST_GAIN):
                return mixture, history
            mixture = _refit(mixture, sums, rows, ADDED_VARIANCE)
    finally:
        lloyd.release_points(cached)


def likeliest(mixture: Mixture, features: str = "features") -> Column:
    """Struct column (cluster, probability) of each row's likeliest component, counted from 1; ties go to the lowest."""

    def choose(v: pa.Array) -> pa.Array:
        X = to_matrix([v], mixture.means.shape[1])
        p = mixture.probabilities(X)[0]
        best = p.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(best + 1, pa.int32()), pa.array(p[np.arange(len(p)), best])], ["cluster", "probability"])

    return F.arrow_udf(choose, "cluster int, probability double").asNondeterministic()(features)
