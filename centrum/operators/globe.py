"""Clusters on the sphere: distances are great-circle angles, centres are directions.

A place is the unit vector that points to it.  The nearest of two centres by
angle is also the nearest by straight line, so assignment is that of any other
fit, and the new centre is the direction of the summed vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.operators import lloyd
from centrum.operators.model import CentroidModel, FitResult, RoundInfo


def direction(latitude: Column, longitude: Column) -> Column:
    """The unit vector of a place given in degrees."""
    p, q = F.radians(latitude), F.radians(longitude)
    return F.array(F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p))


def directions(places: np.ndarray) -> np.ndarray:
    """The same for rows of (latitude, longitude)."""
    p, q = np.radians(places).T
    return np.column_stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)])


def places(vectors: np.ndarray) -> np.ndarray:
    """Rows of (latitude, longitude) in degrees that the vectors point to."""
    x, y, z = vectors.T
    return np.degrees(np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]))


def degrees_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angle between matching unit vectors, exact for small ones too."""
    return np.degrees(np.arctan2(np.linalg.norm(np.cross(a, b), axis=1), (a * b).sum(axis=1)))


def fit(points: DataFrame, start: np.ndarray, max_iter: int = lloyd.MAX_ROUNDS, epsilon: float = lloyd.EPSILON, features: str = "direction") -> FitResult:
    """Refine ``start`` (unit vectors) until every centre moves less than ``epsilon`` squared degrees of arc.

    A centre without places, or whose places cancel out, stays where it is.
    """
    model, history = CentroidModel(np.arange(1, len(start) + 1), start), []
    cached = lloyd.prepare_points(points, 3, features, k=model.k, packed=True)
    try:
        while True:
            rows, sse, sums, _ = lloyd.pass_stats(cached, model)
            length = np.linalg.norm(sums, axis=1)
            moved = length > 1e-12 * np.maximum(rows, 1)
            new = np.where(moved[:, None], sums / np.where(moved, length, 1)[:, None], model.centroids)
            shift = degrees_apart(model.centroids, new) ** 2
            history.append(RoundInfo(len(history) + 1, int((shift < epsilon).sum()), float(shift.max()), int((rows == 0).sum()), float(sse.sum())))
            model = CentroidModel(model.clusters, new)
            if (shift < epsilon).all() or len(history) >= max_iter:
                return FitResult(model, len(history), bool((shift < epsilon).all()), rows, history, shift)
    finally:
        lloyd.release_points(cached)
