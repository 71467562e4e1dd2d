"""Lloyd's algorithm on Spark: assign, average, measure movement, repeat.

Each round is one Spark job over the cached feature columns:

    cached points --mapInArrow(nearest + partial sums)--> <= k rows per partition
                  [--groupBy(cluster).sum-->] k rows --collect--> new centroids

Only model-sized results reach the driver, and nothing point-sized is
shuffled: each partition combines its own rows first.  Rounds start a fresh
plan from the cached points, so the plan does not grow with the round count;
if an executor is lost its cached partitions are rebuilt from the short
scan-and-parse lineage.

Semantics: ties go to the lowest cluster id; a cluster that receives no rows
keeps its centroid (count 0, shift 0, so it counts as settled) unless
``on_empty="error"``; a centroid has settled when its squared shift is
strictly below ``epsilon``; the fit stops after the first round in which all
``k`` settle, or after ``max_iter`` rounds (at least one round always runs).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.functions.kernels import PACKED_SCHEMA, pack_points, packed_stats, partial_stats, stats_schema
from centrum.operators.features import FEATURES
from centrum.operators.model import CentroidModel, FitResult, RoundInfo

MAX_ROUNDS = 100
EPSILON = 0.1


WEIGHT = "_weight"


def feature_columns(dim: int) -> list[str]:
    return [f"_x{j}" for j in range(dim)]


# Distance computations (rows x k x n) that one task handles per round before
# more tasks pay off; below it, the per-task start-up cost dominates a round.
CELLS_PER_TASK = 20_000_000


def prepare_points(points: DataFrame, dim: int, features: str = FEATURES, k: int = 1, weight: str | None = None, packed: bool = False) -> DataFrame:
    """Cache the usable points as ``dim`` double columns, sized for the rounds.

    A scan of one small file gives one partition; only then is the input
    spread out (round-robin) so every core takes part.  After caching, when a
    round's work (rows x k x dim) is small the cached partitions are
    coalesced (no shuffle) so a round is not dominated by task start-up.
    Large inputs keep their scan partitioning, however many cores there are
    at the start, and are never shuffled.
    ``weight`` names a column that says how much each point counts in a mean.
    With ``packed`` many points share a row, near ones together with their
    totals, so a round compares only points that lie between centroids; such
    rows serve :func:`fit` and :func:`pass_stats` alone.
    Release with :func:`release_points`.
    """
    cols = feature_columns(dim)
    df = points.select(*[F.get(F.col(features), j).alias(c) for j, c in enumerate(cols)], *([F.col(weight).alias(WEIGHT)] if weight else []))
    spark = points.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism)
    if packed:
        df = df.mapInArrow(pack_points(cols, WEIGHT if weight else None), PACKED_SCHEMA)
    base = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = base.agg(F.sum("n_rows")).first()[0] or 0 if packed else base.count()
    if rows == 0:
        base.unpersist()
        raise ValueError("no usable rows to fit")
    target = max(1, -(-rows * k * dim // CELLS_PER_TASK))
    out = base.coalesce(target) if target < base.rdd.getNumPartitions() else base
    out._centrum_cached = base
    return out


def release_points(points: DataFrame) -> None:
    getattr(points, "_centrum_cached", points).unpersist()


# Values (partitions x k x columns) collected straight to the driver per round;
# above this the partials are first combined by a Spark aggregation.
MAX_DIRECT_VALUES = 500_000


def pass_stats(points: DataFrame, model: CentroidModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, squared errors, weighted coordinate sums and weights per cluster for one assignment pass.

    ``points`` is the output of :func:`prepare_points`.  Each partition
    yields at most ``k`` partial rows; when they hold few values they
    are summed on the driver, otherwise by a ``groupBy(cluster)`` so the
    driver still receives only ``k`` rows.  Arrays align with
    ``model.clusters``.
    """
    n = model.dim
    cols = feature_columns(n)
    weight = WEIGHT if WEIGHT in points.columns else None
    stats = packed_stats(model) if "cells" in points.columns else partial_stats(model, cols, weight)
    parts = points.mapInArrow(stats, stats_schema(n))
    if points.rdd.getNumPartitions() * model.k * (n + 4) > MAX_DIRECT_VALUES:
        parts = parts.groupBy("cluster").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("weight").alias("weight"),
            F.sum("sse").alias("sse"),
            *[F.sum(f"s{j}").alias(f"s{j}") for j in range(n)],
        )
    pos = {int(c): i for i, c in enumerate(model.clusters)}
    cnt = np.zeros(model.k, dtype=np.int64)
    weights = np.zeros(model.k, dtype=np.float64)
    sse = np.zeros(model.k, dtype=np.float64)
    sums = np.zeros((model.k, n), dtype=np.float64)
    for r in parts.collect():
        i = pos[int(r["cluster"])]
        cnt[i] += r["n_rows"]
        weights[i] += r["weight"]
        sse[i] += r["sse"]
        sums[i] += [r[f"s{j}"] for j in range(n)]
    return cnt, sse, sums, weights


def round_stats(points: DataFrame, model: CentroidModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, squared errors and coordinate sums of :func:`pass_stats`."""
    return pass_stats(points, model)[:3]


def squared_shift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Squared distance between matching rows, summed over dimensions in order."""
    d = old[:, 0] - new[:, 0]
    out = d * d
    for j in range(1, old.shape[1]):
        d = old[:, j] - new[:, j]
        out = out + d * d
    return out


def update_centroids(model: CentroidModel, weights: np.ndarray, sums: np.ndarray, on_empty: str = "keep") -> CentroidModel:
    """New centroid = mean of the cluster's rows; an empty cluster keeps its centroid."""
    empty = weights == 0
    if on_empty == "error" and empty.any():
        raise ValueError(f"clusters without rows: {model.clusters[empty].tolist()}")
    if on_empty not in ("keep", "error"):
        raise ValueError("on_empty must be 'keep' or 'error'")
    new = model.centroids.copy()
    full = ~empty
    new[full] = sums[full] / weights[full, None]
    return CentroidModel(model.clusters.copy(), new)


def lloyd_round(points: DataFrame, model: CentroidModel, epsilon: float = EPSILON, on_empty: str = "keep"):
    """One round: returns (new model, counts, squared shifts, settled flags, sse)."""
    cnt, sse, sums, weights = pass_stats(points, model)
    new = update_centroids(model, weights, sums, on_empty)
    shift = squared_shift(model.centroids, new.centroids)
    return new, cnt, shift, shift < epsilon, float(sse.sum())


def fit(
    points: DataFrame,
    start: CentroidModel,
    max_iter: int = MAX_ROUNDS,
    epsilon: float = EPSILON,
    on_empty: str = "keep",
    rounds_done: int = 0,
    on_round: Callable[[FitResult], None] | None = None,
) -> FitResult:
    """Refine ``start`` on prepared points until every centroid settles or the cap.

    ``rounds_done`` resumes a stopped fit: the cap counts those rounds and at
    least one more runs.  ``on_round`` gets the fit as it stands after each
    round, e.g. to save the centroids so a later restart can continue.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    model = start
    history: list[RoundInfo] = []
    r = rounds_done
    while True:
        r += 1
        model, cnt, shift, settled, sse = lloyd_round(points, model, epsilon, on_empty)
        history.append(RoundInfo(r, int(settled.sum()), float(shift.max()), int((cnt == 0).sum()), sse))
        now = FitResult(model, r, bool(settled.all()), cnt, history, shift)
        if on_round is not None:
            on_round(now)
        if now.converged or r >= max_iter:
            return now


def fit_dataframe(points: DataFrame, start: CentroidModel, features: str = FEATURES, **kwargs) -> FitResult:
    """Cache ``points[features]``, fit, and release the cache."""
    cached = prepare_points(points, start.dim, features, k=start.k, packed=True)
    try:
        return fit(cached, start, **kwargs)
    finally:
        release_points(cached)


def evaluate(points: DataFrame, model: CentroidModel) -> tuple[np.ndarray, np.ndarray]:
    """Rows and squared error per cluster under ``model`` (prepared points)."""
    cnt, sse, _ = round_stats(points, model)
    return cnt, sse
