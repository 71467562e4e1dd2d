"""In-memory forms of a centroid model and of a finished fit.

A model is ``k`` centroids of one dimension ``n`` with ids, held on the driver
because every task needs all of it to score a row.  Its size is bounded
(``MAX_MODEL_CELLS``) and checked before a model is collected or shipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

# Largest k * n accepted for a model shipped to every task (80 MB of doubles).
MAX_MODEL_CELLS = 10_000_000

MODEL_SCHEMA = "cluster int, centroid array<double>"


@dataclass
class CentroidModel:
    clusters: np.ndarray  # int32 ids, ascending
    centroids: np.ndarray  # (k, n) float64, row i belongs to clusters[i]

    def __post_init__(self):
        self.clusters = np.asarray(self.clusters, dtype=np.int32)
        self.centroids = np.asarray(self.centroids, dtype=np.float64)
        if self.centroids.ndim != 2 or len(self.clusters) != self.centroids.shape[0]:
            raise ValueError("centroids must be a (k, n) matrix with one id per row")
        if self.centroids.size > MAX_MODEL_CELLS:
            raise ValueError(f"model of {self.centroids.size} values exceeds {MAX_MODEL_CELLS}")
        order = np.argsort(self.clusters, kind="stable")
        self.clusters = self.clusters[order]
        self.centroids = self.centroids[order]

    @property
    def k(self) -> int:
        return int(self.centroids.shape[0])

    @property
    def dim(self) -> int:
        return int(self.centroids.shape[1])

    @classmethod
    def from_rows(cls, rows) -> "CentroidModel":
        rows = sorted(rows, key=lambda r: r[0])
        return cls(np.array([r[0] for r in rows]), np.array([list(r[1]) for r in rows], dtype=np.float64))

    def rows(self) -> list[tuple[int, list[float]]]:
        return [(int(c), [float(v) for v in x]) for c, x in zip(self.clusters, self.centroids)]

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), MODEL_SCHEMA)


@dataclass
class RoundInfo:
    round: int
    n_settled: int
    max_sq_shift: float
    n_empty: int
    sse: float  # squared error of the assignment made in this round


@dataclass
class FitResult:
    model: CentroidModel
    rounds: int
    converged: bool
    n_rows: np.ndarray  # rows per cluster in the last round, aligned with model.clusters
    history: list[RoundInfo] = field(default_factory=list)
    shifts: np.ndarray | None = None  # squared shift per cluster in the last round

    def summary_rows(self) -> list[tuple]:
        return [
            (int(c), [float(v) for v in x], int(n), self.rounds, self.converged)
            for c, x, n in zip(self.model.clusters, self.model.centroids, self.n_rows)
        ]
