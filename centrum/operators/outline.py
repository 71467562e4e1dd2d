"""Convex outlines of clusters, from outlines of their parts.

Only corners of a part can be corners of the whole.  Every task therefore sends
the outline of its own points, a few dozen corners however many points it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def corners(points: np.ndarray) -> np.ndarray:
    """The corners of the smallest convex shape around the points (rows), each once, in order around it.

    Points on one line have its two ends as corners.
    """
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points

    def half(row: list[list[float]]) -> list[list[float]]:
        out: list[list[float]] = []
        for x, y in row:
            while len(out) > 1 and (out[-1][0] - out[-2][0]) * (y - out[-2][1]) <= (out[-1][1] - out[-2][1]) * (x - out[-2][0]):
                out.pop()
            out.append([x, y])
        return out[:-1]

    row = points.tolist()
    return np.array(half(row) + half(row[::-1]))


def area(outline: np.ndarray) -> float:
    """Area within the corners."""
    x, y = (outline - outline[0]).T
    return abs(float(x @ np.roll(y, -1) - y @ np.roll(x, -1))) / 2


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cluster, n, x, y) to one row per cluster: summed ``n`` and the outline around all points."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        cluster, n = batch.column("cluster").to_numpy(), batch.column("n").to_numpy()
        sizes = np.diff(batch.column("x").offsets.to_numpy())
        points = np.column_stack([batch.column(c).flatten().to_numpy() for c in "xy"])
        owner = np.repeat(cluster, sizes)
        for c in np.unique(cluster):
            old, outline = found.get(c, (0, np.zeros((0, 2))))
            found[c] = old + int(n[cluster == c].sum()), corners(np.vstack([outline, points[owner == c]]))
    if found:
        columns = [pa.array(list(found), pa.int32()), pa.array([n for n, _ in found.values()], pa.int64()), *(pa.array([o[:, i].tolist() for _, o in found.values()], pa.list_(pa.float64())) for i in range(2))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([area(o) for _, o in found.values()])], ["cluster", "n", "x", "y", "area"])


def outlines(labeled: DataFrame) -> DataFrame:
    """(cluster, n, x, y, area) of every cluster in ``labeled`` (cluster, x, y): rows, and the corners' coordinates."""
    schema = "cluster int, n long, x array<double>, y array<double>, area double"
    parts = labeled.selectExpr("cluster", "1L AS n", "array(x) AS x", "array(y) AS y").mapInArrow(_add_up, schema)
    # one small row per task and cluster is left
    return parts.repartition("cluster").mapInArrow(_add_up, schema)
