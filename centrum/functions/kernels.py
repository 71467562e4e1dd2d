"""Vectorised nearest-centroid kernels, run inside Spark tasks over Arrow batches.

Finding the nearest of ``k`` centroids is ``k * n`` multiply-adds per row.
Written as Spark SQL expressions (higher-order functions, or one unrolled
expression per centroid) it falls out of whole-stage code generation once the
model has a few dozen centroids, and a round over 250,000 rows with ``k = 50``
took 1.7-3.2 s on ``local[8]``; the same work in NumPy over Arrow batches took
0.4 s.  So only this distance argmin runs in Python; parsing, filtering,
grouping and joining stay in the JVM.

Distances are squared Euclidean, accumulated over dimensions in order
(``(x0-c0)^2 + (x1-c1)^2 + ...``), exactly like the SQL expression.  The model
is held ordered by cluster id and ``argmin`` returns the first minimum, so ties
go to the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound on the distance matrix held at once inside a task (rows x k).
_MAX_CELLS = 4_000_000


def squared_distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """(m, k) matrix of squared distances, summed over dimensions in order."""
    d = X[:, 0:1] - C[None, :, 0]
    d = d * d
    for j in range(1, C.shape[1]):
        t = X[:, j : j + 1] - C[None, :, j]
        d += t * t
    return d


#: Rows of either side whose distances are held at once; they fit a core's cache.
TILE_ROWS, TILE_COLUMNS = 128, 1024
#: Squared distances below this share of the squared lengths are computed from the differences.
CLOSE = 1e-10


def distance_sums(X: np.ndarray, Y: np.ndarray, v: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances between all rows of ``X`` and ``Y``, summed for each row of ``X`` (``Y`` weighs ``w``) and of ``Y`` (``X`` weighs ``v``).

    A matrix product gives |x|^2 + |y|^2 - 2xy, which is much faster than
    differences, but too coarse for very close points; those are done anew.
    """
    to_x, to_y = np.zeros(len(X)), np.zeros(len(Y))
    if not len(X) or not len(Y):
        return to_x, to_y
    middle = np.median(Y, axis=0)
    X, Y = X - middle, Y - middle
    xx, yy = (X * X).sum(axis=1), (Y * Y).sum(axis=1)
    left, right = np.column_stack([-2 * X, xx, np.ones(len(X))]), np.vstack([Y.T, np.ones(len(Y)), yy])
    for j in range(0, len(Y), TILE_COLUMNS):
        columns = slice(j, j + TILE_COLUMNS)
        part, longest = np.ascontiguousarray(right[:, columns]), yy[columns].max()
        for i in range(0, len(X), TILE_ROWS):
            rows = slice(i, i + TILE_ROWS)
            d = left[rows] @ part
            close = CLOSE * (xx[rows].max() + longest)
            if d.min() <= close:
                a, b = np.nonzero(d <= close)
                d[a, b] = ((X[i + a] - Y[j + b]) ** 2).sum(axis=1)
            np.sqrt(d, out=d)
            to_x[rows] += d @ w[columns]
            to_y[columns] += v[rows] @ d
    return to_x, to_y


#: From this many rows on, whole columns are compared with one centroid after the other.
MANY_ROWS = 1_000


def _nearest_by_column(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`nearest`: one distance per row at a time is much faster than short rows of a matrix."""
    columns, kind = np.ascontiguousarray(X.T), np.min_scalar_type(len(C))
    least, idx = np.full(len(X), np.inf), np.zeros(len(X), kind)
    d, t, less = np.empty(len(X)), np.empty(len(X)), np.empty(len(X), bool)
    for i, centroid in enumerate(C):
        np.subtract(columns[0], centroid[0], out=d)
        np.multiply(d, d, out=d)
        for column, c in zip(columns[1:], centroid[1:], strict=True):
            np.subtract(column, c, out=t)
            np.multiply(t, t, out=t)
            np.add(d, t, out=d)
        np.less(d, least, out=less)
        np.minimum(d, least, out=least)
        np.maximum(idx, less * kind.type(i), out=idx)  # i only grows
    return idx.astype(np.int64), least


def nearest(X: np.ndarray, C: np.ndarray, second: bool = False):
    """Index of the nearest centroid and its squared distance for each row.

    With ``second`` also returns the index and distance of the nearest *other*
    centroid (lowest index among ties), or -1 and NaN when ``k == 1``.
    """
    m = X.shape[0]
    k = C.shape[0]
    if m >= MANY_ROWS and not second:
        return _nearest_by_column(X, C)
    idx = np.empty(m, dtype=np.int64)
    d1 = np.empty(m, dtype=np.float64)
    idx2 = np.full(m, -1, dtype=np.int64)
    d2 = np.full(m, np.nan, dtype=np.float64)
    step = max(1, _MAX_CELLS // max(k, 1))
    for lo in range(0, m, step):
        hi = min(m, lo + step)
        d = squared_distances(X[lo:hi], C)
        rows = np.arange(hi - lo)
        i = np.argmin(d, axis=1)
        idx[lo:hi] = i
        d1[lo:hi] = d[rows, i]
        if second and k > 1:
            d[rows, i] = np.inf
            j = np.argmin(d, axis=1)
            idx2[lo:hi] = j
            d2[lo:hi] = d[rows, j]
    return (idx, d1, idx2, d2) if second else (idx, d1)


#: Rows that share one list of candidates, and the least number of centroids for which lists pay off.
BLOCK_ROWS, MANY = 256, 32


def nearest_in_blocks(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The same as :func:`nearest`, and how many distances it took.

    Every block of rows has a bounding box.  A centroid whose least distance to
    the box exceeds another one's greatest distance is nearest to none of its
    rows, and is left out for the whole block.  The bounds are rounded like the
    distances themselves, so ties come out alike.  Rows should be in an order
    that keeps near ones together.
    """
    idx, dist, taken = np.empty(len(X), np.int64), np.empty(len(X)), 0
    begins = np.arange(0, len(X), BLOCK_ROWS)
    if not len(begins):
        return idx, dist, taken
    low, high = np.minimum.reduceat(X, begins), np.maximum.reduceat(X, begins)
    near, far = np.zeros((len(begins), len(C))), np.zeros((len(begins), len(C)))
    for j in range(C.shape[1]):
        a, b = low[:, j, None] - C[:, j], C[:, j] - high[:, j, None]
        gap, reach = np.maximum(np.maximum(a, b), 0), np.maximum(-a, -b)
        near += gap * gap
        far += reach * reach
    candidates = near <= far.min(axis=1)[:, None]
    for at, mine in zip(begins.tolist(), candidates, strict=True):
        ids, rows = np.flatnonzero(mine), slice(at, at + BLOCK_ROWS)
        d = squared_distances(X[rows], C[ids])
        best = d.argmin(axis=1)
        idx[rows], dist[rows] = ids[best], d[np.arange(len(d)), best]
        taken += d.size
    return idx, dist, taken


def to_matrix(columns: Sequence[pa.Array], n: int) -> np.ndarray:
    """Stack Arrow columns into an (m, n) float64 matrix.

    Either one list<double> column holding n-element vectors, or n double
    columns.  Callers pass only usable rows (no nulls, fixed length).
    """
    if len(columns) == 1 and pa.types.is_list(columns[0].type):
        col = columns[0]
        if isinstance(col, pa.ChunkedArray):
            col = col.combine_chunks()
        values = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        return values.reshape(len(col), n)
    if not columns:
        return np.empty((0, n))
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in columns])


def assign_column(model, features: Column | str, second: bool = False) -> Column:
    """Struct column ``(cluster, sq_dist[, cluster_2, sq_dist_2])`` of the nearest centroid.

    ``features`` is an array<double> column of the model's dimension.  Only
    this column goes to Python; every other column of the row stays in the JVM.
    The function is deterministic but declared otherwise so the optimizer
    neither copies the call into pushed-down filters nor inlines it twice:
    each row is scored exactly once.
    """
    C = np.ascontiguousarray(model.centroids, dtype=np.float64)
    ids = np.asarray(model.clusters, dtype=np.int32)
    n = C.shape[1]

    if second:

        def kernel2(v: pa.Array) -> pa.Array:
            i, d, j, d2 = nearest(to_matrix([v], n), C, second=True)
            mask = j < 0
            return pa.StructArray.from_arrays(
                [
                    pa.array(ids[i], pa.int32()),
                    pa.array(d, pa.float64()),
                    pa.array(ids[np.maximum(j, 0)], pa.int32(), mask=mask),
                    pa.array(d2, pa.float64(), mask=mask),
                ],
                ["cluster", "sq_dist", "cluster_2", "sq_dist_2"],
            )

        udf = F.arrow_udf(kernel2, "cluster int, sq_dist double, cluster_2 int, sq_dist_2 double").asNondeterministic()
    else:

        def kernel(v: pa.Array) -> pa.Array:
            i, d = nearest(to_matrix([v], n), C)
            return pa.StructArray.from_arrays(
                [pa.array(ids[i], pa.int32()), pa.array(d, pa.float64())], ["cluster", "sq_dist"]
            )

        udf = F.arrow_udf(kernel, "cluster int, sq_dist double").asNondeterministic()
    return udf(F.col(features) if isinstance(features, str) else features)


def distances_column(model, features: Column | str) -> Column:
    """array<double> of the squared distances to all centroids, in order of cluster id."""
    C = np.ascontiguousarray(model.centroids, dtype=np.float64)
    k, n = C.shape

    def kernel(v: pa.Array) -> pa.Array:
        d = squared_distances(to_matrix([v], n), C)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(d) + 1) * k, pa.int32()), pa.array(d.ravel()))

    return F.arrow_udf(kernel, "array<double>").asNondeterministic()(F.col(features) if isinstance(features, str) else features)


def stats_schema(n: int) -> str:
    sums = ", ".join(f"s{j} double" for j in range(n))
    return f"cluster int, n_rows long, weight double, sse double, {sums}"


def partial_stats(model, cols: Sequence[str], weight: str | None = None):
    """mapInArrow function: per partition, one row per cluster that got rows.

    Emits ``(cluster, n_rows, weight, sse, s0..s{n-1})`` partial sums accumulated
    over all batches of the partition, so a Lloyd round sends ``k`` rows per
    partition onward instead of every point.  The coordinate sums are weighted
    by the column ``weight``; without one, every row weighs 1.
    """
    C = np.ascontiguousarray(model.centroids, dtype=np.float64)
    ids = np.asarray(model.clusters, dtype=np.int32)
    k, n = C.shape
    names = ["cluster", "n_rows", "weight", "sse"] + [f"s{j}" for j in range(n)]

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cnt = np.zeros(k, dtype=np.int64)
        sse = np.zeros(k, dtype=np.float64)
        total = np.zeros(k, dtype=np.float64)
        sums = np.zeros((n, k), dtype=np.float64)
        for b in batches:
            if b.num_rows == 0:
                continue
            X = to_matrix([b.column(c) for c in cols], n)
            i, d = nearest_in_blocks(X, C)[:2] if k >= MANY else nearest(X, C)
            rows = np.bincount(i, minlength=k)
            cnt += rows
            sse += np.bincount(i, weights=d, minlength=k)
            w = b.column(weight).to_numpy() if weight else None
            total += rows if w is None else np.bincount(i, weights=w, minlength=k)
            for j in range(n):
                sums[j] += np.bincount(i, weights=X[:, j] if w is None else X[:, j] * w, minlength=k)
        keep = cnt > 0
        if keep.any():
            arrays = [
                pa.array(ids[keep], pa.int32()),
                pa.array(cnt[keep], pa.int64()),
                pa.array(total[keep], pa.float64()),
                pa.array(sse[keep], pa.float64()),
            ] + [pa.array(sums[j][keep], pa.float64()) for j in range(n)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return fn


#: Points of one cell, values of one packed row, and the most dimensions in which near points are brought together.
CELL, PACKED_VALUES, MOST_SORTED = 128, 2_000_000, 8
PACKED_SCHEMA = "n_rows long, points binary, weights binary, cells binary"
#: Distances held at once for points whose cell lies between centroids.
CELLS_AT_ONCE = 250_000


def cell_order(X: np.ndarray) -> np.ndarray:
    """An order of the rows in which every ``CELL`` consecutive ones are near each other.

    Rows are halved at the median of their widest dimension, again and again.
    """
    order, todo = np.arange(len(X)), [(0, len(X))]
    while todo:
        begin, end = todo.pop()
        if end - begin <= CELL:
            continue
        part = order[begin:end]
        own = X[part]
        middle = -(-(end - begin) // CELL) // 2 * CELL
        widest = int((own.max(axis=0) / 2 - own.min(axis=0) / 2).argmax())
        order[begin:end] = part[np.argpartition(own[:, widest], middle)]
        todo += [(begin, begin + middle), (begin + middle, end)]
    return order


def pack_points(cols: Sequence[str], weight: str | None = None):
    """mapInArrow function: many points to a row of ``PACKED_SCHEMA``, with totals for each cell of near points.

    A cell's totals are its rows, weight, squared error about its mean, and per
    dimension the least and greatest value, the mean and the weighted sum.
    """
    n = len(cols)

    def pack(X: np.ndarray, w: np.ndarray | None) -> pa.RecordBatch:
        rows = len(X)
        order = cell_order(X) if n <= MOST_SORTED else np.arange(rows)
        order = np.concatenate([order, np.repeat(order[-1:], -rows % CELL)])  # the last cell is filled up with its last point
        real = (np.arange(len(order)) < rows).astype(np.float64).reshape(-1, CELL)
        points = np.ascontiguousarray(X[order].T).reshape(n, -1, CELL)
        weights = real if w is None else w[order].reshape(-1, CELL) * real
        count = real.sum(axis=1)
        low, high = points.min(axis=2), points.max(axis=2)
        mean = low + ((points - low[:, :, None]) * real).sum(axis=2) / count
        error = (((points - mean[:, :, None]) ** 2).sum(axis=0) * real).sum(axis=1)
        cells = np.vstack([count, weights.sum(axis=1), error, low, high, mean, (points * weights).sum(axis=2)])
        data = [points.tobytes(), None if w is None else weights.tobytes(), cells.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), *[pa.array([d], pa.binary()) for d in data]], ["n_rows", "points", "weights", "cells"])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for b in batches:
            if b.num_rows:
                held.append((to_matrix([b.column(c) for c in cols], n), b.column(weight).to_numpy().astype(np.float64) if weight else None))
                rows += b.num_rows
            if rows * n >= PACKED_VALUES:
                yield pack(np.concatenate([x for x, _ in held]), np.concatenate([w for _, w in held]) if weight else None)
                held, rows = [], 0
        if held:
            yield pack(np.concatenate([x for x, _ in held]), np.concatenate([w for _, w in held]) if weight else None)

    return fn


def packed_stats(model):
    """The same as :func:`partial_stats`, for rows of :func:`pack_points`.

    A centroid whose least distance to a cell's bounding box exceeds another
    one's greatest distance is nearest to none of its points.  Where that leaves
    one centroid, the cell's totals are added as they are; only the points of
    other cells are compared, each with the centroids left for its cell.
    """
    C = np.ascontiguousarray(model.centroids, dtype=np.float64)
    ids = np.asarray(model.clusters, dtype=np.int32)
    k, n = C.shape
    names = ["cluster", "n_rows", "weight", "sse"] + [f"s{j}" for j in range(n)]

    def add(total: np.ndarray, own: np.ndarray, values: Sequence[np.ndarray | None]) -> None:
        for row, v in zip(total, values, strict=True):
            row += np.bincount(own, weights=v, minlength=k)[:k]

    def compare(points: np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest of each cell's centroids ``mine`` (ascending) and its squared distance, per point."""
        own, least = np.repeat(mine[:, :1], CELL, axis=1), np.full(points.shape[1:], np.inf)
        for c in mine.T:
            d = points[0] - C[c, 0, None]
            d *= d
            for j in range(1, n):
                t = points[j] - C[c, j, None]
                t *= t
                d += t
            np.copyto(own, c[:, None], where=d < least)
            np.minimum(d, least, out=least)
        return own, least

    def visit(total: np.ndarray, rows: int, points: np.ndarray, weights: np.ndarray | None, cells: np.ndarray) -> None:
        low, high, mean, sums = cells[3:].reshape(4, n, -1)
        near, far = np.zeros((len(low[0]), k)), np.zeros((len(low[0]), k))
        for j in range(n):
            a, b = low[j][:, None] - C[:, j], C[:, j] - high[j][:, None]
            gap, reach = np.maximum(np.maximum(a, b), 0), np.maximum(-a, -b)
            near += gap * gap
            far += reach * reach
        left = near <= far.min(axis=1)[:, None]
        many = left.sum(axis=1)
        whole = np.flatnonzero(many == 1)
        own = left[whole].argmax(axis=1)
        apart = ((mean[:, whole] - C[own].T) ** 2).sum(axis=0)
        add(total, own, [cells[0, whole], cells[1, whole], cells[2, whole] + cells[0, whole] * apart, *sums[:, whole]])
        for m in np.unique(many[many > 1]):
            split = np.flatnonzero(many == m)
            for at in range(0, len(split), step := max(1, CELLS_AT_ONCE // CELL)):
                part = split[at : at + step]
                own, d = compare(points[:, part], np.nonzero(left[part])[1].reshape(-1, m))
                own[part[:, None] * CELL + np.arange(CELL) >= rows] = k  # what only fills up the last cell
                own = own.ravel()
                w = None if weights is None else weights[part].ravel()
                add(total, own, [None, w, d.ravel(), *[x.ravel() if w is None else x.ravel() * w for x in points[:, part]]])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3 + n, k))
        for b in batches:
            for i in range(b.num_rows):
                rows = b.column("n_rows")[i].as_py()
                points, weights, cells = (np.frombuffer(v.as_buffer()) if (v := b.column(c)[i]).is_valid else None for c in ("points", "weights", "cells"))
                points, cells = points.reshape(n, -1, CELL), cells.reshape(3 + 4 * n, -1)
                weights = None if weights is None else weights.reshape(-1, CELL)
                step = max(1, CELLS_AT_ONCE // k)
                for at in range(0, cells.shape[1], step):
                    to = slice(at, at + step)
                    visit(total, rows - at * CELL, points[:, to], None if weights is None else weights[to], cells[:, to])
        keep = total[0] > 0
        if keep.any():
            arrays = [pa.array(ids[keep], pa.int32()), pa.array(total[0, keep].astype(np.int64)), *[pa.array(t[keep]) for t in total[1:]]]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return fn
