"""Vector compression: every part of a vector becomes the number of a codebook entry.

Vectors are cut into equal parts, and each part position has its own codebook,
refined by k-means.  Assignment follows ball k-means.  The parts that chose an
entry form a ball around it, and its radius says which other entries can matter:

* an entry is a neighbour only if its distance is at most twice the radius;
* a ball without neighbours is a stable core, whose parts are not even measured;
* otherwise a part at distance d compares the neighbours within 2 d only, the
  rings between one neighbour's half distance and the next one's.

All values are integers, so every comparison is exact and results do not depend
on how rows are spread.  The sums behind new entries change only by parts that
move to another ball.  Each round sends at most parts x entries small rows per
task onward; vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import INFINITY
from centrum.sources.paths import new_run_dir
from centrum.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: The largest component, scaled; beyond it squared distances could overflow.
LARGEST = 2**26
NOT_MEASURED = -1


@dataclass
class Balls:
    """Codebooks (parts, entries, width) and an upper bound of each ball's radius; -1 for an empty one."""

    entries: np.ndarray
    radius: np.ndarray

    def apart(self, part: int) -> np.ndarray:
        """Squared distances between the entries of one codebook."""
        e = self.entries[part]
        return ((e[:, None] - e[None]) ** 2).sum(axis=2)

    def neighbours(self, part: int) -> np.ndarray:
        """Which entries (columns) may be nearer to some part in each ball (rows) than its own entry."""
        near = np.sqrt(self.apart(part)) <= 2 * self.radius[part][:, None]
        return near & ~np.eye(len(near), dtype=bool)


def assign(vectors: np.ndarray, codes: np.ndarray | None, balls: Balls, measure: bool) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part (rows, parts) and its squared distance; ties go to the lower number.

    ``codes`` holds the entries chosen last time, None at first.  Parts in
    stable cores keep theirs, with distance -1 unless ``measure`` asks for it.
    """
    rows, (parts, entries, width) = len(vectors), balls.entries.shape
    vectors = vectors.reshape(rows, parts, width)
    new, distance = np.zeros((rows, parts), np.int64), np.full((rows, parts), NOT_MEASURED)
    for p in range(parts):
        x, e = vectors[:, p], balls.entries[p]
        if codes is None:
            every = np.stack([((x - c) ** 2).sum(axis=1) for c in e], axis=1)
            new[:, p] = every.argmin(axis=1)
            distance[:, p] = every[np.arange(rows), new[:, p]]
            continue
        new[:, p], apart, neighbours = codes[:, p], balls.apart(p), balls.neighbours(p)
        for i in np.unique(codes[:, p]):
            near = np.flatnonzero(neighbours[i])
            if not len(near) and not measure:
                continue
            own = np.flatnonzero(codes[:, p] == i)
            least = ((x[own] - e[i]) ** 2).sum(axis=1)
            best, from_own = np.full(len(own), i), 4 * least
            for j in near[np.argsort(apart[i, near], kind="stable")]:
                ring = np.flatnonzero(from_own >= apart[i, j])
                if not len(ring):
                    break  # the other neighbours are farther still
                d = ((x[own[ring]] - e[j]) ** 2).sum(axis=1)
                better = (d < least[ring]) | ((d == least[ring]) & (j < best[ring]))
                least[ring[better]], best[ring[better]] = d[better], j
            new[own, p], distance[own, p] = best, least
    return new, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), kind))


def _code(balls: Balls, measure: bool):
    """Task-side step: (.., v, code, old, distance) with the codes of these balls; ``old`` are the ones before."""
    parts, _, width = balls.entries.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = None if batch.column("code").null_count else _matrix(batch.column("code"), parts)
            codes, distance = assign(_matrix(batch.column("v"), parts * width), before, balls, measure)
            kept = batch.select([c for c in batch.schema.names if c not in ("code", "old", "distance")])
            columns = [*kept.columns, _lists(codes, pa.int8()), batch.column("code"), _lists(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "code", "old", "distance"])

    return step


def _moves(parts: int, entries: int, width: int):
    """Task-side step: per ball, how its number of parts and their sums change, and the farthest measured part."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change, far = np.zeros((parts * entries, width + 1), np.int64), np.full(parts * entries, NOT_MEASURED)
        for batch in batches:
            v = _matrix(batch.column("v"), parts * width).reshape(-1, parts, width)
            code, distance = _matrix(batch.column("code"), parts), _matrix(batch.column("distance"), parts)
            old = np.full_like(code, -1) if batch.column("old").null_count else _matrix(batch.column("old"), parts)
            for p in range(parts):
                np.maximum.at(far, p * entries + code[:, p], distance[:, p])
                moved = np.flatnonzero(code[:, p] != old[:, p])
                whole = np.column_stack([np.ones(len(moved), np.int64), v[moved, p]])
                np.add.at(change, p * entries + code[moved, p], whole)
                left = old[moved, p] >= 0
                np.subtract.at(change, p * entries + old[moved, p][left], whole[left])
        told = np.flatnonzero(change.any(axis=1) | (far >= 0))
        yield pa.RecordBatch.from_arrays([pa.array(told), _lists(change[told], pa.int64()), pa.array(far[told])], ["ball", "change", "far"])

    return step


def _refine(rows: DataFrame, balls: Balls, totals: np.ndarray) -> Balls:
    """Entries moved to the floored means of their balls; ``totals`` (count and sums per ball) is brought up to date."""
    parts, entries, width = balls.entries.shape
    moved = rows.mapInArrow(_moves(parts, entries, width), "ball long, change array<long>, far long")
    changes = [F.sum(F.get("change", i)).alias(f"c{i}") for i in range(width + 1)]
    measured = np.full(parts * entries, NOT_MEASURED)
    for r in moved.groupBy("ball").agg(F.max("far"), *changes).collect():
        measured[r.ball] = r[1]
        totals[r.ball] += np.array(r[2:])
    used = totals[:, 0] > 0
    new = balls.entries.reshape(-1, width).copy()
    new[used] = totals[used, 1:] // totals[used, :1]
    shift = np.sqrt(((new - balls.entries.reshape(-1, width)) ** 2).sum(axis=1))
    # parts of a stable core were not measured, but are no farther than before; a hair more covers rounding
    core = np.concatenate([~balls.neighbours(p).any(axis=1) for p in range(parts)])
    radius = np.maximum(np.sqrt(np.maximum(measured, 0)), np.where(core, balls.radius.ravel(), 0))
    radius = np.where(used, (radius + shift) * (1 + 1e-9) + 1e-6, 0)
    return Balls(new.reshape(balls.entries.shape), radius.reshape(parts, entries))


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down to an integer; a component too large for exact sums fails the job."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    error = F.raise_error(F.lit(f"a component exceeds {LARGEST // scale}"))
    return F.when(F.forall(scaled, lambda x: F.abs(x) <= LARGEST), scaled).otherwise(error).cast("array<int>")


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(all columns but the vector, _code, _error) of every usable row, and the codebooks.

    ``_code`` lists the entry of each part, ``_error`` sums their squared
    distances, in units of 1 / ``SCALE``.  Codebooks start from the parts of the
    ``entries`` rows with the smallest keys (all rows, if there are fewer); ties
    are broken by the vector.  Rows whose vector is null or holds null or
    non-finite components drop out.  A vector of another length than the first
    one has no code.  Repeated rows are coded alike and count each time.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != INFINITY))
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector]).alias("rest")
    rows = vectors.filter(F.col(vector).isNotNull() & finite).select(rest, quantized(F.col(vector)).alias("v"))
    first = [r.v for r in rows.orderBy(f"rest.`{key}`", "v").limit(entries).collect()]
    size = len(first[0]) if first else 0
    if any(len(v) != size for v in first) or size % parts:
        raise ValueError(f"the first vectors must have one length that {parts} divides")
    none = [F.lit(None).cast(f"array<{kind}>").alias(name) for name, kind in (("code", "tinyint"), ("old", "tinyint"), ("distance", "bigint"))]
    books = np.array(first, np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    if not size:
        return rows.select("rest.*", F.lit(None).cast("array<tinyint>").alias("_code"), F.lit(None).cast("bigint").alias("_error")), books

    state = rows.filter(F.size("v") == size).select("rest", "v", *none).persist(StorageLevel.MEMORY_AND_DISK)
    balls = Balls(books, np.zeros(books.shape[:2]))
    totals = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
    for _ in range(rounds):
        coded = state.mapInArrow(_code(balls, False), state.schema).persist(StorageLevel.MEMORY_AND_DISK)
        balls = _refine(coded, balls, totals)
        state.unpersist()
        state = coded
    folder = f"{new_run_dir(vectors.sparkSession, 'vector-codes')}/coded"
    total = F.aggregate("distance", F.lit(0).cast("bigint"), lambda a, b: a + b)
    state.mapInArrow(_code(balls, True), state.schema).select("rest", F.col("code").alias("_code"), total.alias("_error")).write.parquet(folder)
    state.unpersist()
    done = vectors.sparkSession.read.parquet(folder)
    return done.unionByName(rows.filter(F.size("v") != size).select("rest"), allowMissingColumns=True).select("rest.*", "_code", "_error"), balls.entries


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the embeddings, their error and that of all rows with the same label.

    Returns vec_id, code (two hexadecimal digits a part), error, label_error and
    codebooks_sha256, the digest of all final entries.
    """
    rows, books = compress(read_table(spark, tables_dir, "embeddings"))
    folder = f"{new_run_dir(spark, 'vector-codes')}/labels"
    # saved, so that Spark knows how small it is before it plans the join
    rows.groupBy(F.col("label").alias("own")).agg(F.sum("_error").alias("label_error")).write.parquet(folder)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("_code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return rows.join(spark.read.parquet(folder), F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", code.alias("code"), F.col("_error").alias("error"), "label_error", F.lit(digest).alias("codebooks_sha256")
    )
