"""Exact top-k inner-product search by tiled matrix products.

Rows are packed into tiles of a few thousand vectors, queries too.  Each pair
of a row tile and a query tile is one matrix product; every query keeps only
its best rows of the tile, and a ranked window, limited before and after the
shuffle, merges those short lists into the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.sources.tables import read_table

TILE = 2048


def quantized(vector: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for vectors that are null, empty or hold a null or non-finite component."""
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _tiles(rows: DataFrame) -> DataFrame:
    """Pack (id, v) into rows (dim, ids, values) of at most ``TILE`` vectors of one dimension, within each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims = batch.column("id").to_numpy(zero_copy_only=False), batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(dims)])
            flat = batch.column("v").flatten().to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                own = own[np.argsort(ids[own], kind="stable")]
                for at in range(0, len(own), TILE):
                    part = own[at : at + TILE]
                    values = flat[ends[part][:, None] + np.arange(dim)].astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"dim": pa.array([dim], pa.int32()), "ids": pa.array([ids[part]], pa.list_(pa.int64())), "values": pa.array([values.tobytes()], pa.binary())})

    return rows.mapInArrow(pack, "dim int, ids array<long>, values binary")


def _best_of_tile(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.array(row["ids"]), np.array(row["query_ids"])
                r = np.frombuffer(row["values"], np.int64).reshape(len(ids), -1)
                q = np.frombuffer(row["query_values"], np.int64).reshape(len(queries), -1)
                if float(np.abs(r).max()) * float(np.abs(q).max()) * r.shape[1] < 2**53:
                    scores = (q.astype(np.float64) @ r.T.astype(np.float64)).astype(np.int64)  # exact, and much faster
                else:
                    scores = q @ r.T
                least = np.iinfo(np.int64).min
                scores[queries[:, None] == ids[None, :]] = least
                at = np.arange(len(queries))
                for _ in range(min(k, len(ids))):  # argmax takes the first of equals, and ids ascend
                    top = scores.argmax(axis=1)
                    found = scores[at, top]
                    keep = found > least
                    yield pa.RecordBatch.from_pydict({"query_id": queries[keep], "vec_id": ids[top[keep]], "score": found[keep]})
                    scores[at, top] = least

    return best


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have a long ``id`` and ``v array<long>``.  A row never answers
    the query of its own id, vectors meet only those of their own dimension,
    ties go to the smaller id, and rows or queries with a null take no part.
    """
    usable = "id IS NOT NULL AND v IS NOT NULL"
    q = _tiles(queries.filter(usable).dropDuplicates(["id"])).select(F.col("dim").alias("query_dim"), F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    # tiles, not rows, are paired: a stated query set against all rows
    pairs = _tiles(rows.filter(usable)).join(q, F.col("dim") == F.col("query_dim"))
    found = pairs.mapInArrow(_best_of_tile(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best rows for every embedding whose vec_id is divisible by ``every``."""
    rows = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), quantized().alias("v"))
    return top_k(rows, rows.filter(F.col("id") % every == 0), k)
