"""Stored centroid sets and saved models: validation, loading, saving.

A centroid set is a group of rows ``(set_id, cluster, centroid)``; a saved
model is a Parquet folder of ``(cluster int, centroid array<double>)``.  Both
are checked with one Spark aggregation before anything is collected: ids must
be exactly ``1..k`` once each and centroids non-null, non-empty, of one length
and finite.  Only a set that passes (and whose size is within the model bound)
reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import INFINITY
from centrum.operators.model import MAX_MODEL_CELLS, MODEL_SCHEMA, CentroidModel
from centrum.sources.tables import read_table

REASONS = ("bad_ids", "null_centroid", "mixed_dims", "bad_value")


def _bad_element(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INFINITY))


def set_checks(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group of ``keys``: k, dim, valid, reason.

    ``reason`` is the first failing check in the order bad_ids,
    null_centroid, mixed_dims, bad_value; ``dim`` is the common centroid
    length, or null when lengths differ or a centroid is null.
    """
    size = F.when(F.col("centroid").isNotNull(), F.size("centroid"))
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.count_distinct("cluster").alias("n_ids"),
        F.min("cluster").alias("min_id"),
        F.max("cluster").alias("max_id"),
        F.count_if(F.col("cluster").isNull()).alias("null_ids"),
        F.count_if(F.col("centroid").isNull() | (size == 0)).alias("n_null"),
        F.count_if(F.col("centroid").isNull()).alias("n_absent"),
        F.min(size).alias("min_dim"),
        F.max(size).alias("max_dim"),
        F.count_if(F.exists("centroid", _bad_element)).alias("n_bad"),
    )
    k = F.col("k")
    bad_ids = (F.col("null_ids") > 0) | (F.col("n_ids") != k) | (F.col("min_id") != 1) | (F.col("max_id") != k)
    reason = (
        F.when(bad_ids, F.lit("bad_ids"))
        .when(F.col("n_null") > 0, F.lit("null_centroid"))
        .when(F.col("min_dim") != F.col("max_dim"), F.lit("mixed_dims"))
        .when(F.col("n_bad") > 0, F.lit("bad_value"))
    )
    dim = F.when((F.col("n_absent") == 0) & (F.col("min_dim") == F.col("max_dim")), F.col("min_dim"))
    return agg.select(
        *keys,
        k.cast("int").alias("k"),
        dim.cast("int").alias("dim"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def validate_centroid_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored centroid set: ``set_id, k, dim, valid, reason``."""
    return set_checks(read_table(spark, tables_dir, "centroid_sets"), ["set_id"])


# Largest number of centroid rows read to the driver when loading a model.
MAX_MODEL_ROWS = 1_000_000


def check_model_rows(rows: list) -> tuple[int, int | None, str | None]:
    """(k, dim, reason) for collected (cluster, centroid) rows; same rules as :func:`set_checks`."""
    k = len(rows)
    ids = [r[0] for r in rows]
    cents = [r[1] for r in rows]
    lengths = {len(c) for c in cents if c is not None}
    dim = lengths.pop() if len(lengths) == 1 and all(c is not None for c in cents) else None
    if any(i is None for i in ids) or sorted(ids) != list(range(1, k + 1)):
        return k, dim, "bad_ids"
    if any(c is None or len(c) == 0 for c in cents):
        return k, dim, "null_centroid"
    if len({len(c) for c in cents}) > 1:
        return k, dim, "mixed_dims"
    if any(v is None or math.isnan(v) or math.isinf(v) for c in cents for v in c):
        return k, dim, "bad_value"
    return k, dim, None


def _checked_model(rows_df: DataFrame, what: str, k: int | None = None, dim: int | None = None) -> CentroidModel:
    size = rows_df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("centroid")).alias("cells")).first()
    if size["n"] > MAX_MODEL_ROWS or (size["cells"] or 0) > MAX_MODEL_CELLS:
        raise ValueError(f"{what}: {size['n']} centroids of {size['cells']} values are too many to ship to tasks")
    rows = rows_df.select("cluster", "centroid").collect()
    if not rows:
        raise ValueError(f"{what}: no centroids")
    got_k, got_dim, reason = check_model_rows(rows)
    if reason is not None:
        raise ValueError(f"{what}: invalid model ({reason})")
    if k is not None and got_k != k:
        raise ValueError(f"{what}: model has {got_k} centroids, expected {k}")
    if dim is not None and got_dim != dim:
        raise ValueError(f"{what}: model has dimension {got_dim}, expected {dim}")
    return CentroidModel.from_rows(rows)


def load_centroid_set(
    spark: SparkSession, tables_dir: str, set_id: str, k: int | None = None, dim: int | None = None
) -> CentroidModel:
    """Load one validated set from the centroid_sets table."""
    df = read_table(spark, tables_dir, "centroid_sets").where(F.col("set_id") == F.lit(set_id))
    return _checked_model(df.select("cluster", "centroid"), f"centroid set {set_id!r}", k, dim)


def save_model(spark: SparkSession, model: CentroidModel, path: str) -> None:
    """Write the model as (cluster, centroid) Parquet, replacing an earlier one.

    Called only after a fit has finished, with the ``k`` rows already on the
    driver, so a failed fit never touches the previous model.
    """
    model.to_df(spark).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str, k: int | None = None, dim: int | None = None) -> CentroidModel:
    df = spark.read.schema(MODEL_SCHEMA).parquet(path)
    return _checked_model(df, f"model at {path}", k, dim)
