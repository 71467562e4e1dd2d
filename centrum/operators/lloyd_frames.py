"""One Lloyd round expressed as a DataFrame plan, for reporting.

The fit loop (``lloyd.fit``) collects sums to the driver each round; this
module gives the same round as a lazy DataFrame: assign, aggregate per
cluster (partial + final hash aggregate), then a left join of the ``k``-row
model so empty clusters keep their centroid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.operators.assign import assign_clusters, sq_dist_arrays
from centrum.operators.features import FEATURES
from centrum.operators.model import CentroidModel


def cluster_means(assigned: DataFrame, dim: int, features: str = FEATURES) -> DataFrame:
    """``cluster, centroid, n_rows`` for clusters with at least one row."""
    return assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.get(F.col(features), j)) for j in range(dim)]).alias("centroid"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def lloyd_step(points: DataFrame, model: CentroidModel, epsilon: float = 0.1, features: str = FEATURES) -> DataFrame:
    """``cluster, centroid, n_rows, sq_shift, settled`` for every cluster of the model."""
    spark = points.sparkSession
    means = cluster_means(assign_clusters(points, model, features), model.dim, features)
    old = F.broadcast(model.to_df(spark).withColumnRenamed("centroid", "old"))
    joined = old.join(means, "cluster", "left")
    centroid = F.coalesce(F.col("centroid"), F.col("old"))
    shift = F.when(F.col("centroid").isNull(), F.lit(0.0)).otherwise(sq_dist_arrays(F.col("old"), F.col("centroid")))
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        centroid.alias("centroid"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        shift.alias("sq_shift"),
        (shift < F.lit(epsilon)).alias("settled"),
    )


def convergence_status(step: DataFrame) -> DataFrame:
    """One row: ``n_settled``, ``k`` and whether all centroids settled."""
    return step.agg(
        F.count_if("settled").cast("int").alias("n_settled"),
        F.count(F.lit(1)).cast("int").alias("k"),
    ).select("n_settled", "k", (F.col("n_settled") == F.col("k")).alias("converged"))


def centroid_shift(old: DataFrame, new: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Match two ``(cluster, centroid)`` tables by id: ``cluster, sq_shift, settled``.

    One row per old cluster; ``sq_shift`` is null (and ``settled`` false) when
    the new table lacks the cluster; clusters only in the new table are ignored.
    """
    o = old.select("cluster", F.col("centroid").alias("_old"))
    n = new.select("cluster", F.col("centroid").alias("_new"))
    shift = F.when(F.col("_new").isNotNull(), sq_dist_arrays(F.col("_old"), F.col("_new")))
    return o.join(n, "cluster", "left").select(
        "cluster", shift.alias("sq_shift"), F.coalesce(shift < F.lit(epsilon), F.lit(False)).alias("settled")
    )
