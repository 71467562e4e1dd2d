"""Joining points with a centroid model.

The model has ``k`` rows, so it is never joined as a table: it travels with
the task (checked against ``MAX_MODEL_CELLS``) and each row is scored in
place.  No point is shuffled to label it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.functions.kernels import assign_column, distances_column
from centrum.operators.features import FEATURES
from centrum.operators.model import CentroidModel


def sq_dist_arrays(a: Column, b: Column) -> Column:
    """Squared distance between two array<double> columns of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def assign_clusters(points: DataFrame, model: CentroidModel, features: str = FEATURES, second: bool = False) -> DataFrame:
    """Add ``cluster`` and ``sq_dist`` of the nearest centroid (ties to the lowest id).

    With ``second`` also ``cluster_2`` / ``sq_dist_2``: the nearest other
    centroid, null for a one-centroid model.
    """
    a = assign_column(model, features, second=second)
    out = points.withColumn("_a", a).withColumn("cluster", F.col("_a.cluster")).withColumn("sq_dist", F.col("_a.sq_dist"))
    if second:
        out = out.withColumn("cluster_2", F.col("_a.cluster_2")).withColumn("sq_dist_2", F.col("_a.sq_dist_2"))
    return out.drop("_a")


def centroid_distances(points: DataFrame, model: CentroidModel, features: str = FEATURES) -> DataFrame:
    """``k`` rows per point: ``cluster`` and ``sq_dist`` to every centroid."""
    ids = F.lit([int(c) for c in model.clusters])
    rows = points.withColumn("_d", distances_column(model, features))
    return rows.select(*points.columns, F.inline(F.arrays_zip(ids, F.col("_d"))).alias("cluster", "sq_dist"))
