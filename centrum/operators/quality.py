"""Quality measures over labeled rows (``cluster``, ``sq_dist``, ``features``).

All of them are hash aggregates with map-side combine, so a cluster holding a
third of the rows is pre-aggregated in every task before the shuffle; the
per-cluster results (``k`` rows) are joined back by broadcast only where a
row-level answer needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.operators.model import CentroidModel

# Relative rank error of percentile sketches is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _all_clusters(labeled: DataFrame, model: CentroidModel, stats: DataFrame) -> DataFrame:
    spark = labeled.sparkSession
    ids = spark.createDataFrame([(int(c),) for c in model.clusters], "cluster int")
    return F.broadcast(ids).join(stats, "cluster", "left")


def cluster_sizes(labeled: DataFrame, model: CentroidModel) -> DataFrame:
    """Every cluster of the model with ``n_rows`` and its ``share`` of all rows (null when there are none)."""
    counts = labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    out = _all_clusters(labeled, model, counts).select("cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))
    # ``out`` has one row per cluster (k rows), so a window over all of it is cheap.
    total = F.sum("n_rows").over(Window.partitionBy())
    return out.select("cluster", "n_rows", F.try_divide("n_rows", total).alias("share"))


def within_cluster_sse(labeled: DataFrame, model: CentroidModel) -> DataFrame:
    stats = labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("s"))
    out = _all_clusters(labeled, model, stats)
    n = F.coalesce("n", F.lit(0)).cast("long")
    return out.select(
        "cluster",
        n.alias("n_rows"),
        F.coalesce("s", F.lit(0.0)).alias("sse"),
        F.when(n > 0, F.col("s") / n).alias("mean_sq_dist"),
    )


def cluster_profiles(labeled: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Per cluster and dimension (1-based): n, min, max, mean, sample stddev."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for j in range(dim):
        v = F.get(F.col(features), j)
        aggs += [
            F.min(v).alias(f"min{j}"),
            F.max(v).alias(f"max{j}"),
            F.avg(v).alias(f"mean{j}"),
            F.stddev_samp(v).alias(f"sd{j}"),
        ]
    per = labeled.groupBy("cluster").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(j + 1).alias("dim"),
                F.col(f"min{j}").alias("min_value"),
                F.col(f"max{j}").alias("max_value"),
                F.col(f"mean{j}").alias("mean_value"),
                F.when(F.col("n_rows") > 1, F.col(f"sd{j}")).alias("stddev_value"),
            )
            for j in range(dim)
        ]
    )
    return per.select("cluster", "n_rows", F.inline(rows)).select(
        "cluster", "dim", "n_rows", "min_value", "max_value", "mean_value", "stddev_value"
    )


def country_mix(labeled: DataFrame, country: str = "country") -> DataFrame:
    """Per cluster: rows, distinct countries, the most frequent one (ties by byte order) and its share."""
    per = labeled.groupBy("cluster", country).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col(country).alias("c")))
    agg = per.groupBy("cluster").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_countries"), best.alias("best")
    )
    return agg.select(
        "cluster",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_countries").cast("long").alias("n_countries"),
        F.col("best.c").alias("top_country"),
        (-F.col("best.neg_n") / F.col("n_rows")).alias("top_share"),
    )


def representatives(labeled: DataFrame, key: str, extra: str) -> DataFrame:
    """Per cluster the row with least ``sq_dist`` (ties to the smallest ``key``)."""
    best = F.min(F.struct("sq_dist", key, extra)).alias("b")
    return labeled.groupBy("cluster").agg(best).select("cluster", f"b.{key}", f"b.{extra}", "b.sq_dist")


def farthest(labeled: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Top ``n`` rows per cluster by ``sq_dist`` descending, ties by ``key`` ascending.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so each task sends at most ``n`` rows per cluster.
    """
    w = Window.partitionBy("cluster").orderBy(F.col("sq_dist").desc(), F.col(key).asc())
    return (
        labeled.select("cluster", key, "sq_dist")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster", F.col("rank").cast("int").alias("rank"), key, "sq_dist")
    )


def distance_outliers(labeled: DataFrame, key: str, factor: float = 9.0) -> DataFrame:
    """Rows whose ``sq_dist`` exceeds ``factor`` times their cluster's mean ``sq_dist``."""
    means = labeled.groupBy("cluster").agg(F.avg("sq_dist").alias("mean_sq"))
    joined = labeled.select(key, "cluster", "sq_dist").join(F.broadcast(means), "cluster")
    return joined.where((F.col("mean_sq") > 0) & (F.col("sq_dist") > F.lit(factor) * F.col("mean_sq"))).select(
        key, "cluster", "sq_dist", (F.col("sq_dist") / F.col("mean_sq")).alias("ratio")
    )


def distance_quantiles(labeled: DataFrame) -> DataFrame:
    """Per cluster: exact row count and sketch-based median and 95th percentile of ``sq_dist``."""
    q = F.percentile_approx("sq_dist", [0.5, 0.95], QUANTILE_ACCURACY)
    return labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "cluster", F.col("n_rows").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def centroid_score(labeled: DataFrame) -> DataFrame:
    """Mean of (b - a) / max(a, b) per cluster, a and b the distances to the nearest and next centroid."""
    a = F.sqrt("sq_dist")
    b = F.sqrt("sq_dist_2")
    score = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("mean_score"))


def ambiguous(labeled: DataFrame, key: str, rel_tol: float = 1e-9) -> DataFrame:
    """Rows whose two nearest centroids are within ``rel_tol * max(d2, 1)`` of each other."""
    d1, d2 = F.col("sq_dist"), F.col("sq_dist_2")
    cond = d2.isNotNull() & ((d2 - d1) <= F.lit(rel_tol) * F.greatest(d2, F.lit(1.0)))
    return labeled.where(cond).select(
        key, F.col("cluster").alias("cluster_1"), "cluster_2", d1.alias("d1"), d2.alias("d2")
    )
