"""Reports on how a saved model splits the usable city lines.

Each job loads a stored centroid set (validated, ``k`` rows to the driver),
parses ``city_lines`` to points, scores every usable line in place with the
nearest-centroid kernel and aggregates.  Only the ``line`` column and the
columns a report names are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.numbers import split_line
from centrum.operators import quality
from centrum.operators.assign import assign_clusters, centroid_distances as distances_to_all, sq_dist_arrays
from centrum.operators.lloyd_frames import centroid_shift as shift_between
from centrum.operators.lloyd_frames import cluster_means, convergence_status as status_of, lloyd_step as step_frame
from centrum.operators.labels import label_text, sort_with_positions
from centrum.plans.common import COORDINATES, city_points, vector_points
from centrum.sources.models import load_centroid_set
from centrum.sources.tables import read_table

SAVED = "coordinates_k8_saved"
K50 = "coordinates_k50"


def labeled_lines(
    spark: SparkSession, tables_dir: str, model_set: str = SAVED, strict: bool = False, second: bool = False
):
    """(model, usable city lines with ``cluster`` and ``sq_dist``) under a stored model."""
    model = load_centroid_set(spark, tables_dir, model_set, dim=len(COORDINATES))
    pts = city_points(spark, tables_dir, COORDINATES, strict=strict)
    return model, assign_clusters(pts, model, second=second)


def centroid_distances(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Squared distance from every usable line to every centroid (k rows per line)."""
    model = load_centroid_set(spark, tables_dir, model_set, dim=len(COORDINATES))
    pts = city_points(spark, tables_dir, COORDINATES, strict=True).select("line_id", "features")
    return distances_to_all(pts, model).select("line_id", F.col("cluster").cast("int"), "sq_dist")


def update_centroids(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Mean of each cluster's lines and its row count; clusters without lines give no row."""
    model, lab = labeled_lines(spark, tables_dir, model_set, strict=True)
    return cluster_means(lab, model.dim).select("cluster", "centroid", F.col("n_rows").cast("long"))


def lloyd_step(spark: SparkSession, tables_dir: str, start_set: str = K50, epsilon: float = 0.1) -> DataFrame:
    """One refinement round from a stored start set, one row per cluster."""
    model = load_centroid_set(spark, tables_dir, start_set, dim=len(COORDINATES))
    pts = city_points(spark, tables_dir, COORDINATES, strict=True)
    return step_frame(pts, model, epsilon)


def convergence_status(spark: SparkSession, tables_dir: str, start_set: str = K50, epsilon: float = 0.1) -> DataFrame:
    """How many centroids settled in one round from the start set, and whether all did."""
    return status_of(lloyd_step(spark, tables_dir, start_set, epsilon))


def centroid_shift(
    spark: SparkSession, tables_dir: str, old_set: str = "coordinates_k6_start1", new_set: str = "coordinates_k6_start2",
    epsilon: float = 0.1,
) -> DataFrame:
    """Match two stored sets by cluster id: squared shift and settled flag per old cluster."""
    sets = read_table(spark, tables_dir, "centroid_sets").select("set_id", "cluster", "centroid")
    old = sets.where(F.col("set_id") == old_set)
    new = sets.where(F.col("set_id") == new_set)
    return shift_between(old, new, epsilon)


def centroid_separation(spark: SparkSession, tables_dir: str, model_set: str = K50) -> DataFrame:
    """For each centroid its nearest other centroid (ties to the lowest id) and their squared distance."""
    model = load_centroid_set(spark, tables_dir, model_set)
    others = F.array(
        *[F.struct(F.lit(int(c)).alias("cluster"), F.array(*[F.lit(float(v)) for v in x]).alias("c"))
          for c, x in zip(model.clusters, model.centroids)]
    )
    cands = F.filter(
        F.transform(others, lambda o: F.struct(sq_dist_arrays(F.col("centroid"), o["c"]).alias("d"), o["cluster"].alias("id"))),
        lambda s: s["id"] != F.col("cluster"),
    )
    best = F.when(F.size(cands) > 0, F.array_min(cands))
    return model.to_df(spark).select(
        "cluster", best["id"].alias("nearest_cluster"), best["d"].alias("sq_dist")
    )


def cluster_sizes(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Usable lines per cluster of the saved model, empty clusters included, with shares."""
    model, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.cluster_sizes(lab, model)


def within_cluster_sse(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Per cluster: rows, sum and mean of squared distances to the centroid."""
    model, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.within_cluster_sse(lab, model)


def cluster_profiles(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Range, mean and spread of each coordinate among each cluster's lines."""
    model, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.cluster_profiles(lab, model.dim)


def cluster_country_mix(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Countries spanned by each cluster and the dominant one."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    lab = lab.withColumn("country", F.get(split_line("line"), 0))
    return quality.country_mix(lab)


def cluster_representatives(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """The usable line closest to each centroid, with its city name (field 1)."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    lab = lab.withColumn("city", F.get(split_line("line"), 1))
    return quality.representatives(lab, "line_id", "city")


def farthest_points_per_cluster(spark: SparkSession, tables_dir: str, model_set: str = SAVED, n: int = 5) -> DataFrame:
    """The ``n`` lines farthest from their own centroid in each cluster."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.farthest(lab, "line_id", n)


def distance_outliers(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Lines more than 9x their cluster's mean squared distance (3x the RMS distance)."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.distance_outliers(lab, "line_id")


def approx_distance_quantiles(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Approximate median and 95th percentile of squared distance per cluster."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    return quality.distance_quantiles(lab)


def cluster_region_rollup(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Labeled line counts by (country, region, cluster), (country, cluster), (cluster) and in total."""
    _, lab = labeled_lines(spark, tables_dir, model_set)
    f = split_line("line")
    lab = lab.select(F.get(f, 0).alias("country"), F.get(f, 3).alias("region"), "cluster")
    sets = [["country", "region", "cluster"], ["country", "cluster"], ["cluster"], []]
    return lab.groupingSets(sets, "country", "region", "cluster").agg(F.count(F.lit(1)).alias("n_rows"))


def compare_labelings(
    spark: SparkSession, tables_dir: str, model_a: str = SAVED, model_b: str = "coordinates_k6_start1"
) -> DataFrame:
    """Cross-tabulation of two models' labels over the same usable lines."""
    a = load_centroid_set(spark, tables_dir, model_a, dim=len(COORDINATES))
    b = load_centroid_set(spark, tables_dir, model_b, dim=len(COORDINATES))
    pts = city_points(spark, tables_dir, COORDINATES, strict=False).select("features")
    lab = assign_clusters(assign_clusters(pts, a).withColumnRenamed("cluster", "cluster_a").drop("sq_dist"), b)
    return lab.groupBy("cluster_a", F.col("cluster").alias("cluster_b")).agg(F.count(F.lit(1)).alias("n_rows"))


def sort_labeled_lines(spark: SparkSession, tables_dir: str, model_set: str = SAVED) -> DataFrame:
    """Labeled lines in ascending byte order with their 1-based position."""
    _, lab = labeled_lines(spark, tables_dir, model_set, strict=True)
    return sort_with_positions(label_text(lab).select("labeled_line", "line_id"), "labeled_line", "line_id")


def ambiguous_assignments(spark: SparkSession, tables_dir: str, model_set: str = K50) -> DataFrame:
    """Usable lines almost equally near two centroids, whose labels may flip with rounding."""
    _, lab = labeled_lines(spark, tables_dir, model_set, second=True)
    return quality.ambiguous(lab, "line_id")


def centroid_silhouette(spark: SparkSession, tables_dir: str, model_set: str = "vectors_k12") -> DataFrame:
    """One-pass separation score per cluster from nearest and second-nearest centroid distances."""
    model = load_centroid_set(spark, tables_dir, model_set)
    lab = assign_clusters(vector_points(spark, tables_dir, model.dim), model, second=True)
    return quality.centroid_score(lab).select("cluster", F.col("n_rows").cast("long"), "mean_score")
