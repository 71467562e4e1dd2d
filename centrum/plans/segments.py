"""Models of places, customers and parts, and the upkeep of a saved model.

The fits follow the rules of every other fit; what differs is what a point is
(a place instead of a line, a customer), how much it weighs, and which lines
take part: a line with text in a chosen field drops out.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrum.functions.kernels import assign_column
from centrum.functions.numbers import INFINITY
from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.operators.model import CentroidModel
from centrum.operators.sampling import first_distinct, sample_rows
from centrum.plans.city_jobs import cluster_city_file, write_fit_report
from centrum.plans.common import COORDINATES, city_points
from centrum.sources import paths
from centrum.sources.models import load_centroid_set, save_model
from centrum.sources.tables import read_table

log = logging.getLogger(__name__)


def _utc_day(moment: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def cluster_distinct_places(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k50", run_dir: str | None = None
) -> DataFrame:
    """Cluster places, each counted once however many lines name it.

    A place is a distinct pair of coordinates.  Lines with impossible ones go
    to ``run_dir/quarantine``, the final model to ``run_dir/model``.  Returns
    line_id (the smallest), latitude, longitude, n_lines and cluster.
    """
    start = load_centroid_set(spark, tables_dir, start_set, dim=2)
    run = run_dir or paths.new_run_dir(spark, "cluster_distinct_places")
    latitude, longitude = (F.get("features", i) + F.lit(0.0) for i in range(2))
    lines = city_points(spark, tables_dir, COORDINATES, strict=False).withColumns({"latitude": latitude, "longitude": longitude})
    possible = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lines.filter(~possible).select("line_id", "line", "latitude", "longitude").write.mode("overwrite").parquet(f"{run}/quarantine")
    places = lines.filter(possible).groupBy("latitude", "longitude").agg(F.min("line_id").alias("line_id"), F.count("*").alias("n_lines"))
    places.write.mode("overwrite").parquet(f"{run}/places")
    places = spark.read.parquet(f"{run}/places").withColumn("features", F.array("latitude", "longitude"))
    model = lloyd.fit_dataframe(places, start).model
    save_model(spark, model, f"{run}/model")
    return assign_clusters(places, model).select("line_id", "latitude", "longitude", "n_lines", "cluster")


def population_weighted_centers(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k50", run_dir: str | None = None
) -> DataFrame:
    """Centres near people: every place pulls its centre with the weight of its population.

    Lines without a population above 0 take no part.  The centres are saved in
    ``run_dir/model``, rounds and convergence in ``run_dir/report``.  Returns
    cluster, centroid, n_rows and population.
    """
    start = load_centroid_set(spark, tables_dir, start_set, dim=2)
    run = run_dir or paths.new_run_dir(spark, "population_weighted_centers")
    lines = city_points(spark, tables_dir, (*COORDINATES, 4), strict=False).withColumn("weight", F.get("features", 2)).filter("weight > 0")
    cached = lloyd.prepare_points(lines, 2, k=start.k, weight="weight", packed=True)
    try:
        result = lloyd.fit(cached, start)
        counts, _, _, population = lloyd.pass_stats(cached, result.model)
    finally:
        lloyd.release_points(cached)
    save_model(spark, result.model, f"{run}/model")
    write_fit_report(spark, result, f"{run}/report")
    rows = [(c, x, int(n), float(w)) for (c, x), n, w in zip(result.model.rows(), counts, population, strict=True)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, n_rows long, population double")


def sample_start_rows(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 42) -> DataFrame:
    """``k`` usable lines as starting centroids; a place listed often is likelier to be drawn."""
    rows = sample_rows(city_points(spark, tables_dir, COORDINATES, strict=False), k, seed, "line_id")
    return spark.createDataFrame([(i + 1, r[0], r[1]) for i, r in enumerate(rows)], "cluster int, line_id long, centroid array<double>")


def model_drift_by_day(spark: SparkSession, tables_dir: str, model_set: str = "coordinates_k8_saved") -> DataFrame:
    """How well a saved model fits the lines of each day of arrival.

    ``mean_sq_dist`` is their mean squared distance to the nearest centroid,
    ``share_shift`` (0 to 1) how differently they spread over the clusters than
    all lines of earlier days; null on the first day.
    """
    model = load_centroid_set(spark, tables_dir, model_set, dim=2)
    lines = assign_clusters(city_points(spark, tables_dir, COORDINATES, strict=False), model).select(_utc_day("arrived_at").alias("arrival_day"), "cluster", "sq_dist")
    counts = lines.groupBy("arrival_day", "cluster").agg(F.count("*").alias("n"), F.sum("sq_dist").alias("total"))
    days = counts.groupBy("arrival_day").agg(
        F.sum("n").alias("n_rows"), F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("cluster", "n"))).alias("sizes")
    )
    # clusters without a line that day count too
    rows = days.withColumn("cluster", F.explode(F.sequence(F.lit(1), F.lit(model.k)))).withColumn("n", F.coalesce(F.try_element_at("sizes", "cluster"), F.lit(0)))
    earlier = Window.partitionBy("cluster").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("shift", F.abs(F.col("n") / F.col("n_rows") - F.sum("n").over(earlier) / F.sum("n_rows").over(earlier)))
    return rows.groupBy("arrival_day", "n_rows", (F.col("total") / F.col("n_rows")).alias("mean_sq_dist")).agg((F.sum("shift") / 2).alias("share_shift"))


def refresh_saved_model(
    spark: SparkSession, tables_dir: str, model_set: str = "coordinates_k8_saved", cutoff: str = "2026-03-16T00:00:00Z",
    published: str | None = None,
) -> DataFrame:
    """Refit a saved model on lines that arrived before ``cutoff`` and test both on the later ones.

    The refitted model replaces the one at ``published`` only if its mean
    squared distance is smaller.  Returns model, n_rows, mean_sq_dist, chosen.
    """
    saved = load_centroid_set(spark, tables_dir, model_set, dim=2)
    lines, early = city_points(spark, tables_dir, COORDINATES, strict=False), F.col("arrived_at") < F.lit(cutoff).cast("timestamp")
    refitted = lloyd.fit_dataframe(lines.filter(early), saved).model
    distances = [assign_column(m, "features")["sq_dist"].alias(name) for name, m in (("saved", saved), ("refitted", refitted))]
    score = lines.filter(~early).select(*distances).agg(F.count("*").alias("n"), F.avg("saved").alias("saved"), F.avg("refitted").alias("refitted")).first()
    better = score.n > 0 and score.refitted < score.saved
    if better:
        save_model(spark, refitted, published or f"{paths.new_run_dir(spark, 'refresh_saved_model')}/model")
    rows = [("saved", score.n, score.saved, not better), ("refitted", score.n, score.refitted, better)]
    return spark.createDataFrame(rows, "model string, n_rows long, mean_sq_dist double, chosen boolean")


def restartable_city_file_job(
    spark: SparkSession, tables_dir: str, output: str | None = None, rounds_dir: str | None = None, start_set: str = "coordinates_k50"
) -> DataFrame:
    """The whole clustering job with the centroids of every round kept in ``rounds_dir``.

    Call it again with the same folders after a stop, and it goes on from the
    last kept round.  Progress is logged.  Returns round, cluster, centroid,
    n_rows and settled, for all rounds.
    """
    rounds_dir = rounds_dir or f"{paths.new_run_dir(spark, 'restartable_city_file_job')}/rounds"

    def report(now) -> None:
        log.info("round %d: %d of %d centroids settled", now.rounds, now.history[-1].n_settled, now.model.k)

    cluster_city_file(spark, tables_dir, output, start_set=start_set, rounds_dir=rounds_dir, on_round=report, strict=False)
    rounds = spark.read.parquet(rounds_dir)
    return rounds.select(F.col("round").cast("int"), "cluster", "centroid", "n_rows", (F.col("sq_shift") < lloyd.EPSILON).alias("settled"))


def segment_customers(spark: SparkSession, tables_dir: str, k: int = 10, run_dir: str | None = None) -> DataFrame:
    """Group customers by recency, number and total of their orders, each scaled to 0..100.

    ``run_dir/model`` and ``run_dir/scale`` (least and greatest value of each
    measure) are what scoring new customers takes.  Returns o_custkey,
    recency_days, n_orders, total_spent and cluster.
    """
    run = run_dir or paths.new_run_dir(spark, "segment_customers")
    price = F.col("o_totalprice").cast("double")
    orders = read_table(spark, tables_dir, "orders").filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (F.abs(price) < F.lit(INFINITY)))
    each = orders.groupBy("o_custkey").agg(F.max(F.to_date("o_orderdate")).alias("last"), F.count("*").alias("n_orders"), F.sum(price).alias("total_spent"))
    each.write.mode("overwrite").parquet(f"{run}/customers")
    each = spark.read.parquet(f"{run}/customers")
    latest = each.agg(F.max("last")).first()[0]
    each = each.withColumn("recency_days", F.datediff(F.lit(latest), "last"))

    measures = ("recency_days", "n_orders", "total_spent")
    scale = each.agg(*[f(F.col(m).cast("double")).alias(f"{name}_{m}") for m in measures for name, f in (("least", F.min), ("greatest", F.max))])
    scale.write.mode("overwrite").parquet(f"{run}/scale")
    bounds = spark.read.parquet(f"{run}/scale").first()

    def scaled(m: str) -> Column:
        least, greatest = bounds[f"least_{m}"], bounds[f"greatest_{m}"]
        return (F.col(m) - F.lit(least)) / F.lit(greatest - least) * 100 if greatest and greatest > least else F.lit(0.0)

    points = each.withColumn("features", F.array(*[scaled(m) for m in measures]))
    model = lloyd.fit_dataframe(points, first_distinct(points, k, "o_custkey", len(measures))).model
    save_model(spark, model, f"{run}/model")
    return assign_clusters(points, model).select("o_custkey", *measures, "cluster")


def group_parts_by_season(spark: SparkSession, tables_dir: str, k: int = 12, seed: int = 42, model_path: str | None = None) -> DataFrame:
    """Group parts by the months in which they sell, whatever their volume.

    A part is the percentage of its quantity shipped in each calendar month, all
    years together.  Returns l_partkey, total_quantity, cluster and peak_month,
    the month in which the cluster's parts sell most.
    """
    quantity, months = F.col("l_quantity").cast("double"), range(1, 13)
    items = read_table(spark, tables_dir, "lineitem").select("l_partkey", F.month(F.to_date("l_shipdate")).alias("month"), quantity.alias("q"))
    items = items.filter(F.col("l_partkey").isNotNull() & F.col("month").isNotNull() & (F.col("q") > 0) & (F.col("q") < INFINITY))
    sold = items.groupBy("l_partkey").agg(F.sum("q").alias("total_quantity"), *[F.sum(F.when(F.col("month") == m, F.col("q")).otherwise(0.0)).alias(f"m{m}") for m in months])
    points = sold.select("l_partkey", "total_quantity", F.array(*[100 * F.col(f"m{m}") / F.col("total_quantity") for m in months]).alias("features"))
    start = [(i + 1, r[1]) for i, r in enumerate(sample_rows(points, k, seed, "l_partkey"))]
    model = lloyd.fit_dataframe(points, CentroidModel.from_rows(start)).model
    save_model(spark, model, model_path or f"{paths.new_run_dir(spark, 'group_parts_by_season')}/model")
    peaks = F.lit((model.centroids.argmax(axis=1) + 1).tolist())
    return assign_clusters(points, model).select("l_partkey", "total_quantity", "cluster", F.get(peaks, F.col("cluster") - 1).cast("int").alias("peak_month"))
