"""Fitting jobs over the city lines: the whole clustering job and its variants.

The shape of every job is the same: validate the request and the start set
(nothing is read before that), parse the usable points once and cache their
feature columns, run Lloyd rounds that each move only model-sized data to the
driver, then label the lines lazily from the source with the final model.
Outputs that a run writes (model, labeled text, reports, per-round state) go
to paths given by the caller or to a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.operators.features import usable_points
from centrum.operators.labels import label_text, write_labeled
from centrum.operators.model import CentroidModel, FitResult
from centrum.operators.sampling import sample_centroids
from centrum.plans.common import COORDINATES, city_points
from centrum.plans.results import check_targets, publish, resumable_fit
from centrum.sources import paths
from centrum.sources.models import load_centroid_set, save_model
from centrum.sources.tables import read_table, table_path

FIT_SCHEMA = "cluster int, centroid array<double>, n_rows bigint, rounds int, converged boolean"
# Relative difference in within-cluster error below which two fits are tied.
SSE_TIE = 1e-9
# Independent fits over the same cached points that run at the same time.
CONCURRENT_FITS = 4


def _check_positions(positions: Sequence[int]) -> list[int]:
    positions = list(positions)
    if not positions:
        raise ValueError("at least one position is required")
    for p in positions:
        if not isinstance(p, int) or isinstance(p, bool) or p < 0:
            raise ValueError(f"positions must be non-negative integers, got {p!r}")
    return positions


def write_fit_report(spark: SparkSession, result: FitResult, path: str) -> None:
    """One-row JSON report of a fit: rounds, converged and per-round history."""
    rec = {
        "rounds": result.rounds,
        "converged": result.converged,
        "history": [h.__dict__ for h in result.history],
    }
    spark.createDataFrame([(json.dumps(rec),)], "report string").coalesce(1).write.mode("overwrite").text(path)


def _fit_and_label(
    spark: SparkSession,
    tables_dir: str,
    positions: Sequence[int],
    start: CentroidModel,
    run: str,
    model_path: str | None = None,
) -> tuple[FitResult, DataFrame]:
    pts = city_points(spark, tables_dir, positions, strict=True)
    result = lloyd.fit_dataframe(pts, start)
    save_model(spark, result.model, model_path or f"{run}/model")
    write_fit_report(spark, result, f"{run}/report")
    labeled = assign_clusters(pts, result.model)
    labeled.fit_result = result
    return result, labeled


def fit_city_model(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k50", positions=COORDINATES,
    model_path: str | None = None,
) -> DataFrame:
    """Fit phase alone: refine a stored start set and return the final model with run state."""
    positions = _check_positions(positions)
    start = load_centroid_set(spark, tables_dir, start_set, dim=len(positions))
    pts = city_points(spark, tables_dir, positions, strict=True)
    result = lloyd.fit_dataframe(pts, start)
    save_model(spark, result.model, model_path or f"{paths.new_run_dir(spark, 'fit_city_model')}/model")
    return spark.createDataFrame(result.summary_rows(), FIT_SCHEMA)


def _cluster_positions(spark, tables_dir, start_set, positions, names, job):
    positions = _check_positions(positions)
    start = load_centroid_set(spark, tables_dir, start_set, dim=len(positions))
    _, labeled = _fit_and_label(spark, tables_dir, positions, start, paths.new_run_dir(spark, job))
    cols = [F.get(F.col("features"), j).alias(nm) for j, nm in enumerate(names)]
    out = labeled.select("line_id", *cols, "cluster")
    out.fit_result = labeled.fit_result
    return out


def cluster_coordinates_2d(spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k50") -> DataFrame:
    """Fifty clusters of (latitude, longitude) from the stored start set; every usable line labeled."""
    return _cluster_positions(spark, tables_dir, start_set, (5, 6), ["latitude", "longitude"], "cluster_coordinates_2d")


def cluster_latitude_1d(spark: SparkSession, tables_dir: str, start_set: str = "latitude_k100") -> DataFrame:
    """A hundred clusters of latitude alone from the stored start set."""
    return _cluster_positions(spark, tables_dir, start_set, (5,), ["latitude"], "cluster_latitude_1d")


def cluster_population_1d(spark: SparkSession, tables_dir: str, start_set: str = "population_k10") -> DataFrame:
    """Ten clusters of population alone from the stored start set (most lines have none)."""
    return _cluster_positions(spark, tables_dir, start_set, (4,), ["population"], "cluster_population_1d")


def cluster_city_file(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    positions: Sequence[int] = COORDINATES,
    start_set: str | None = "coordinates_k50",
    k: int | None = None,
    seed: int = 42,
    input_table: str = "city_lines",
    rounds_dir: str | None = None,
    on_round: Callable[[FitResult], None] | None = None,
    strict: bool = True,
) -> DataFrame:
    """The whole job: fit chosen positions, save ``<output>-centroids``, write labeled text to ``output``.

    Validates positions, k and the start set, and rejects output paths that
    overlap the input, before any line is read.  With no start set, ``k``
    distinct usable points are sampled with ``seed``.  Earlier output is only
    replaced after the fit and the labeling have succeeded.  With ``rounds_dir``
    the centroids are saved there every round, and a stopped job continues from
    them; ``on_round`` gets the fit as it stands after each round.  Text in a chosen
    field fails the job, or drops the line unless ``strict``.  Returns ``line_id, labeled_line,
    cluster``; the fit's rounds and convergence are in ``<output>-report``.
    """
    positions = _check_positions(positions)
    if start_set is not None:
        start = load_centroid_set(spark, tables_dir, start_set, k=k, dim=len(positions))
    else:
        if k is None or k < 1:
            raise ValueError("k must be at least 1")
        start = None
    output = output or f"{paths.new_run_dir(spark, 'cluster_city_file')}/labeled"
    check_targets(spark, output, table_path(tables_dir, input_table), table_path(tables_dir, "centroid_sets"))
    lines = read_table(spark, tables_dir, input_table)
    pts = usable_points(lines, positions, strict=strict)
    if start is None:
        start = sample_centroids(pts, k, seed, len(positions))
    result = resumable_fit(spark, pts, start, rounds_dir, on_round=on_round) if rounds_dir else lloyd.fit_dataframe(pts, start, on_round=on_round)
    labeled = label_text(assign_clusters(pts, result.model)).select("line_id", "labeled_line", "cluster")
    labeled = publish(spark, labeled, result.model, output)
    write_fit_report(spark, result, output + "-report")
    out = labeled.select("line_id", "labeled_line", "cluster")
    out.fit_result = result
    return out


def cluster_city_file_random_start(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """The whole job as usually run: k random distinct usable points as the start."""
    return cluster_city_file(spark, tables_dir, positions=COORDINATES, start_set=None, k=k, seed=seed)


def label_city_file_with_model(
    spark: SparkSession,
    tables_dir: str,
    model_set: str = "coordinates_k8_saved",
    output: str | None = None,
    positions: Sequence[int] = COORDINATES,
) -> DataFrame:
    """Label phase alone: validate a stored model, label every usable line, write sorted text."""
    positions = _check_positions(positions)
    if output:
        check_targets(spark, output, table_path(tables_dir, "city_lines"), table_path(tables_dir, "centroid_sets"))
    model = load_centroid_set(spark, tables_dir, model_set, dim=len(positions))
    pts = city_points(spark, tables_dir, positions, strict=True)
    labeled = label_text(assign_clusters(pts, model))
    write_labeled(labeled, output or f"{paths.new_run_dir(spark, 'label_city_file_with_model')}/labeled")
    return labeled.select("line_id", "cluster", "sq_dist", "labeled_line")


def convergence_history(spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k50") -> DataFrame:
    """Per-round progress of a fit: settled count, largest shift, empty clusters."""
    start = load_centroid_set(spark, tables_dir, start_set, dim=2)
    result = lloyd.fit_dataframe(city_points(spark, tables_dir, COORDINATES, strict=False), start)
    rows = [(h.round, h.n_settled, h.max_sq_shift, h.n_empty) for h in result.history]
    return spark.createDataFrame(rows, "round int, n_settled int, max_sq_shift double, n_empty int")


def _fits_from_sets(spark, tables_dir, set_ids):
    """Fit each start set on one cached copy of the points; sse and empties under the final model."""
    starts = [load_centroid_set(spark, tables_dir, s, dim=2) for s in set_ids]
    k = max(s.k for s in starts)
    cached = lloyd.prepare_points(city_points(spark, tables_dir, COORDINATES, strict=False), 2, k=k, packed=True)
    def one(item):
        set_id, start = item
        result = lloyd.fit(cached, start)
        cnt, sse = lloyd.evaluate(cached, result.model)
        return (set_id, result, float(sse.sum()), int((cnt == 0).sum()))

    try:
        # The fits are independent and share the cached points; a few run at once.
        with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
            return list(pool.map(one, zip(set_ids, starts)))
    finally:
        lloyd.release_points(cached)


def elbow_sweep(spark: SparkSession, tables_dir: str, ks: Sequence[int] = tuple(range(2, 13))) -> DataFrame:
    """Fit once per k from its stored start and report the within-cluster error, to choose k."""
    fits = _fits_from_sets(spark, tables_dir, [f"coordinates_sweep_k{k}" for k in ks])
    rows = [(k, r.rounds, r.converged, sse, n_empty) for k, (_, r, sse, n_empty) in zip(ks, fits)]
    return spark.createDataFrame(rows, "k int, rounds int, converged boolean, sse double, n_empty int")


def best_of_restarts(
    spark: SparkSession, tables_dir: str, starts: Sequence[str] = tuple(f"coordinates_k6_start{i}" for i in range(1, 6)),
    model_path: str | None = None,
) -> DataFrame:
    """Fit from several stored starts, keep (and save) the fit with the least error."""
    fits = _fits_from_sets(spark, tables_dir, list(starts))
    # Fits that reach the same centroids by different paths differ only in
    # rounding; errors within SSE_TIE of the least count as tied.
    least = min(f[2] for f in fits)
    tied = [f for f in fits if f[2] <= least + SSE_TIE * abs(least)]
    best = min(tied, key=lambda f: f[0].encode("utf-8"))
    save_model(spark, best[1].model, model_path or f"{paths.new_run_dir(spark, 'best_of_restarts')}/model")
    rows = [(s, r.rounds, r.converged, sse, s == best[0]) for s, r, sse, _ in fits]
    return spark.createDataFrame(rows, "start_set string, rounds int, converged boolean, sse double, chosen boolean")


def resume_fit_from_saved_centroids(
    spark: SparkSession, tables_dir: str, saved_set: str = "coordinates_k6_start1", rounds_done: int = 3,
    state_dir: str | None = None,
) -> DataFrame:
    """Continue a fit from centroids saved after ``rounds_done`` rounds, as if it never stopped."""
    start = load_centroid_set(spark, tables_dir, saved_set, dim=2)
    pts = city_points(spark, tables_dir, COORDINATES, strict=True)
    state_dir = state_dir or f"{paths.new_run_dir(spark, 'resume_fit_from_saved_centroids')}/rounds"
    result = resumable_fit(spark, pts, start, state_dir, rounds_done=rounds_done)
    rows = [(int(c), [float(v) for v in x], result.rounds, result.converged)
            for c, x in zip(result.model.clusters, result.model.centroids)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, rounds int, converged boolean")


def cluster_standardized_coordinates(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k8_saved"
) -> DataFrame:
    """Cluster z-scored coordinates (mean 0, population sd 1) so the threshold means the same per axis."""
    start = load_centroid_set(spark, tables_dir, start_set, dim=2)
    pts = city_points(spark, tables_dir, COORDINATES, strict=False)
    stats = pts.agg(
        *[F.avg(F.get("features", j)).alias(f"m{j}") for j in range(2)],
        *[F.stddev_pop(F.get("features", j)).alias(f"s{j}") for j in range(2)],
    ).collect()[0]
    mean = np.array([stats["m0"], stats["m1"]])
    sd = np.array([stats["s0"], stats["s1"]])
    if np.any(sd == 0):
        raise ValueError("a coordinate is constant; it cannot be standardised")
    z = F.array(*[(F.get("features", j) - F.lit(float(mean[j]))) / F.lit(float(sd[j])) for j in range(2)])
    zpts = pts.select("line_id", z.alias("features"))
    zstart = CentroidModel(start.clusters, (start.centroids - mean) / sd)
    result = lloyd.fit_dataframe(zpts, zstart)
    lab = assign_clusters(zpts, result.model)
    return lab.select("line_id", "cluster", F.get("features", 0).alias("z_lat"), F.get("features", 1).alias("z_lon"))


def sample_start_centroids(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """k distinct usable points drawn uniformly and repeatably, numbered 1..k."""
    pts = city_points(spark, tables_dir, COORDINATES, strict=True)
    return sample_centroids(pts, k, seed, 2).to_df(spark)


#: Consecutive line ids in one partition of a labeled table.
IDS_PER_PART = 10_000_000


def merge_labels(spark: SparkSession, table_dir: str, new_labels: DataFrame, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Merge ``(line_id, cluster)`` rows into a Parquet table by ``line_id``.

    Rows with the same id are replaced.  The table is partitioned by ranges of
    ids, and only partitions that get new or changed rows are written anew.
    Merging the same rows again, also after a failure, gives the same table.
    """
    run = paths.new_run_dir(spark, "merge_labels")
    new_labels.withColumn("part", F.floor(F.col("line_id") / ids_per_part)).write.parquet(f"{run}/new")
    rows = new = spark.read.parquet(f"{run}/new")
    schema = "line_id long, cluster int, part long"
    built = paths.exists(spark, f"{table_dir}/_SUCCESS")
    if built:
        old = spark.read.schema(schema).parquet(table_dir)
        touched = [r.part for r in new.join(old, ["part", "line_id", "cluster"], "left_anti").select("part").distinct().collect()]
        if not touched:
            return old.drop("part")
        old, new = (rows.filter(F.col("part").isin(touched)) for rows in (old, new))
        rows = old.join(new, "line_id", "left_anti").unionByName(new)
    # a table can't be read and overwritten in one step
    rows.write.parquet(f"{run}/merged")
    merged = spark.read.parquet(f"{run}/merged")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if built else "static").partitionBy("part").parquet(table_dir)
    return spark.read.schema(schema).parquet(table_dir).drop("part")


def incremental_label_new_files(
    spark: SparkSession,
    tables_dir: str,
    model_set: str = "coordinates_k8_saved",
    cutoff: str = "2026-03-16 00:00:00",
    table_dir: str | None = None,
) -> DataFrame:
    """Label only lines that arrived at or after ``cutoff`` and merge them into the labeled table.

    When the table does not exist yet it is first built from the lines that
    arrived before the cutoff.
    """
    model = load_centroid_set(spark, tables_dir, model_set, dim=2)
    table_dir = table_dir or f"{paths.new_run_dir(spark, 'incremental_label_new_files')}/labels"
    lines = read_table(spark, tables_dir, "city_lines")
    cut = F.lit(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc))

    def labels(df):
        return assign_clusters(usable_points(df, COORDINATES, strict=True), model).select("line_id", "cluster")

    if not paths.exists(spark, f"{table_dir}/_SUCCESS"):
        merge_labels(spark, table_dir, labels(lines.where(F.col("arrived_at") < cut)))
    return merge_labels(spark, table_dir, labels(lines.where(F.col("arrived_at") >= cut)))
