"""The whole clustering job on delimited text files, file to file.

Reads text lines, fits centroids for the chosen 0-based field positions
(from a saved model, or ``k`` sampled distinct usable lines), saves the
model to ``<output>-centroids`` and writes every usable line with ``,<cluster>``
appended, sorted by bytes, to ``<output>``.  Arguments are checked and
output paths that overlap the input are rejected before anything is read;
earlier output is replaced only after the fit and the labeling succeed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.operators.features import usable_points
from centrum.operators.labels import label_text, write_labeled
from centrum.operators.model import FitResult
from centrum.operators.sampling import sample_centroids
from centrum.plans.results import check_targets, publish, resumable_fit
from centrum.sources import paths
from centrum.sources.lines import read_lines
from centrum.sources.models import load_model


def cluster_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int,
    positions: Sequence[int],
    start_model: str | None = None,
    seed: int = 42,
    max_iter: int = lloyd.MAX_ROUNDS,
    epsilon: float = lloyd.EPSILON,
    on_empty: str = "keep",
    single_file: bool = False,
    rounds_dir: str | None = None,
    on_round: Callable[[FitResult], None] | None = None,
) -> FitResult:
    """Cluster chosen fields of a text file; returns the fit (model, rounds, converged).

    With ``rounds_dir`` the centroids are saved there every round, and a
    stopped job continues from them.  ``on_round`` gets the fit after each round.
    """
    if not isinstance(k, int) or isinstance(k, bool) or k < 1:
        raise ValueError("k must be an integer of at least 1")
    positions = list(positions)
    if not positions or any(not isinstance(p, int) or isinstance(p, bool) or p < 0 for p in positions):
        raise ValueError("positions must be one or more non-negative integers")
    check_targets(spark, output_path, input_path, *([start_model] if start_model else []), *([rounds_dir] if rounds_dir else []))
    start = load_model(spark, start_model, k=k, dim=len(positions)) if start_model else None
    pts = usable_points(read_lines(spark, input_path), positions, strict=True)
    if start is None:
        start = sample_centroids(pts, k, seed, len(positions))
    settings = {"max_iter": max_iter, "epsilon": epsilon, "on_empty": on_empty, "on_round": on_round}
    result = resumable_fit(spark, pts, start, rounds_dir, **settings) if rounds_dir else lloyd.fit_dataframe(pts, start, **settings)
    publish(spark, label_text(assign_clusters(pts, result.model)), result.model, output_path, single_file)
    return result


def label_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    positions: Sequence[int],
    single_file: bool = False,
) -> int:
    """Label phase alone: score every usable line of a text file with a saved model.

    The model is validated (ids ``1..k`` once each, one finite dimension equal
    to the number of positions) before any line is read.  Returns the number
    of labeled lines written to ``output_path``.
    """
    positions = list(positions)
    if not positions or any(not isinstance(p, int) or isinstance(p, bool) or p < 0 for p in positions):
        raise ValueError("positions must be one or more non-negative integers")
    for source in (input_path, model_path):
        if paths.overlaps(spark, output_path, source):
            raise ValueError(f"output path {output_path} overlaps {source}")
    model = load_model(spark, model_path, dim=len(positions))
    labeled = label_text(assign_clusters(usable_points(read_lines(spark, input_path), positions, strict=True), model))
    write_labeled(labeled, output_path, single_file=single_file)
    return spark.read.text(output_path).count()
