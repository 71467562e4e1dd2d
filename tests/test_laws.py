import math
from collections import Counter

import numpy as np

from centrum.functions.kernels import partial_stats, stats_schema
from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.plans import model_reports
from centrum.plans.common import COORDINATES, city_points
from centrum.sources.models import load_centroid_set


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sizes_sum_to_usable_lines(spark, small):
    sizes = model_reports.cluster_sizes(spark, small).collect()
    usable = city_points(spark, small, COORDINATES, strict=False).count()
    assert sum(r.n_rows for r in sizes) == usable
    assert math.isclose(sum(r.share for r in sizes), 1.0, rel_tol=1e-12)


def test_every_label_names_a_nearest_centroid(spark, small):
    model = load_centroid_set(spark, small, "coordinates_k50", dim=2)
    rows = assign_clusters(city_points(spark, small, COORDINATES), model).select("features", "cluster", "sq_dist").collect()
    X = np.array([r.features for r in rows])
    d = ((X[:, None, :] - model.centroids[None, :, :]) ** 2).sum(2)
    got = np.array([r.cluster for r in rows])
    best = d.min(axis=1)
    assert np.all(d[np.arange(len(X)), got - 1] <= best)
    assert np.allclose([r.sq_dist for r in rows], best, rtol=0, atol=0)


def test_labeling_does_not_shuffle_points(spark, small):
    model = load_centroid_set(spark, small, "coordinates_k8_saved", dim=2)
    plan = plan_text(assign_clusters(city_points(spark, small, COORDINATES), model))
    assert "Exchange" not in plan and "ArrowEvalPython" in plan


def test_a_round_sends_partial_sums_not_points(spark, small):
    model = load_centroid_set(spark, small, "coordinates_k8_saved", dim=2)
    pts = lloyd.prepare_points(city_points(spark, small, COORDINATES), 2, k=model.k)
    try:
        cols = lloyd.feature_columns(2)
        parts = pts.select(*cols).mapInArrow(partial_stats(model, cols), stats_schema(2))
        above_cache = plan_text(parts).split("InMemoryTableScan")[0]
        assert "Exchange" not in above_cache
        assert parts.count() <= pts.rdd.getNumPartitions() * model.k
    finally:
        lloyd.release_points(pts)
