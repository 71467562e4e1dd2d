import os

import duckdb
import numpy as np
import pytest

from pyspark.sql import functions as F

from centrum.functions import numbers
from centrum.operators import lloyd, quality
from centrum.operators.model import CentroidModel
from centrum.plans import city_jobs, line_reports, model_reports, variants
from centrum.plans.common import  vector_points
from centrum.plans.reference_sql import _SAVED
from centrum.sources.models import load_centroid_set


def test_incremental_merge_is_idempotent_and_equals_full_labeling(spark, small, scratch):
    table = f"{scratch}/labels"
    first = city_jobs.incremental_label_new_files(spark, small, table_dir=table)
    again = city_jobs.incremental_label_new_files(spark, small, table_dir=table)
    full = model_reports.labeled_lines(spark, small, strict=True)[1].select("line_id", "cluster")
    a = sorted(map(tuple, first.collect()))
    assert a == sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))
    assert len(a) == len({r[0] for r in a})


def test_merge_leaves_other_partitions_alone(spark, scratch):
    table = f"{scratch}/labels"
    files = lambda part: sorted(os.listdir(f"{table}/part={part}"))
    rows = lambda *r: spark.createDataFrame(list(r), "line_id long, cluster int")
    city_jobs.merge_labels(spark, table, rows((1, 1), (2, 1), (11, 1)), ids_per_part=10)
    before = files(0), files(1)
    merged = city_jobs.merge_labels(spark, table, rows((11, 2), (12, 2), (25, 3)), ids_per_part=10)
    assert sorted(map(tuple, merged.collect())) == [(1, 1), (2, 1), (11, 2), (12, 2), (25, 3)]
    assert files(0) == before[0] and files(1) != before[1]


def test_whole_job_checks_before_reading_and_keeps_earlier_output(spark, small, scratch):
    out = f"{scratch}/job/labels"
    city_jobs.cluster_city_file(spark, small, output=out, start_set="coordinates_k6_start1").count()
    before = sorted(r.value for r in spark.read.text(out).collect())
    assert before and all(r.count(",") >= 7 for r in before)
    model = sorted(map(tuple, spark.read.parquet(out + "-centroids").select("cluster").collect()))
    assert model == [(i,) for i in range(1, 7)]
    with pytest.raises(ValueError):
        city_jobs.cluster_city_file(spark, small, output=out, start_set="bad_gap")
    with pytest.raises(ValueError):
        city_jobs.cluster_city_file(spark, small, output=out, start_set="coordinates_k6_start1", positions=[5])
    with pytest.raises(ValueError):
        city_jobs.cluster_city_file(spark, small, output=f"{small}/city_lines.parquet/x")
    with pytest.raises(ValueError):
        city_jobs.cluster_city_file(spark, small, output=out, start_set=None, k=0)
    assert sorted(r.value for r in spark.read.text(out).collect()) == before


def _labels(con):
    return con.execute(_SAVED + " SELECT line_id, cluster, sq_dist, f[1] AS country, x, y FROM lab").fetchall()


@pytest.fixture(scope="module")
def duck_small(small):
    con = duckdb.connect()
    for t in ["city_lines", "centroid_sets", "point_vectors"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    return con


def test_distance_quantiles_within_rank_bound(spark, small, duck_small):
    by = {}
    for _, c, d, *_ in _labels(duck_small):
        by.setdefault(c, []).append(d)
    for r in model_reports.approx_distance_quantiles(spark, small).collect():
        vals = sorted(by[r.cluster])
        n = len(vals)
        assert r.n_rows == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n)) <= tol or lo <= q * n <= hi


def test_approx_distinct_points_bound(spark, small, duck_small):
    exact = {}
    for _, _, _, country, x, y in _labels(duck_small):
        exact.setdefault(country, set()).add((x + 0.0, y + 0.0))
    got = {r.country: r.approx_distinct for r in line_reports.approx_distinct_points_per_country(spark, small).collect()}
    assert set(got) == set(exact)
    for c, pts in exact.items():
        n = len(pts)
        assert got[c] == n if n < 10 else abs(got[c] - n) <= 0.05 * n


def exact_silhouette(X, lab):
    """Per-cluster mean silhouette over all pairs, in row chunks."""
    ids = sorted(set(lab.tolist()))
    onehot = np.stack([(lab == c).astype(float) for c in ids], axis=1)
    sizes = onehot.sum(0)
    scores = np.zeros(len(X))
    for lo in range(0, len(X), 1000):
        hi = min(len(X), lo + 1000)
        D = np.sqrt(np.maximum(((X[lo:hi, None, :] - X[None, :, :]) ** 2).sum(2), 0.0))
        sums = D @ onehot
        for r in range(hi - lo):
            j = ids.index(lab[lo + r])
            if sizes[j] <= 1:
                continue
            a = sums[r, j] / (sizes[j] - 1)
            b = min(sums[r, o] / sizes[o] for o in range(len(ids)) if o != j)
            scores[lo + r] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return {c: (int(sizes[j]), float(scores[lab == c].mean())) for j, c in enumerate(ids)}


@pytest.mark.parametrize("sf, per_cluster", [("sf0.01", None), ("sf0.1", None), ("sf0.1", 2500)])
def test_sampled_silhouette_close_to_exact(spark, data_dir, sf, per_cluster):
    tables = f"{data_dir}/{sf}"
    model = load_centroid_set(spark, tables, "vectors_k12")
    rows = vector_points(spark, tables, 8).select("features").collect()
    X = np.array([r.features for r in rows])
    lab = np.argmin(((X[:, None, :] - model.centroids[None, :, :]) ** 2).sum(2), axis=1) + 1
    want = exact_silhouette(X, lab)
    kw = {} if per_cluster is None else {"sample_per_cluster": per_cluster}
    got = {r.cluster: r for r in variants.approx_silhouette(spark, tables, **kw).collect()}
    for c, (n, s_) in want.items():
        assert got[c].n_rows == n
        assert abs(got[c].mean_silhouette - s_) <= 0.02


def test_upload_jobs_write_clean_and_quarantine_tables(spark, small, scratch):
    from centrum.plans import uploads

    result = uploads.quarantine_upload_lines(
        spark, small, clean_path=f"{scratch}/clean", quarantine_path=f"{scratch}/quarantine")
    rows = result.collect()
    clean = spark.read.parquet(f"{scratch}/clean").collect()
    held = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert len(clean) + len(held) == len(rows) == spark.read.parquet(f"{small}/upload_lines.parquet").count()
    assert {r.status for r in clean} == {"usable"} and all(r.features for r in clean)
    assert {r.status for r in held} <= {"malformed", "incomplete"} and all(r.features is None for r in held)
    labeled = uploads.label_upload_lines_with_model(spark, small, quarantine_path=f"{scratch}/q2").collect()
    assert len(labeled) == len(clean)
    assert spark.read.parquet(f"{scratch}/q2").count() == len(held)


def test_fit_saves_model_replacing_the_previous_one(spark, small, scratch):
    path = f"{scratch}/model"
    first = city_jobs.fit_city_model(spark, small, start_set="coordinates_k6_start1", model_path=path).collect()
    assert spark.read.parquet(path).count() == len(first) == 6
    second = {r.cluster: r.centroid for r in city_jobs.fit_city_model(spark, small, model_path=path).collect()}
    saved = {r.cluster: r.centroid for r in spark.read.parquet(path).collect()}
    assert saved == second and len(saved) == 50


def test_failure_while_labeling_leaves_earlier_results(spark, small, scratch, monkeypatch):
    out = f"{scratch}/labels"
    city_jobs.cluster_city_file(spark, small, output=out, start_set="coordinates_k6_start1")
    before = spark.read.text(out).count(), sorted(map(str, spark.read.parquet(out + "-centroids").collect()))
    monkeypatch.setattr(city_jobs, "label_text", lambda rows: rows.withColumn("labeled_line", F.raise_error(F.lit("stop")).cast("string")))
    with pytest.raises(Exception, match="stop"):
        city_jobs.cluster_city_file(spark, small, output=out, start_set="coordinates_k6_start2")
    assert before == (spark.read.text(out).count(), sorted(map(str, spark.read.parquet(out + "-centroids").collect())))


def test_edges_of_reports(spark, scratch):
    schema = "line_id long, file_name string, line_no int, exported_at timestamp, arrived_at timestamp, line string"
    spark.createDataFrame([(1, "f", 1, None, None, "a,b")], schema).write.parquet(f"{scratch}/city_lines.parquet")
    assert {tuple(r) for r in line_reports.distinct_feature_vectors(spark, scratch).collect()} == {("4", 0, 0), ("5", 0, 0), ("5,6", 0, 0)}
    assert not spark.range(1).select(numbers.is_number(F.lit("12\u0085"))).first()[0]
    none = spark.createDataFrame([], "cluster int")
    assert [tuple(r) for r in quality.cluster_sizes(none, CentroidModel(np.array([1]), np.array([[0.0]]))).collect()] == [(1, 0, None)]


def test_large_fits_keep_their_partitions(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "CELLS_PER_TASK", 10)
    points = spark.range(0, 640, 1, 64).select(F.array(F.col("id").cast("double")).alias("features"))
    cached = lloyd.prepare_points(points, 1, k=100)
    assert cached.rdd.getNumPartitions() == 64
    lloyd.release_points(cached)
