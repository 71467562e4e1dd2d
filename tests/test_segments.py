import uuid

import duckdb
import numpy as np
import pytest
from centrum.plans import segments, variants
from centrum.sources import paths
from centrum.sources.models import load_model

USABLE_SQL = """
CREATE TABLE pts AS SELECT * FROM (
    SELECT line_id, arrived_at, try_cast(trim(f[6]) AS DOUBLE) x, try_cast(trim(f[7]) AS DOUBLE) y, try_cast(trim(f[5]) AS DOUBLE) w
    FROM (SELECT *, string_split(line, ',') f FROM read_parquet('{}/city_lines.parquet')))
WHERE isfinite(x) AND isfinite(y)"""
DRIFT_SQL = """
WITH near AS (
    SELECT line_id, arrived_at::DATE AS day, min((d, cluster)) AS best FROM (
        SELECT line_id, arrived_at, cluster, (x - centroid[1]) ** 2 + (y - centroid[2]) ** 2 AS d FROM pts, model) GROUP BY ALL),
days AS (SELECT day, count(*) n, avg(best[1]) dist FROM near GROUP BY day)
SELECT day, n, dist, (
    SELECT sum(abs(coalesce(here, 0) / n - coalesce(old, 0) / nullif((SELECT count(*) FROM near b WHERE b.day < days.day), 0))) / 2
    FROM (SELECT cluster, (SELECT count(*) FROM near a WHERE a.day = days.day AND a.best[2] = m.cluster) here,
                 (SELECT count(*) FROM near b WHERE b.day < days.day AND b.best[2] = m.cluster) old FROM model m)) AS shift
FROM days ORDER BY day"""


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(USABLE_SQL.format(f"{data_dir}/sf0.001"))
    con.execute(f"CREATE VIEW sets AS SELECT * FROM read_parquet('{data_dir}/sf0.001/centroid_sets.parquet')")
    con.execute("CREATE VIEW model AS SELECT cluster, centroid FROM sets WHERE set_id = 'coordinates_k8_saved'")
    return con


def start(duck, name):
    return np.array([r[0] for r in duck.execute("SELECT centroid FROM sets WHERE set_id = ? ORDER BY cluster", [name]).fetchall()])


def plain_fit(X, C, w=None):
    """Lloyd's rounds, one after another; returns centroids and labels."""
    w, C = np.ones(len(X)) if w is None else w, C.copy()
    nearest = lambda: ((X[:, None] - C[None]) ** 2).sum(2).argmin(1)
    for _ in range(100):
        own, old = nearest(), C.copy()
        for c in np.unique(own):
            C[c] = np.average(X[own == c], axis=0, weights=w[own == c])
        if (((C - old) ** 2).sum(1) < 0.1).all():
            break
    return C, nearest()


def test_distinct_places_count_once(spark, small, duck, scratch):
    rows = duck.execute("SELECT min(line_id), x, y, count(*) FROM pts WHERE abs(x) <= 90 AND abs(y) <= 180 GROUP BY x, y ORDER BY 1").fetchall()
    _, own = plain_fit(np.array([r[1:3] for r in rows]), start(duck, "coordinates_k50"))
    got = sorted(tuple(r) for r in segments.cluster_distinct_places(spark, small, run_dir=scratch).collect())
    assert got == [(*r, int(c) + 1) for r, c in zip(rows, own, strict=True)]
    aside = duck.execute("SELECT count(*) FROM pts WHERE abs(x) > 90 OR abs(y) > 180").fetchone()[0]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == aside


def test_weighted_centers_equal_a_plain_loop(spark, small, duck):
    rows = np.array(duck.execute("SELECT x, y, w FROM pts WHERE isfinite(w) AND w > 0").fetchall())
    C, own = plain_fit(rows[:, :2], start(duck, "coordinates_k50"), rows[:, 2])
    got = segments.population_weighted_centers(spark, small).orderBy("cluster").collect()
    assert np.allclose([r.centroid for r in got], C)
    assert [r.n_rows for r in got] == np.bincount(own, minlength=50).tolist()
    assert np.allclose([r.population for r in got], np.bincount(own, weights=rows[:, 2], minlength=50))


def test_start_rows_follow_the_hash_order(spark, small, duck):
    want = duck.execute("SELECT line_id, [x, y] FROM pts ORDER BY md5('42:' || line_id) LIMIT 50").fetchall()
    assert [(r.line_id, r.centroid) for r in segments.sample_start_rows(spark, small).orderBy("cluster").collect()] == want
    with pytest.raises(ValueError, match="fewer than"):
        segments.sample_start_rows(spark, small, k=10**6)


def test_drift_equals_sql(spark, small, duck):
    got = segments.model_drift_by_day(spark, small).orderBy("arrival_day").collect()
    want = duck.execute(DRIFT_SQL).fetchall()
    assert [tuple(r)[:2] for r in got] == [r[:2] for r in want] and got[0].share_shift is None
    assert np.allclose([r[2] for r in got], [r[2] for r in want])
    assert np.allclose([r[3] for r in got[1:]], [r[3] for r in want[1:]])


def test_refreshed_model_is_published_only_if_better(spark, small, scratch):
    path = f"{scratch}/model"
    rows = {r.model: r for r in segments.refresh_saved_model(spark, small, published=path).collect()}
    assert rows["refitted"].chosen == (rows["refitted"].mean_sq_dist < rows["saved"].mean_sq_dist) == paths.exists(spark, path)
    late = segments.refresh_saved_model(spark, small, cutoff="2100-01-01T00:00:00Z", published=f"{scratch}/none").collect()
    assert [(r.n_rows, r.mean_sq_dist, r.chosen) for r in late] == [(0, None, True), (0, None, False)]
    assert not paths.exists(spark, f"{scratch}/none")


def test_stopped_job_goes_on_from_its_last_round(spark, small, scratch):
    whole = segments.restartable_city_file_job(spark, small, f"{scratch}/a", f"{scratch}/rounds-a").collect()

    def stop(now):
        if now.rounds == 3:
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError, match="stopped"):
        segments.cluster_city_file(spark, small, f"{scratch}/b", rounds_dir=f"{scratch}/rounds-b", on_round=stop)
    assert not paths.exists(spark, f"{scratch}/b")
    again = segments.restartable_city_file_job(spark, small, f"{scratch}/b", f"{scratch}/rounds-b").collect()
    plain = lambda rows: {(r.round, r.cluster): (r.n_rows, r.settled, np.round(r.centroid, 9).tolist()) for r in rows}
    assert plain(again) == plain(whole)
    assert [r[0] for r in spark.read.text(f"{scratch}/a").collect()] == [r[0] for r in spark.read.text(f"{scratch}/b").collect()]


def test_customer_segments_equal_a_plain_loop(spark, small, duck, scratch):
    rows = duck.execute(f"""
        SELECT o_custkey, date_diff('day', max(o_orderdate)::DATE, (max(max(o_orderdate)) OVER ())::DATE), count(*), sum(o_totalprice)::DOUBLE
        FROM read_parquet('{small}/orders.parquet') WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice::DOUBLE)
        GROUP BY 1 ORDER BY 1""").fetchall()
    X = np.array([r[1:] for r in rows], float)
    X = (X - X.min(0)) / np.ptp(X, axis=0) * 100
    _, own = plain_fit(X, X[np.sort(np.unique(X, axis=0, return_index=True)[1])[:10]])
    got = segments.segment_customers(spark, small, run_dir=scratch).orderBy("o_custkey").collect()
    assert [(r.o_custkey, r.recency_days, r.n_orders, r.cluster) for r in got] == [(*r[:3], c + 1) for r, c in zip(rows, own.tolist(), strict=True)]
    assert load_model(spark, f"{scratch}/model").k == 10


def test_many_splits_are_planned_quickly(spark, small):
    assert variants.bisecting_clusters(spark, small, k=20).filter("is_leaf").count() == 20


def test_header_line_drops_out(spark, small, scratch):
    """A header among the lines, as uploads have it, must not fail these jobs."""
    header = spark.sql("SELECT -1L AS line_id, 'f' AS file_name, 1 AS line_no, now() AS exported_at, now() AS arrived_at, 'Country,City,AccentCity,Region,Population,Latitude,Longitude' AS line")
    spark.read.parquet(f"{small}/city_lines.parquet").unionByName(header).write.parquet(f"{scratch}/city_lines.parquet")
    spark.read.parquet(f"{small}/centroid_sets.parquet").write.parquet(f"{scratch}/centroid_sets.parquet")
    for job in (segments.cluster_distinct_places, segments.population_weighted_centers, segments.sample_start_rows, segments.refresh_saved_model, segments.restartable_city_file_job):
        assert job(spark, scratch).count() == job(spark, small).count()
    assert segments.model_drift_by_day(spark, scratch).agg({"n_rows": "sum"}).first() == segments.model_drift_by_day(spark, small).agg({"n_rows": "sum"}).first()


def test_seasons_equal_a_plain_loop(spark, small, duck, scratch):
    rows = duck.execute(f"""
        SELECT l_partkey, sum(l_quantity::DOUBLE) AS total, {", ".join(f"100 * coalesce(sum(l_quantity::DOUBLE) FILTER (month(l_shipdate::DATE) = {m}), 0) / total" for m in range(1, 13))}
        FROM read_parquet('{small}/lineitem.parquet')
        WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity > 0 AND isfinite(l_quantity::DOUBLE)
        GROUP BY l_partkey ORDER BY md5('42:' || l_partkey)""").fetchall()
    X = np.array([r[2:] for r in rows])
    C, own = plain_fit(X, X[:12])
    got = {r.l_partkey: (r.total_quantity, r.cluster, r.peak_month) for r in segments.group_parts_by_season(spark, small, model_path=f"{scratch}/model").collect()}
    assert got == {r[0]: (r[1], int(c) + 1, int(C[c].argmax()) + 1) for r, c in zip(rows, own, strict=True)}
    assert load_model(spark, f"{scratch}/model").k == 12
