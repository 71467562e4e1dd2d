import os

import numpy as np
import pytest
from pyspark.errors import PySparkException

from centrum.operators.model import CentroidModel
from centrum.plans.files import cluster_file, label_file
from centrum.sources.models import load_model, save_model

# Eight sample gazetteer lines (country, city, accent city, region, population, latitude, longitude).
CITIES = """ad,aixirivali,Aixirivali,06,,42.4666667,1.5
ad,aixirivall,Aixirivall,06,,42.4666667,1.5
ad,aixirvall,Aixirvall,06,,42.4666667,1.5
ad,aixovall,Aixovall,06,,42.4666667,1.4833333
ad,andorra,Andorra,07,,42.5,1.5166667
ad,andorra la vella,Andorra la Vella,07,20430,42.5,1.5166667
ad,andorra-vieille,Andorra-Vieille,07,,42.5,1.5166667
ad,andorre,Andorre,07,,42.5,1.5166667
"""


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return [ln for p in parts for ln in open(f"{folder}/{p}", encoding="utf-8").read().splitlines()]


def test_two_clusters_from_given_start(spark, scratch):
    src = write(f"{scratch}/in/cities.txt", CITIES)
    save_model(spark, CentroidModel(np.array([1, 2]), np.array([[42.4666667, 1.5], [42.5, 1.5166667]])), f"{scratch}/start")
    res = cluster_file(spark, src, f"{scratch}/out", 2, [5, 6], start_model=f"{scratch}/start")
    assert res.rounds == 1 and res.converged
    assert np.allclose(res.model.centroids, [[42.4666667, 1.495833325], [42.5, 1.5166667]], atol=1e-9)
    out = read_parts(f"{scratch}/out")
    want = sorted((ln + (",1" if i < 4 else ",2")).encode() for i, ln in enumerate(CITIES.splitlines()))
    assert [o.encode() for o in out] == want
    model = load_model(spark, f"{scratch}/out-centroids", k=2, dim=2)
    assert np.allclose(model.centroids, res.model.centroids)


def test_equal_starting_centroids_keep_an_empty_cluster(spark, scratch):
    src = write(f"{scratch}/in/cities.txt", CITIES)
    save_model(spark, CentroidModel(np.array([1, 2]), np.array([[42.4666667, 1.5], [42.4666667, 1.5]])), f"{scratch}/start")
    res = cluster_file(spark, src, f"{scratch}/out", 2, [5, 6], start_model=f"{scratch}/start")
    assert res.rounds == 1
    assert np.allclose(res.model.centroids, [[42.48333335, 1.5062500125], [42.4666667, 1.5]], atol=1e-9)
    labels = [ln.rsplit(",", 1)[1] for ln in read_parts(f"{scratch}/out")]
    assert sorted(labels) == ["1"] * 4 + ["2"] * 4


def test_sampled_start_needs_enough_distinct_points(spark, scratch):
    src = write(f"{scratch}/in/cities.txt", CITIES)
    with pytest.raises(ValueError):
        cluster_file(spark, src, f"{scratch}/out", 4, [5, 6])


def test_population_only_line_is_kept(spark, scratch):
    src = write(f"{scratch}/in/cities.txt", CITIES)
    res = cluster_file(spark, src, f"{scratch}/out", 1, [4])
    assert res.model.centroids.tolist() == [[20430.0]]
    assert read_parts(f"{scratch}/out") == ["ad,andorra la vella,Andorra la Vella,07,20430,42.5,1.5166667,1"]


def test_output_sorted_by_bytes_and_rejections(spark, scratch):
    src = write(f"{scratch}/in/small.txt", "9,x\n10,x\n10,x\n")
    cluster_file(spark, src, f"{scratch}/out", 1, [0], single_file=True)
    assert read_parts(f"{scratch}/out") == ["10,x,1", "10,x,1", "9,x,1"]
    for bad in [dict(k=0, positions=[0]), dict(k=1, positions=[]), dict(k=1, positions=[-1])]:
        with pytest.raises(ValueError):
            cluster_file(spark, src, f"{scratch}/out2", bad["k"], bad["positions"])
    with pytest.raises(ValueError):
        cluster_file(spark, src, f"{scratch}/in/small.txt/x", 1, [0])
    with pytest.raises(PySparkException):
        cluster_file(spark, write(f"{scratch}/in2/bad.txt", "name,x\n1,2\n"), f"{scratch}/out3", 1, [0, 1])
    assert not os.path.exists(f"{scratch}/out3")


def test_label_phase_alone_matches_fit_labels(spark, scratch):
    src = write(f"{scratch}/in/cities.txt", CITIES)
    save_model(spark, CentroidModel(np.array([1, 2]), np.array([[42.4666667, 1.5], [42.5, 1.5166667]])), f"{scratch}/start")
    cluster_file(spark, src, f"{scratch}/out", 2, [5, 6], start_model=f"{scratch}/start")
    n = label_file(spark, src, f"{scratch}/again", f"{scratch}/out-centroids", [5, 6])
    assert n == 8 and read_parts(f"{scratch}/again") == read_parts(f"{scratch}/out")
    with pytest.raises(ValueError):
        label_file(spark, src, f"{scratch}/again2", f"{scratch}/out-centroids", [5])


def test_command_line_clusters_a_text_file(scratch):
    import subprocess
    import sys

    src = write(f"{scratch}/in/small.txt", "9,x\n10,x\n10,x\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "centrum", src, f"{scratch}/out", "1", "0", "--single-file"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "converged" in done.stdout
    assert read_parts(f"{scratch}/out") == ["10,x,1", "10,x,1", "9,x,1"]
    assert os.path.exists(f"{scratch}/out-centroids/_SUCCESS")
