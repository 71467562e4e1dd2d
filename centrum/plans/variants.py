"""Variants of the fit for large or grouped data.

* ``cluster_per_country`` - an independent small fit inside every country, all
  groups advancing together in one Spark job per round (no group is ever
  gathered into one task, so a country holding a third of the lines is
  fine).
* ``sampled_fit`` / ``minibatch_fit`` - fits from a seeded sample or from
  repeated small batches, then labels the whole table.
* ``plus_plus_seeding`` / ``parallel_seeding`` - k-means++ (one pass per
  centroid, a weighted draw by exponential race) and k-means|| (a few
  oversampling passes, then k-means++ over the weighted candidates).
* ``bisecting_clusters`` - repeatedly split the cluster with the largest
  error in two, recording the hierarchy.
* ``approx_silhouette`` - per-cluster silhouette from bounded per-cluster
  samples instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.kernels import distance_sums, squared_distances, to_matrix
from centrum.functions.numbers import split_line
from centrum.operators import lloyd
from centrum.operators.assign import assign_clusters
from centrum.operators.model import MAX_MODEL_CELLS, CentroidModel
from centrum.operators.sampling import sample_centroids
from centrum.plans.common import COORDINATES, city_points, vector_points
from centrum.sources.models import load_centroid_set

_SPAN = 1 << 62


def _uniform(seed: int, *cols) -> F.Column:
    """Repeatable uniform [0, 1) per row from a seeded hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(_SPAN)) / F.lit(float(_SPAN))


# ---------------------------------------------------------------- per country


def cluster_per_country(
    spark: SparkSession, tables_dir: str, k: int = 3, max_iter: int = 100, epsilon: float = 0.1
) -> DataFrame:
    """Fit up to ``k`` centroids inside every country (field 0 as written), all at once.

    Start: each country's first ``k`` distinct points in line_id order.  A
    round assigns every active country's points to its nearest centroid
    (model rows joined by country, ``k`` per country), averages per
    (country, cluster) with a map-side combine, and retires countries whose
    centroids all settled.  The per-round model has at most ``k`` rows per
    country and is checked against the model bound before it is collected.
    """
    pts = city_points(spark, tables_dir, COORDINATES, strict=False).select(
        F.get(split_line("line"), 0).alias("country"), "line_id",
        F.get("features", 0).alias("x"), F.get("features", 1).alias("y"),
    )
    pts = pts.persist()
    try:
        groups = pts.agg(F.approx_count_distinct("country", 0.02)).first()[0]
        if groups * k * 2 > MAX_MODEL_CELLS:
            raise ValueError(f"about {groups} countries are too many for a model of each")
        model = _first_distinct_points(spark, pts, k)
        state = {c: {"rounds": 0, "done": False} for c, _ in model}
        for _ in range(max_iter):
            active = [c for c, s in state.items() if not s["done"]]
            if not active:
                break
            means = _country_round(spark, pts, model, active)
            moved = set(active)
            for c in active:
                state[c]["rounds"] += 1
            settled = {c: True for c in active}
            for (c, cl), xy in list(model.items()):
                if c not in moved:
                    continue
                new = means.get((c, cl))
                if new is not None:
                    dx, dy = xy[0] - new[0], xy[1] - new[1]
                    if not (dx * dx + dy * dy < epsilon):
                        settled[c] = False
                    model[(c, cl)] = new
            for c in active:
                if settled[c] or state[c]["rounds"] >= max_iter:
                    state[c]["done"] = True
                    state[c]["converged"] = settled[c]
        counts = _country_counts(spark, pts, model)
        out = [
            (c, int(cl), [float(v) for v in xy], int(counts.get((c, cl), 0)), state[c]["rounds"],
             bool(state[c].get("converged", False)))
            for (c, cl), xy in model.items()
        ]
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        out, "country string, cluster int, centroid array<double>, n_rows bigint, rounds int, converged boolean"
    )


def _first_distinct_points(spark, pts: DataFrame, k: int) -> dict:
    """Per country, its first ``k`` distinct points in line_id order, numbered 1..k.

    One aggregation per rank: the least line_id among lines whose point
    differs from those already chosen.  Each pass combines map-side, so the
    shuffle carries about one row per country per task rather than every
    distinct point.  The chosen points (``k`` per country) are checked
    against the model bound.
    """
    chosen: dict[tuple, list] = {}
    for rank in range(1, k + 1):
        cand = pts
        if chosen:
            per: dict[str, list] = {}
            for (c, _), xy in chosen.items():
                per.setdefault(c, []).append((float(xy[0]), float(xy[1])))
            prev = spark.createDataFrame(list(per.items()), "country string, m array<struct<px:double, py:double>>")
            seen = F.exists("m", lambda q: (q["px"] == F.col("x") + 0.0) & (q["py"] == F.col("y") + 0.0))
            cand = pts.join(F.broadcast(prev), "country", "left").where(F.col("m").isNull() | ~seen)
        best = cand.groupBy("country").agg(F.min(F.struct("line_id", "x", "y")).alias("b")).collect()
        if not best:
            break
        if (len(chosen) + len(best)) * 2 > MAX_MODEL_CELLS:
            raise ValueError("too many groups for a per-group model")
        for r in best:
            chosen[(r["country"], rank)] = [r["b"]["x"] + 0.0, r["b"]["y"] + 0.0]
    return chosen


def _packed_model(spark, model, countries=None):
    rows = {}
    for (c, cl), xy in model.items():
        if countries is None or c in countries:
            rows.setdefault(c, []).append((int(cl), float(xy[0]), float(xy[1])))
    data = [(c, sorted(v)) for c, v in rows.items()]
    return spark.createDataFrame(data, "country string, m array<struct<cluster:int, cx:double, cy:double>>")


def _nearest_in_group(df: DataFrame) -> DataFrame:
    cands = F.transform(
        "m",
        lambda s: F.struct(
            ((F.col("x") - s["cx"]) * (F.col("x") - s["cx"]) + (F.col("y") - s["cy"]) * (F.col("y") - s["cy"])).alias("d"),
            s["cluster"].alias("cluster"),
        ),
    )
    return df.withColumn("cluster", F.array_min(cands)["cluster"])


def _country_round(spark, pts, model, active):
    packed = _packed_model(spark, model, set(active))
    lab = _nearest_in_group(pts.join(F.broadcast(packed), "country"))
    agg = lab.groupBy("country", "cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    return {(r["country"], r["cluster"]): [r["mx"], r["my"]] for r in agg.collect()}


def _country_counts(spark, pts, model):
    lab = _nearest_in_group(pts.join(F.broadcast(_packed_model(spark, model)), "country"))
    return {(r["country"], r["cluster"]): r["n"] for r in lab.groupBy("country", "cluster").agg(F.count(F.lit(1)).alias("n")).collect()}


# ---------------------------------------------------------------- sampled fits


def sampled_fit(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k8_saved", fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Fit on a seeded Bernoulli sample of the usable lines, then label every usable line."""
    start = load_centroid_set(spark, tables_dir, start_set, dim=2)
    pts = city_points(spark, tables_dir, COORDINATES, strict=False)
    sample = pts.where(_uniform(seed, F.col("line_id")) < F.lit(fraction))
    result = lloyd.fit_dataframe(sample, start)
    return assign_clusters(pts, result.model).select("line_id", "cluster")


def minibatch_fit(
    spark: SparkSession, tables_dir: str, start_set: str = "coordinates_k8_saved", batch_rows: int = 2000,
    rounds: int = 20, seed: int = 11,
) -> DataFrame:
    """Mini-batch k-means: each round takes a batch of lines and moves each centroid to the
    running mean of every point it has received (per-centroid rate 1 / count).

    One scan draws the lines of all batches, those with the least seeded hash;
    only they are cached.  A table with fewer lines has smaller batches.
    """
    model = load_centroid_set(spark, tables_dir, start_set, dim=2)
    lines = city_points(spark, tables_dir, COORDINATES, strict=False)
    drawn = lines.withColumn("_u", F.xxhash64(F.lit(seed), "line_id")).orderBy("_u", "line_id").limit(batch_rows * rounds)
    batches = drawn.select(
        F.get("features", 0).alias("_x0"), F.get("features", 1).alias("_x1"), F.pmod(F.xxhash64(F.lit(seed + 1), "line_id"), F.lit(rounds)).alias("batch")
    ).persist()
    weights = np.zeros(model.k)
    cents = model.centroids.copy()
    try:
        for r in range(rounds):
            cnt, _, sums = lloyd.round_stats(batches.filter(F.col("batch") == r).drop("batch"), CentroidModel(model.clusters, cents))
            got = cnt > 0
            weights[got] += cnt[got]
            cents[got] += (sums[got] - cnt[got, None] * cents[got]) / weights[got, None]
    finally:
        batches.unpersist()
    rows = [(int(c), [float(v) for v in x], int(w)) for c, x, w in zip(model.clusters, cents, weights)]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, weight bigint")


# ---------------------------------------------------------------- seeding


def _draw_weighted(points: DataFrame, weight: F.Column, seed: int, step: int):
    """One row drawn with probability proportional to ``weight`` (exponential race)."""
    u = _uniform(seed * 1000 + step, F.col("line_id"))
    key = -F.log(F.greatest(u, F.lit(1e-300))) / weight
    return points.where(weight > 0).orderBy(key.asc(), F.col("line_id").asc()).limit(1).collect()


def plus_plus_seeding(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """k-means++: the first centroid uniformly, each next one with probability proportional
    to the squared distance from the nearest centroid chosen so far; one pass per centroid."""
    pts = city_points(spark, tables_dir, COORDINATES, strict=True).select("line_id", "features").persist()
    try:
        first = _draw_weighted(pts, F.lit(1.0), seed, 0)
        if not first:
            raise ValueError("no usable rows")
        chosen = [list(first[0]["features"])]
        for step in range(1, k):
            model = CentroidModel(np.arange(1, len(chosen) + 1), np.array(chosen))
            d = assign_clusters(pts, model)
            row = _draw_weighted(d, F.col("sq_dist"), seed, step)
            if not row:
                raise ValueError(f"only {len(chosen)} distinct usable points, fewer than k = {k}")
            chosen.append(list(row[0]["features"]))
    finally:
        pts.unpersist()
    return CentroidModel(np.arange(1, k + 1), np.array(chosen)).to_df(spark)


def _local_plus_plus(C: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    chosen = [int(rng.choice(len(C), p=w / w.sum()))]
    d = squared_distances(C, C[chosen]).min(axis=1)
    while len(chosen) < k:
        p = d * w
        if p.sum() <= 0:
            raise ValueError("fewer distinct candidates than k")
        i = int(rng.choice(len(C), p=p / p.sum()))
        chosen.append(i)
        d = np.minimum(d, squared_distances(C, C[[i]])[:, 0])
    return C[chosen]


def parallel_seeding(
    spark: SparkSession, tables_dir: str, k: int = 8, rounds: int = 5, oversample: float | None = None, seed: int = 42
) -> DataFrame:
    """k-means||: ``rounds`` passes each keep every point with probability
    ``min(1, l * d^2 / cost)``; candidates are weighted by the points nearest to
    them, then reduced to ``k`` by weighted k-means++ on the driver (candidates
    number about ``l * rounds``, checked against the model bound)."""
    l_ = oversample or 2.0 * k
    pts = city_points(spark, tables_dir, COORDINATES, strict=True).select("line_id", "features").persist()
    try:
        first = _draw_weighted(pts, F.lit(1.0), seed, 0)
        if not first:
            raise ValueError("no usable rows")
        cands = [list(first[0]["features"])]
        for r in range(rounds):
            model = CentroidModel(np.arange(1, len(cands) + 1), np.array(cands))
            d = assign_clusters(pts, model)
            cost = d.agg(F.sum("sq_dist")).collect()[0][0] or 0.0
            if cost <= 0:
                break
            p = F.least(F.lit(1.0), F.lit(l_) * F.col("sq_dist") / F.lit(cost))
            picked = d.where(_uniform(seed * 7919 + r + 1, F.col("line_id")) < p).select("features")
            new = picked.limit(int(50 * l_) + 1).collect()
            if len(new) > 50 * l_:
                raise ValueError("oversampling drew far more candidates than expected")
            cands.extend(list(x["features"]) for x in new)
        C = np.unique(np.array(cands), axis=0)
        model = CentroidModel(np.arange(1, len(C) + 1), C)
        counts = assign_clusters(pts, model).groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()
        w = np.zeros(len(C))
        for r in counts:
            w[r["cluster"] - 1] = r["n"]
        if len(C) < k:
            raise ValueError(f"only {len(C)} distinct candidates, fewer than k = {k}")
        chosen = _local_plus_plus(C, w, k, np.random.default_rng(seed))
    finally:
        pts.unpersist()
    return CentroidModel(np.arange(1, k + 1), chosen).to_df(spark)


# ---------------------------------------------------------------- bisecting


def bisecting_clusters(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Split the cluster with the largest squared error in two (2-means from two seeded
    distinct points) until there are ``k`` leaves; one row per node of the hierarchy."""
    pts = lloyd.prepare_points(city_points(spark, tables_dir, COORDINATES, strict=False), 2, k=2)
    base = getattr(pts, "_centrum_cached", pts)
    splits: list[tuple[int, int, int, np.ndarray]] = []  # (parent, left, right, 2x2 centroids)
    nodes = {1: {"parent": None}}
    try:
        next_id = 2
        while True:
            lab = base.withColumn("leaf", _leaf(list(splits)))
            stats = lab.groupBy("leaf").agg(
                F.count(F.lit(1)).alias("n"), F.avg("_x0").alias("m0"), F.avg("_x1").alias("m1"),
                (F.var_pop("_x0") + F.var_pop("_x1")).alias("spread"),
            ).collect()
            for r in stats:
                nodes[r["leaf"]].update(n_rows=r["n"], centroid=[r["m0"], r["m1"]], sse=r["n"] * r["spread"])
            leaves = [nid for nid, v in nodes.items() if "split" not in v and v.get("n_rows", 0) > 0]
            if len(leaves) >= k:
                break
            target = max(leaves, key=lambda nid: (nodes[nid]["sse"], -nid))
            part = lab.where(F.col("leaf") == target).select("_x0", "_x1")
            feats = part.select(F.array("_x0", "_x1").alias("features"))
            try:
                start = sample_centroids(feats, 2, seed + target, 2)
            except ValueError:
                break
            res = lloyd.fit(part, start)
            left, right = next_id, next_id + 1
            next_id += 2
            splits.append((target, left, right, res.model.centroids.copy()))
            nodes[target]["split"] = True
            nodes[left] = {"parent": target}
            nodes[right] = {"parent": target}
    finally:
        lloyd.release_points(pts)
    out = [
        (nid, v["parent"], "split" not in v, [float(x) for x in v["centroid"]], v["n_rows"], float(v["sse"]))
        for nid, v in sorted(nodes.items()) if "centroid" in v
    ]
    return spark.createDataFrame(
        out, "cluster int, parent int, is_leaf boolean, centroid array<double>, n_rows bigint, sse double"
    )


def _leaf(splits) -> F.Column:
    """The leaf of every point (_x0, _x1): one pass through the splits, in the order they were made."""

    def walk(x: pa.Array, y: pa.Array) -> pa.Array:
        X = to_matrix([x, y], 2)
        leaf = np.ones(len(X), np.int32)
        for parent, left, right, c in splits:
            own = np.flatnonzero(leaf == parent)
            d = squared_distances(X[own], c)
            leaf[own] = np.where(d[:, 0] <= d[:, 1], left, right)
        return pa.array(leaf)

    return F.arrow_udf(walk, "int").asNondeterministic()("_x0", "_x1")


# ---------------------------------------------------------------- silhouette


def approx_silhouette(
    spark: SparkSession, tables_dir: str, model_set: str = "vectors_k12", sample_per_cluster: int = 4000, seed: int = 5
) -> DataFrame:
    """Per-cluster mean silhouette with each point's mean distances to a cluster taken over
    a seeded sample of about ``sample_per_cluster`` of its points (all of them when smaller).

    The samples (about k x m points, with a hard bound) travel with the tasks;
    each point's distances to them are computed in an Arrow batch kernel.
    """
    model = load_centroid_set(spark, tables_dir, model_set)
    n = model.dim
    lab = assign_clusters(vector_points(spark, tables_dir, n), model).select("vector_id", "cluster", "features")
    lab = lab.withColumn("_u", _uniform(seed, F.col("vector_id"), F.col("features")))
    sizes = {r["cluster"]: r["n"] for r in lab.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    ids = sorted(sizes)
    # Per cluster keep rows whose priority is below m / size: about m rows, all of
    # them when the cluster is small.  No window, so no cluster meets in one task.
    rate = F.element_at(
        F.create_map(*[x for c in ids for x in (F.lit(c), F.lit(min(1.0, sample_per_cluster / sizes[c])))]),
        F.col("cluster"),
    )
    bound = 2 * sample_per_cluster * len(ids) + 1000
    srows = lab.where(F.col("_u") < rate).select("cluster", "features", "_u").limit(bound + 1).collect()
    if len(srows) > bound:
        raise ValueError("silhouette sample far larger than planned")
    S = {c: np.array([r["features"] for r in srows if r["cluster"] == c], dtype=np.float64).reshape(-1, n) for c in ids}
    full = {c: sizes[c] <= sample_per_cluster for c in ids}
    cut = {c: (1.0 if full[c] else min(1.0, sample_per_cluster / sizes[c])) for c in ids}

    ids_arr = np.array(ids)
    sample_n = np.array([len(S[c]) for c in ids], dtype=np.float64)
    size_arr = np.array([sizes[c] for c in ids])
    cut_arr = np.array([cut[c] for c in ids])
    full_arr = np.array([full[c] for c in ids])

    def kernel(v: pa.Array, cl: pa.Array, u: pa.Array) -> pa.Array:
        X = to_matrix([v], n)
        own = np.searchsorted(ids_arr, cl.to_numpy(zero_copy_only=False))
        us = u.to_numpy(zero_copy_only=False)
        one = np.ones(len(X))
        sums = np.column_stack([distance_sums(X, S[c], one, np.ones(len(S[c])))[0] for c in ids])
        rows = np.arange(len(X))
        in_sample = full_arr[own] | (us < cut_arr[own])
        m_own = sample_n[own] - in_sample
        alone = (size_arr[own] <= 1) | (m_own <= 0)
        a = sums[rows, own] / np.where(m_own > 0, m_own, 1.0)
        other = sums / np.where(sample_n > 0, sample_n, 1.0)
        other[rows, own] = np.inf
        other[:, sample_n == 0] = np.inf
        b = other.min(axis=1)
        den = np.maximum(a, b)
        out = np.where(alone | ~np.isfinite(b), 0.0, np.where(den == 0, 0.0, (b - a) / np.where(den == 0, 1.0, den)))
        return pa.array(out, pa.float64())

    sil = F.arrow_udf(kernel, "double")(F.col("features"), F.col("cluster"), F.col("_u"))
    return lab.withColumn("s", sil).groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg("s").alias("mean_silhouette")
    )
