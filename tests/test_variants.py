import numpy as np

from centrum.plans import variants
from centrum.plans.common import COORDINATES, city_points


def usable_points_set(spark, tables):
    return {tuple(r.features) for r in city_points(spark, tables, COORDINATES).select("features").collect()}


def test_seedings_give_k_distinct_real_points_repeatably(spark, small):
    pts = usable_points_set(spark, small)
    for fn in (variants.plus_plus_seeding, variants.parallel_seeding):
        a = fn(spark, small, k=6, seed=3).orderBy("cluster").collect()
        b = fn(spark, small, k=6, seed=3).orderBy("cluster").collect()
        assert [r.cluster for r in a] == list(range(1, 7))
        cents = [tuple(r.centroid) for r in a]
        assert len(set(cents)) == 6 and all(c in pts for c in cents)
        assert cents == [tuple(r.centroid) for r in b]


def test_bisecting_hierarchy_is_consistent(spark, small):
    nodes = {r.cluster: r for r in variants.bisecting_clusters(spark, small, k=5).collect()}
    leaves = [r for r in nodes.values() if r.is_leaf]
    assert len(leaves) == 5
    assert sum(r.n_rows for r in leaves) == nodes[1].n_rows == len(
        city_points(spark, small, COORDINATES).collect())
    for r in nodes.values():
        kids = [c for c in nodes.values() if c.parent == r.cluster]
        if kids:
            assert len(kids) == 2 and sum(c.n_rows for c in kids) == r.n_rows
            assert sum(c.sse for c in kids) <= r.sse * (1 + 1e-9)


def test_sampled_and_minibatch_fits(spark, small):
    n = city_points(spark, small, COORDINATES).count()
    lab = variants.sampled_fit(spark, small).collect()
    assert len(lab) == n and {r.cluster for r in lab} <= set(range(1, 9))
    mb = variants.minibatch_fit(spark, small, batch_rows=200, rounds=5).collect()
    assert len(mb) == 8 and all(np.all(np.isfinite(r.centroid)) for r in mb)
    assert 0 < sum(r.weight for r in mb) <= 5 * n
