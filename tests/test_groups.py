import numpy as np

from centrum.plans.variants import cluster_per_country


def brute_country(points, k=3, eps=0.1, cap=100):
    """Independent single-group fit: first k distinct points in id order as the start."""
    firsts = []
    for _, p in sorted(points):
        if p not in firsts:
            firsts.append(p)
    C = np.array(firsts[:k], dtype=float)
    X = np.array([p for _, p in points], dtype=float)
    for r in range(1, cap + 1):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
        a = d.argmin(1)
        new = C.copy()
        for j in range(len(C)):
            if (a == j).any():
                new[j] = X[a == j].mean(0)
        done = (((new - C) ** 2).sum(1) < eps).all()
        C = new
        if done:
            break
    d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(2)
    return C, np.bincount(d.argmin(1), minlength=len(C)), r, bool(done)


def test_per_country_matches_independent_fits(spark, scratch):
    rng = np.random.default_rng(3)
    lines, by_country = [], {}
    lid = 0
    for country, n in [("qa", 40), ("qb", 5), ("xc", 1), ("qz", 120)]:
        for _ in range(n):
            lid += 1
            x, y = (round(float(v), 3) for v in rng.normal(0, 20, 2))
            if country == "qb":
                x, y = 1.0, 2.0  # one repeated point: a single centroid
            lines.append((lid, f"{country},c,C,01,,{x},{y}"))
            by_country.setdefault(country, []).append((lid, (x, y)))
    lines.append((lid + 1, "qa,c,C,01,,,"))  # made-up incomplete line
    tables = f"{scratch}/tables"
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(f"{tables}/city_lines.parquet")
    got = {(r.country, r.cluster): r for r in cluster_per_country(spark, tables).collect()}
    for country, pts in by_country.items():
        C, counts, rounds, conv = brute_country(pts)
        for j in range(len(C)):
            row = got[(country, j + 1)]
            assert np.allclose(row.centroid, C[j], atol=1e-9)
            assert row.n_rows == counts[j] and row.rounds == rounds and row.converged == conv
        assert not any(c == country and cl > len(C) for c, cl in got)
