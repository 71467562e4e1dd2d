"""Vector codes against a plain k-means over every part."""

import numpy as np
import pytest

from centrum.llm import vector_codes as vc


def plain_codes(vectors, parts, entries, rounds):
    """All distances in every round; ``vectors`` are integers in order of their keys."""
    books, codes, errors = [], [], 0
    for x in np.split(vectors, parts, axis=1):
        e = x[:entries].copy()
        for _ in range(rounds):
            own = ((x[:, None] - e[None]) ** 2).sum(axis=2).argmin(axis=1)
            for i in np.unique(own):
                e[i] = x[own == i].sum(axis=0) // (own == i).sum()
        d = ((x[:, None] - e[None]) ** 2).sum(axis=2)
        books.append(e)
        codes.append(d.argmin(axis=1))
        errors = errors + d.min(axis=1)
    return np.array(books), np.stack(codes, axis=1), errors


@pytest.mark.parametrize("spread", [0.01, 1.0, 30.0])
def test_codes_equal_plain_kmeans(spark, spread):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    x = np.round(centres[rng.integers(0, 20, 900)] + spread * rng.normal(size=(900, 16)), 2)
    x[300:320] = x[5]  # ties and repeated rows
    x[3] = x[2]
    rows = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "id long, v array<double>, code string").repartition(5)
    coded, books = vc.compress(rows, "id", "v", parts=4, entries=6, rounds=5)
    want_books, want_codes, want_errors = plain_codes(np.floor(x * vc.SCALE).astype(np.int64), 4, 6, 5)
    got = coded.orderBy("id").collect()
    assert coded.columns == ["id", "code", "_code", "_error"]
    assert np.array_equal(books, want_books)
    assert np.array_equal([r._code for r in got], want_codes)
    assert [r._error for r in got] == want_errors.tolist()


def test_stable_cores_are_not_measured():
    vectors = np.array([[0, 0], [1, 0], [1000, 0], [1001, 0]])
    balls = vc.Balls(np.array([[[0, 0], [1000, 0]]]), np.array([[2.0, 2.0]]))
    codes, distance = vc.assign(vectors, np.array([[0], [0], [1], [1]]), balls, measure=False)
    assert codes.ravel().tolist() == [0, 0, 1, 1] and (distance == vc.NOT_MEASURED).all()
    assert vc.assign(vectors, codes, balls, measure=True)[1].ravel().tolist() == [0, 1, 0, 1]


def test_unusable_and_few_rows(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [float("inf"), 0.0]), (None, [0.5, 0.5]), (6, [0.5, 0.25]), (7, [1.0])]
    coded, books = vc.compress(spark.createDataFrame(odd, "id long, v array<double>"), "id", "v", parts=2, entries=2)
    assert {r.id: r._code for r in coded.collect()} == {None: [0, 0], 6: [0, 1], 7: None}
    none, books = vc.compress(spark.createDataFrame([], "id long, v array<double>"), "id", "v")
    assert none.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="exceeds"):
        vc.compress(spark.createDataFrame([(1, [1e30, 0.0])], "id long, v array<double>"), "id", "v", parts=2)


def test_registered_job_equals_plain_kmeans(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    emb = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.floor(np.stack(emb["embedding"]).astype(np.float64) * vc.SCALE).astype(np.int64)
    _, codes, errors = plain_codes(x, 8, 16, 6)
    got = vc.compress_embeddings(spark, tables).orderBy("vec_id").toPandas()
    assert got["code"].tolist() == [bytes(c.tolist()).hex() for c in codes]
    assert got["error"].tolist() == errors.tolist()
    assert got["label_error"].tolist() == emb.assign(e=errors).groupby("label", dropna=False)["e"].transform("sum").tolist()
