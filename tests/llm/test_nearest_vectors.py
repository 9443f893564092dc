import numpy as np

from tallyspark.llm import nearest_vectors
from tallyspark.llm.nearest_vectors import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, ids string, block int"


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 7)
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 9)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 9, [float("nan")] + [1.0] * 8, [float("inf")] + [1.0] * 8, [None] + [1.0] * 8, [1.0] * 4]
    rows += [(1000 + 20 * i, v, None, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA)
    queries = table.where("vec_id % 20 = 0")
    got = nearest_by_product(queries.union(queries.where("vec_id < 100")), table, k=12).collect()
    exact = vectors.astype(np.float64)
    expected = []
    for q in range(0, 300, 20):
        score = {i: float((exact[i] * exact[q]).sum()) for i in range(300) if i != q}
        expected += [(q, rank, i, score[i]) for rank, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:12], 1)]
    assert [r[:3] for r in sorted(map(tuple, got))] == [r[:3] for r in sorted(expected)]
    np.testing.assert_allclose([r[3] for r in sorted(map(tuple, got))], [r[3] for r in sorted(expected)], rtol=1e-12)


def test_query_id_with_different_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_BLOCK", 10)
    vectors = np.random.default_rng(9).normal(size=(80, 6))
    table = spark.createDataFrame([(i, v.tolist(), None, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, ids string, block int")
    queries = table.where("vec_id < 3").selectExpr("500L vec_id", "embedding")
    best = (vectors @ vectors[:3].T).max(axis=1)
    got = nearest_by_product(queries, table, k=10).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(500, rank, i) for rank, i in enumerate(np.argsort(-best)[:10].tolist(), 1)]


def test_few_vectors_and_empty_table(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], None, 1), (5, [3.0, 1.0], None, 1)], SCHEMA)
    assert list(map(tuple, nearest_by_product(table.where("vec_id = 0"), table).collect())) == [(0, 1, 5, 5.0)]
    assert nearest_by_product(table.limit(0), table.limit(0)).collect() == []
