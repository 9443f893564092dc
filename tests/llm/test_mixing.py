import random

import pytest

from tallyspark.llm.mixing import mix_sources, taken_rows

SCHEMA = "doc_id long, text string, source string, size int, target string"


def shared_out(sizes, weights, total):
    """Share by weight, hold full sources at twice their size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        rest = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        over = {s for s in sizes if target[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(6)
    rows = []
    for source, n in {"a": 900, "b": 40, "é": 300, None: 60, "c": 1}.items():
        rows += [(len(rows) + i, "w " * rng.choice([1, 5, 40, 300]), source, 1, "clash") for i in range(n)]
    rows += [(5000, None, "a", 1, None), (5001, "", "empty", 1, None), (None, "x y", "a", 1, None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, [3, 1, 2]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7), [3, 1, 2]).collect()), key=str)
    assert len(got) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + len((r[1] or "").split())
    expected = shared_out(sizes, [3, 1, 2], 1.5 * sum(sizes.values()))
    source = {r[0]: r[2] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    for name in ("a", "b", "é", None):
        assert taken[name] == pytest.approx(expected[name], rel=0.03, abs=300)


def test_taken_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 1, None), (None, "c", "s", 1, None), (3, "d", "s", 1, None)], SCHEMA)
    mix = spark.createDataFrame([(1, 2), (None, 1), (3, 0)], "doc_id long, copies long")
    assert sorted((r["doc_id"] or 0 for r in taken_rows(docs, mix).collect())) == [0, 1, 1]
    assert mix_sources(spark.createDataFrame([], SCHEMA), [1]).collect() == []
