"""Keys found on one side only: which rows are listed, and that no task gets all keys."""

from collections import Counter

from tallyspark import workspace
from tallyspark.operators.keysets import keys_without_match
from tallyspark.plans.compat import compare_count_gated


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_sided_keys_are_joined_in_parts(spark):
    left = spark.createDataFrame([(1, 1), (1, 1), (2, None), (2, None), (3, 1), (3, 1), (4, 2)], "k int, `a.b` int")
    right = spark.createDataFrame([(1, 1), (1, 1), (2, None), (4, 1)], left.schema)
    found = keys_without_match(left, right, ["k"])
    assert Counter(map(tuple, found.collect())) == {(3,): 2}
    assert "Broadcast" not in plan_of(found)


def test_null_parts_never_match(spark):
    left = spark.createDataFrame([(1, 1), (1, None), (1, None), (None, None)], "k int, n int")
    assert Counter(map(tuple, keys_without_match(left, left, ["k", "n"]).collect())) == {(1, None): 2, (None, None): 1}


def test_unequal_counts_are_compared_in_parts(spark):
    left, right = spark.range(1, 9).toDF("k"), spark.range(3, 9).toDF("k")
    found = compare_count_gated(left, right, ["k"])
    assert sorted((r.kind, r.k) for r in found.collect()) == [("LEFT_ONLY", 1), ("LEFT_ONLY", 2)]
    assert "Broadcast" not in plan_of(found)


def test_more_keys_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    found = keys_without_match(spark.range(2000), spark.range(10, 2000), ["id"])
    assert found.rdd.getNumPartitions() == 40
    assert plan_of(keys_without_match(spark.range(2000), spark.range(10, 2000), ["id"])).count("Exchange") == 2  # each side moves once
    assert sorted(r.id for r in found.collect()) == list(range(10))
