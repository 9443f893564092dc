"""Estimated shared keys, also where few are shared or parts are null."""

from pyspark.sql import functions as F

from tallyspark.operators.approx import key_overlap_estimate


def test_few_shared_keys(spark):
    left = spark.range(0, 400_000).select("id", F.lit(1).alias("line"))
    right = spark.range(390_000, 800_000).select("id", F.lit(1).alias("line"))
    row = key_overlap_estimate(left, right, ["id", "line"]).first()
    assert abs(row["est_union_keys"] - 800_000) < 0.05 * 800_000
    assert abs(row["est_shared_keys"] - 10_000) < 0.05 * 10_000


def test_null_parts_and_empty_side(spark):
    schema = "a int, b int"
    left = spark.createDataFrame([(None, 1), (2, 2), (None, None)], schema)
    right = spark.createDataFrame([(1, None), (2, 2), (None, None)], schema)
    assert tuple(key_overlap_estimate(left, right, ["a", "b"]).first()) == (4.0, 2.0)
    assert tuple(key_overlap_estimate(left, right.limit(0), ["a", "b"]).first()) == (3.0, 0.0)
