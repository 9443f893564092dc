"""The count-gated comparison on DataFrames: both branches."""

from collections import Counter
from decimal import Decimal

from tallyspark.plans.compat import FINDINGS, compare_count_gated, write_count_gated
from tallyspark.sinks.reports import path_join, read_lines_back
from tallyspark.workspace import new_work_path


def test_equal_counts_pair_by_position(spark):
    # Left lacks key 2 and right lacks key 1, so positions 1 and 2 pair different keys.
    left = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "k int, v string")
    right = spark.createDataFrame([(2, "b"), (3, "C"), (4, "d")], "k int, v string")
    rows = Counter(map(tuple, compare_count_gated(left, right, ["k"]).drop("line").collect()))
    assert rows == Counter({("CELL", 1, "k", "1", "2"): 1, ("CELL", 1, "v", "a", "b"): 1})
    out = new_work_path(spark, "count-gated")
    assert write_count_gated(left, right, ["k"], out, "t") == ["mismatches"]
    lines = sorted(r.line for r in read_lines_back(spark, path_join(out, "t")).collect())
    assert lines == ["k~1~1~2~1", "v~1~1~b~a"]


def test_report_and_rows_list_the_same_cells(spark):
    schema = "k int, price decimal(10,2), tags array<string>, who struct<name:string>"
    left = spark.createDataFrame([(1, Decimal("1.00"), ["a"], ("x",)), (2, None, [], None)], schema)
    right = spark.createDataFrame([(1, Decimal("1.01"), ["b"], ("y",)), (2, None, [], None)], schema)
    out = new_work_path(spark, "count-gated")
    assert write_count_gated(left, right, ["k"], out, "t") == ["mismatches"]
    rows = spark.read.parquet(path_join(out, FINDINGS)).collect()
    assert {r.column_name: (r.left_value, r.right_value) for r in rows} == {"price": ("1.00", "1.01"), "tags": ('["a"]', '["b"]'), "who": ('{"name":"x"}', '{"name":"y"}')}
    lines = sorted(r.line for r in read_lines_back(spark, path_join(out, "t")).collect())
    assert lines == ["price~1~1~1.01~1.00", 'tags~1~1~["b"]~["a"]', 'who~1~1~{"name":"y"}~{"name":"x"}']


def test_unequal_counts_list_one_sided_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (None, "x")], "k int, v string")
    right = spark.createDataFrame([(1, "z"), (None, "x")], "k int, v string")
    rows = Counter(map(tuple, compare_count_gated(left, right, ["k"]).drop("line").collect()))
    # Key 1 exists on both sides, so it is never listed; a null key never matches.
    assert rows == Counter({("LEFT_ONLY", None, None, None, None): 1, ("RIGHT_ONLY", None, None, None, None): 1})
