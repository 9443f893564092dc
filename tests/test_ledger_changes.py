"""Change sets, key discovery and sampling on small ledgers made up here."""

from tallyspark.functions.rules import cents_differs
from tallyspark.jobs.ledger import write_merged
from tallyspark.operators.align import align_by_key
from tallyspark.operators.approx import sampled_change_estimate
from tallyspark.operators.candidate_keys import candidate_keys
from tallyspark.operators.diff import Comparison
from tallyspark.options import DEFAULT_OPTIONS
from tallyspark.sinks.reports import path_join
from tallyspark.workspace import new_work_path

SCHEMA = "id long, line int, amount double, memo string"


def compared(left, right):
    return Comparison(align_by_key(left, right, ["id", "line"], DEFAULT_OPTIONS), DEFAULT_OPTIONS)


def test_merge_takes_new_and_changed_rows(spark):
    left = spark.createDataFrame([(1, 1, 5.0, "same"), (2, 1, 5.0, "Case"), (3, 1, 5.0, "old"), (4, None, 1.0, "gone"), (6, 1, 2.0, "twice"), (6, 1, 2.0, "twice")], SCHEMA)
    right = spark.createDataFrame([(1, 1, 5.0, "same"), (2, 1, 5.0, "CASE"), (3, 1, 9.0, "new"), (5, None, None, "added"), (6, 1, 2.0, "twice"), (6, 1, 2.0, "twice")], SCHEMA)
    expected = [(1, 1, 5.0, "same"), (2, 1, 5.0, "Case"), (3, 1, 9.0, "new"), (5, None, None, "added"), (6, 1, 2.0, "twice"), (6, 1, 2.0, "twice")]
    out = new_work_path(spark, "merge-test")
    write_merged(compared(left, right), left.columns, out)
    merged = spark.read.parquet(path_join(out, "version"))
    assert sorted(map(tuple, merged.collect())) == expected
    assert spark.read.parquet(path_join(out, "counts")).first().asDict() == {"inserted": 1, "updated": 1, "deleted": 1}
    again = new_work_path(spark, "merge-test")
    write_merged(compared(merged, right), left.columns, again)
    assert sorted(map(tuple, spark.read.parquet(path_join(again, "version")).collect())) == expected


def test_no_key_where_rows_differ_only_elsewhere(spark):
    rows = [(1, 1, 5.0, "a"), (1, 1, 5.0, "b"), (2, 1, 5.0, "a"), (2, 1, 5.0, "a")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert candidate_keys(table, table, ["id", "line", "amount"]) == []
    assert candidate_keys(table, table, ["id", "line", "memo"]) == [("id", "memo")]


def test_sample_of_a_table_against_itself_has_no_change(spark):
    table = spark.createDataFrame([(i % 40, 1, float(i), f"m{i}") for i in range(400)], SCHEMA)
    row = sampled_change_estimate(table, table, ["id", "line"], 0.3).first()
    assert row["sampled_rows"] > 50 and row["changed_in_sample"] == 0


def test_tolerance_finer_than_the_scale(spark):
    df = spark.createDataFrame([(1.00, 1.01), (1.00, 1.004)], "l double, r double")
    assert [r[0] for r in df.select(cents_differs(df.l, df.r, 2, 0.005)).collect()] == [True, False]


def test_alike_rows_settle_most_column_sets(spark):
    names = [f"c{i:02}" for i in range(24)]
    table = spark.createDataFrame([(i % 2, i // 2, *[7] * 22) for i in range(20)], names)
    spark.sparkContext.setJobGroup("key-search", "key search over 2,324 column sets")
    try:
        assert candidate_keys(table, table, names) == [("c00", "c01")]
    finally:
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("key-search")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 100


def test_a_null_counts_at_its_own_place(spark):
    table = spark.createDataFrame([(None, 1), (1, None), (1, 1), (None, None)], "a int, b int")
    assert candidate_keys(table, table, ["a", "b"]) == [("a", "b")]


def test_key_search_by_shares_ends_with_all_rows(spark, monkeypatch):
    monkeypatch.setattr("tallyspark.operators.candidate_keys.FIRST_ROWS", 10)
    rows = [(i, i // 2, i % 2, i) for i in range(400)]
    left = spark.createDataFrame(rows, "a int, b int, c int, d int")
    right = spark.createDataFrame([*rows[:-1], (398, 199, 1, 399)], left.schema)  # a repeats once, on one side
    assert candidate_keys(left, right, left.columns) == [("d",), ("a", "c"), ("b", "c")]
