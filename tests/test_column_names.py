"""Tables made up here whose column names hold dots, backquotes and spaces."""

import pytest

from tallyspark import compare, misaligned_positions, one_sided_keys
from tallyspark.operators.align import align_by_position, presence
from tallyspark.operators.keysets import duplicate_keys
from tallyspark.options import DEFAULT_OPTIONS
from tallyspark.plans.compare import write_comparison
from tallyspark.workspace import new_work_path

NAMES = ["order.id", "line", "net.amount", "a `b` c", "net"]
LEFT = [(1, 1, 1.0, "x", "n"), (2, 1, 2.0, "y", "n"), (2, 1, 3.0, "z", "n"), (3, 1, 4.0, None, "n")]
RIGHT = [(1, 1, 5.0, "x", "n"), (2, 1, 2.0, "Y", "n"), (2, 1, 3.0, "other", "m"), (4, 1, 4.0, None, "n")]


@pytest.mark.parametrize("hot_key_rows", [1, 1000])
def test_any_column_name_compares(spark, hot_key_rows):
    left, right = (spark.createDataFrame(rows).toDF(*NAMES) for rows in (LEFT, RIGHT))
    keys = NAMES[:2]
    cmp = compare(left, right, keys, DEFAULT_OPTIONS.with_(hot_key_rows=hot_key_rows))
    assert set(map(tuple, cmp.cells().collect())) == {
        (1, 1, 1, "net.amount", "1.00", "5.00"), (2, 1, 2, "a `b` c", "z", "other"), (2, 1, 2, "net", "n", "m")}
    assert {r["order.id"]: r["changed_columns"] for r in cmp.changed_rows().collect()} == {1: ["net.amount"], 2: ["a `b` c", "net"]}
    assert cmp.summary("t").collect()[0]["status"] == "KEY_MISMATCH"
    assert cmp.report_rows().count() == 5 and presence(cmp.alignment).count() == 5
    paths = write_comparison(cmp, new_work_path(spark, "names"), "t")
    assert spark.read.parquet(paths["left_only"]).collect() == [(3, 1, 1)]


def test_other_reports_take_any_column_name(spark):
    left, right = (spark.createDataFrame(rows).toDF(*NAMES) for rows in (LEFT, RIGHT))
    keys = NAMES[:2]
    assert set(map(tuple, one_sided_keys(left, right, keys).collect())) == {("LEFT_ONLY", 3, 1), ("RIGHT_ONLY", 4, 1)}
    assert [tuple(r) for r in misaligned_positions(left, right, keys).collect()] == [(4, 3, 1, 4, 1)]
    assert align_by_position(left, right, keys).count() == 4
    assert [tuple(r) for r in duplicate_keys(left, keys, "left").collect()] == [("left", 2, 1, 2, 2)]
