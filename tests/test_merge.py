"""Three-way merges, renamed columns and balance bridges on small tables made up here."""

from decimal import Decimal

import pytest

from tallyspark.operators.align import align_by_key
from tallyspark.operators.bridge import balance_bridge
from tallyspark.operators.renamed import match_columns
from tallyspark.plans.merge import three_way_merge
from tallyspark.workspace import new_work_path

ORDERS = "k long, price double, status string"
BASE = [(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c"), (4, 4.0, "d"), (5, 5.0, "e"), (6, 6.0, "f")]
OURS = [(1, 9.0, "a"), (2, 7.0, "x"), (4, 4.0, "d"), (5, 5.5, "e"), (7, 7.0, "new"), (8, 8.0, "both")]
THEIRS = [(1, 1.0, "b"), (2, 8.0, "x"), (3, 3.5, "c"), (6, 6.0, "f"), (8, 8.0, "other")]


def merged(spark, ours, theirs):
    out = new_work_path(spark, "merge")
    tables = [spark.createDataFrame(rows, ORDERS) for rows in (BASE, ours, theirs)]
    rows = {r["k"]: tuple(r)[1:] for r in three_way_merge(*tables, ["k"], out).collect()}
    return rows, {tuple(r)[:2]: tuple(r)[2:] for r in spark.read.parquet(f"{out}/conflicts").collect()}


def test_three_way_merge_keeps_both_edits(spark):
    rows, conflicts = merged(spark, OURS, THEIRS)
    assert rows == {
        1: (9.0, "b", []), 2: (7.0, "x", ["price"]), 3: (3.5, "c", ["DELETED"]), 5: (5.5, "e", ["DELETED"]),
        7: (7.0, "new", []), 8: (8.0, "both", ["status"]),
    }
    assert conflicts == {
        (2, "price"): ("2.0", "7.0", "8.0"), (8, "status"): (None, "both", "other"),
        (3, "DELETED"): ('{"price":3.0,"status":"c"}', None, '{"price":3.5,"status":"c"}'),
        (5, "DELETED"): ('{"price":5.0,"status":"e"}', '{"price":5.5,"status":"e"}', None),
    }
    swapped, _ = merged(spark, THEIRS, OURS)
    assert swapped == {**rows, 2: (8.0, "x", ["price"]), 8: (8.0, "other", ["status"])}


def test_merge_refuses_repeated_keys(spark):
    with pytest.raises(Exception, match="more than one row with key"):
        merged(spark, OURS + OURS[:1], THEIRS)


def test_renamed_columns_are_found_by_their_values(spark):
    left = [(i, 1, i * 7, float(i), f"Name {i}" if i % 4 else None, i % 2 == 0, "x") for i in range(40)]
    right = [(i, 1, float(i) + (i % 3 == 0), f"NAME {i}", i % 2 == 0, i * 7, 5) for i in range(1, 40)]
    right += [(3, 1, 0.0, "repeated key", False, 1, 5), (None, 1, 1.0, "no key", True, 7, 5)]
    a = spark.createDataFrame(left, "id long, line int, qty int, amount double, name string, flag boolean, lost string")
    b = spark.createDataFrame(right, "id long, line int, r1 double, r2 string, r3 boolean, r4 long, r5 long")
    expected = {("qty", "r4", 38, 38), ("amount", "r1", 26, 38), ("name", "r2", 29, 29), ("flag", "r3", 38, 38), ("lost", None, 0, 38)}
    assert set(map(tuple, match_columns(a, b, ["id", "line"]).collect())) == expected
    assert set(map(tuple, match_columns(a, b.select(*reversed(b.columns)), ["id", "line"]).collect())) == expected


def test_balance_bridge_adds_up(spark):
    schema = "id long, account long, amount double"
    left = [(1, 10, 5.005), (2, 10, 7.0), (3, 10, 1.25), (4, 20, 2.0), (5, 20, float("nan")), (6, 20, None), (9, 30, 1e20)]
    right = [(1, 10, 6.0), (2, 20, 8.0), (4, 20, 2.0), (5, 20, 3.0), (7, 30, 4.5), (8, 40, -1.0), (9, 30, -1e19)]
    aligned = align_by_key(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["id"])
    rows = {r["account"]: tuple(r)[1:] for r in balance_bridge(aligned, "account", "amount").collect()}
    d = Decimal
    assert rows == {
        10: (d("13.25"), d("-1.25"), d("-7.00"), d("1.00"), d(0), d(0), d("6.00"), 0),
        20: (d("2.00"), d(0), d(0), d("3.00"), d("8.00"), d(0), d("13.00"), 2),
        30: (d(0), d(0), d(0), d("-1e19"), d(0), d("4.50"), d("-9999999999999999995.50"), 1),
        40: (d(0), d(0), d(0), d(0), d(0), d("-1.00"), d("-1.00"), 0),
    }
    assert all(sum(r[:6]) == r[6] for r in rows.values())
