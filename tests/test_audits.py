"""Change logs, recoded values, fingerprints of two sites and whole databases, on small tables made up here."""

import uuid

import pytest

from tallyspark.operators.changelog import audit_change_log
from tallyspark.operators.schema import pair_by_name
from tallyspark.plans.compare import compare
from tallyspark.plans.databases import compare_databases
from tallyspark.plans.recodings import find_recodings
from tallyspark.plans.sites import differing_keys, write_fingerprints
from tallyspark.workspace import new_work_path

ORDERS = "k long, price double, status string"


def test_change_log_is_applied_by_number(spark):
    old = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c"), (4, 4.0, "d"), (None, 5.0, "e")], ORDERS)
    entries = [
        (1, 1.5, "a", 10, "UPDATE"), (1, 1.7, "a", 9, "UPDATE"), (1, 1.5, "a", 10, "UPDATE"),
        (2, 2.0, "b", 3, "delete"), (3, None, None, 1, "DELETE"), (3, 3.5, "x", 2, "INSERT"),
        (6, 6.0, "new", 1, "INSERT"), (7, 7.0, "gone", 1, "INSERT"), (7, None, None, 2, "DELETE"), (4, 9.0, "z", None, "UPDATE"),
    ]
    log = spark.createDataFrame(entries, ORDERS + ", seq int, op string")
    new = spark.createDataFrame([(1, 1.7, "B"), (2, 2.0, "b"), (3, 3.5, "X"), (8, 8.0, "odd"), (None, 5.0, "f")], ORDERS)
    expected = {
        1: ("CHANGED", "UPDATE", ["price", "status"]), 2: ("UNEXPECTED", "DELETE", None), 4: ("MISSING", None, None),
        6: ("MISSING", "INSERT", None), 8: ("UNEXPECTED", None, None), None: ("CHANGED", None, ["status"]),
    }
    for order in (log, log.orderBy("price")):
        assert {r["k"]: tuple(r)[1:] for r in audit_change_log(old, order, new, ["k"]).collect()} == expected
    with pytest.raises(Exception, match="more than one row with key"):
        audit_change_log(old.union(old), log, new, ["k"]).collect()


def test_recoded_values_explain_cells(spark):
    schema = "k long, code string, n int, tags array<string>"
    left = [(i, "EUR" if i < 100 else "eur" if i < 119 else None, i % 3, ["x"]) for i in range(150)]
    right = [(i, "978" if i < 91 else "EUR", 7 if i % 3 == 1 else i % 3, ["y"]) for i in range(119)]
    right += [(i, "none", i % 3, ["y"]) for i in range(119, 140)] + [(1000, "978", 1, ["y"])]
    out = new_work_path(spark, "recodings")
    got = find_recodings(compare(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"]), out)
    assert set(map(tuple, got.collect())) == {("code", "EUR", "978", 100, 91), ("code", None, "none", 21, 21)}
    rest = spark.read.parquet(f"{out}/unexplained").groupBy("column_name").count().collect()
    assert dict(map(tuple, rest)) == {"n": 40, "tags": 140}


def test_nothing_recoded_in_equal_tables(spark):
    rows = spark.createDataFrame([(i, "a") for i in range(30)], "k long, v string")
    assert find_recodings(compare(rows, rows, ["k"]), new_work_path(spark, "recodings")).collect() == []


SITE = "k long, line int, x double, at timestamp, who struct<a:string,b:string>, tags array<string>"


def test_sites_compare_by_fingerprints(spark):
    at, nan = "timestamp'2026-01-01 12:00:00.000001'", "double('NaN')"
    left = [
        f"1L, 1, 0.0D, {at}, named_struct('a', 'x', 'b', null), array('p', 'q')",
        f"2L, null, {nan}, {at}, null, array()",
        "3L, 1, 1.0D, null, null, array('a,1:b')",
        "4L, 1, 1.0D, null, named_struct('a', null, 'b', null), null",
        "5L, 1, 1.0D, null, null, null", "5L, 1, 1.0D, null, null, null", "5L, 1, 2.0D, null, null, null",
        "6L, 1, null, null, named_struct('a', 'Case', 'b', ''), null",
    ]
    right = [
        left[0].replace("0.0D", "-0.0D"), left[1],
        "3L, 1, 1.0D, null, null, array('a', 'b')",
        "4L, 1, 1.0D, null, null, null",
        "5L, 1, 1.0D, null, null, null", "5L, 1, 3.0D, null, null, null",
        left[7].replace("Case", "case"), "7L, null, null, null, null, null",
    ]
    tables = []
    for rows in (left, right):
        query = " UNION ALL ".join(f"SELECT {r}" for r in rows)
        names = [c.split()[0] for c in SITE.split(", ")]
        tables.append(spark.createDataFrame([], SITE).union(spark.sql(query).toDF(*names)))
    columns, written = pair_by_name(tables[0].schema, tables[1].schema).pairs, []
    for table in tables:
        path = new_work_path(spark, "fingerprints")
        write_fingerprints(table, ["k", "line"], columns, path)
        written.append(spark.read.parquet(path))
        assert written[-1].columns == ["k", "line", "fingerprint"]
    expected = {(3, 1, 1, 1, 1, 1), (4, 1, 1, 1, 1, 1), (5, 1, 3, 2, 2, 1), (6, 1, 1, 1, 1, 1), (7, None, 0, 1, 0, 1)}
    assert set(map(tuple, differing_keys(*written, ["k", "line"]).collect())) == expected
    swapped = {(k, line, b, a, d, c) for k, line, a, b, c, d in expected}
    assert set(map(tuple, differing_keys(*written[::-1], ["k", "line"]).collect())) == swapped


def test_databases_are_compared_table_by_table(spark):
    run = uuid.uuid4().hex[:8]
    old, new = f"old_{run}", f"new_{run}"
    views = {
        old: {"same": "SELECT 1 AS id, 'a' AS v", "edited": "SELECT id, 'a' AS v FROM range(5)", "dropped": "SELECT 1 AS id", "rekeyed": "SELECT 1 AS id"},
        new: {"same": "SELECT 1 AS id, 'A' AS v", "edited": "SELECT id, if(id = 3, 'b', 'a') AS v FROM range(5)", "added": "SELECT 1 AS id", "rekeyed": "SELECT 1 AS other"},
    }
    out = new_work_path(spark, "databases")
    try:
        for database, tables in views.items():
            spark.sql(f"CREATE DATABASE {database}")
            for name, query in tables.items():
                spark.sql(f"CREATE VIEW {database}.{name} AS {query}")
        rows = {r["table_name"]: tuple(r)[1:] for r in compare_databases(spark, old, new, out).collect()}
    finally:
        for database in views:
            spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    none = (None,) * 6
    status, *counts, detail = rows.pop("rekeyed")
    assert status == "ERROR" and "key columns not on both sides" in detail and tuple(counts) == none
    assert rows == {
        "same": ("MATCH", 1, 1, 0, 0, 0, 0, None), "edited": ("CELL_MISMATCH", 5, 5, 0, 0, 1, 1, None),
        "dropped": ("ERROR", *none, "MISSING_RIGHT"), "added": ("ERROR", *none, "MISSING_LEFT"),
    }
    assert spark.read.parquet(f"{out}/edited").collect()[0]["right_value"] == "b"
