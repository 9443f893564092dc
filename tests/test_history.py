"""Dated history, guarded releases and findings by run, on small ledgers made up here."""

import datetime as dt

import pytest

from tallyspark.plans import history
from tallyspark.plans.compare import compare
from tallyspark.versions import VersionedTable, numbered
from tallyspark.workspace import new_work_path

SCHEMA = "id long, line int, amount double, memo string"
KEYS = ["id", "line"]
OLD = [(1, 1, 5.0, "same"), (2, 1, 5.0, "Case"), (3, 1, 5.0, "old"), (4, None, 1.0, "gone"), (6, 1, 2.0, "twice"), (6, 1, 2.0, "twice")]
NEW = [(1, 1, 5.004, "same"), (2, 1, 5.0, "CASE"), (3, 1, 9.0, "new"), (5, None, None, "added"), (6, 1, 2.0, "twice"), (6, 1, 2.0, "twice")]
DAYS = [dt.date(2026, 7, d) for d in (1, 2, 3)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def stopped(table, version):
    """Leave what a run that stopped while writing would leave."""
    table.read().limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/version={version}/0")


def test_history_over_three_versions(spark):
    table = VersionedTable(spark, new_work_path(spark, "history"))
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame([(*r, "x") for r in NEW], SCHEMA + ", extra string")
    one, two, three = DAYS
    assert history.load_version(table, old, KEYS, one)
    stopped(table, two.isoformat())
    assert rows_of(history.read_history(table)) == sorted([(*r, one, None) for r in OLD], key=str)
    assert history.load_version(table, new, KEYS, two)
    expected = [(*r, one, None) for r in OLD if r[0] in (1, 2, 6)]
    expected += [(*OLD[2], one, two), (*NEW[2], two, None), (*OLD[3], one, two), (*NEW[3], two, None)]
    assert rows_of(history.read_history(table)) == sorted(expected, key=str)
    assert not history.load_version(table, old, KEYS, two) and not history.load_version(table, new, KEYS, one)
    assert rows_of(history.read_history(table)) == sorted(expected, key=str)
    assert history.load_version(table, old.where("id = 3"), KEYS, three)
    assert rows_of(history.as_of(table, one)) == sorted(OLD, key=str)
    assert rows_of(history.as_of(table, two)) == sorted([OLD[0], OLD[1], *NEW[2:]], key=str)
    assert rows_of(history.as_of(table, three)) == [OLD[2]]
    with pytest.raises(ValueError, match="older than"):
        history.load_version(table, old, KEYS, dt.date(2026, 6, 30))


def test_release_only_within_limits(spark):
    root = new_work_path(spark, "release")
    table, outcomes = VersionedTable(spark, f"{root}/table"), VersionedTable(spark, f"{root}/checks")
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    table.add(old, numbered(1))
    stopped(table, numbered(2))
    checks = history.publish_if_within_limits(table, outcomes, new, KEYS)
    assert rows_of(checks) == [("changed_amount", 0.2, 0.02, False), ("changed_memo", 0.2, 0.02, False), ("left_only", 1 / 6, 0.05, False), ("right_only", 1 / 6, 0.05, False)]
    assert rows_of(table.read()) == sorted(OLD, key=str)
    assert {tuple(r)[1:] for r in history.publish_if_within_limits(table, outcomes, old, KEYS).select("check_name", "value", "passed").collect()} == {(0.0, True)}
    history.publish_if_within_limits(table, outcomes, new, KEYS, row_limit=0.2, cell_limit=0.2)
    assert rows_of(table.read()) == sorted(NEW, key=str)
    assert len(outcomes.versions()) == 3 and len(table.versions()) == 3
    empty = history.release_checks(old.limit(0), old.limit(0), KEYS)
    assert {r["value"] for r in empty.collect()} == {0.0}


def test_findings_by_run(spark):
    table = VersionedTable(spark, new_work_path(spark, "findings"))
    left = spark.createDataFrame(OLD, SCHEMA)
    identity = ["kind", *KEYS, "occurrence", "column_name"]
    second = [OLD[0], (2, 1, 7.0, "Case"), (3, 1, 8.0, "new"), *NEW[3:]]
    for run, rows in enumerate((NEW, second, OLD), 1):
        assert history.record_findings(table, run, compare(left, spark.createDataFrame(rows, SCHEMA), KEYS).report_rows(), identity)
        if run == 1:
            assert {r["state"] for r in table.read().collect()} == {"NEW"}
        if run == 2:
            expected = [
                ("CELL", 2, 1, 1, "amount", "NEW", "5.00", "7.00"), ("CELL", 3, 1, 1, "amount", "CHANGED", "5.00", "8.00"),
                ("CELL", 3, 1, 1, "memo", "PERSISTING", "old", "new"), ("LEFT_ONLY", 4, None, 1, None, "PERSISTING", None, None),
                ("RIGHT_ONLY", 5, None, 1, None, "PERSISTING", None, None),
            ]
            assert rows_of(table.read()) == sorted(expected, key=str)
            assert not history.record_findings(table, 2, compare(left, left, KEYS).report_rows(), identity)
            assert rows_of(table.read()) == sorted(expected, key=str)
    assert {r["state"] for r in table.read().collect()} == {"RESOLVED"}
