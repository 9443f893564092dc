"""Jobs over file lines, on small datasets written by the tests."""

import os
import tempfile

from tallyspark.jobs import files


def _tables(spark, rows, entries=()):
    folder = tempfile.mkdtemp(prefix="file-jobs-")
    spark.createDataFrame(rows, "root string, dataset string, file_name string, line_no int, line string").write.parquet(
        os.path.join(folder, "file_lines.parquet"))
    spark.createDataFrame(list(enumerate(["keys~dataset~delimiter~header", *entries], 1)), "line_no int, line string").write.parquet(
        os.path.join(folder, "manifest_lines.parquet"))
    return folder


def test_unkeyed_diff_takes_headers_from_the_manifest(spark):
    rows = [
        # No entry names it, so an equal first line is data even if it looks like a header.
        ("left", "rates", "part-0", 1, "code,rate"), ("left", "rates", "part-1", 1, "code,rate"), ("right", "rates", "part-0", 1, "code,rate"),
        # The first entry says it has headers; the left root has one file more, so one header more.
        ("left", "people", "part-0", 1, "id,name2"), ("left", "people", "part-0", 2, "1,Ann"), ("left", "people", "part-0", 3, ""),
        ("left", "people", "part-1", 1, "7"), ("right", "people", "part-0", 1, "id,name2"), ("right", "people", "notes", 1, "2,Bo"),
        # The first entry says it has none.
        ("left", "codes", "part-0", 1, "a"), ("right", "codes", "part-0", 1, "b"), ("left", "alone", "part-0", 1, "a"),
    ]
    tables = _tables(spark, rows, ["id~people~,~TRUE", "id~people~,~false", "id~codes~,~false", "id~codes~,~true"])
    got = files.unkeyed_row_diff(spark, tables).select("dataset", "line", "left_count", "right_count")
    assert sorted(map(tuple, got.collect())) == [("codes", "a", 1, 0), ("codes", "b", 0, 1), ("people", "1,Ann", 1, 0), ("rates", "code,rate", 2, 1)]


def test_reconciled_payments_are_written_as_separate_reports(spark, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="file-jobs-"), "run")
    monkeypatch.setattr(files, "new_work_path", lambda *_: out)
    rows = [(root, "payments", "part-0", i + 1, line) for root, lines in {
        "left": ["payment_ref,amount", "a,1", "b,2"], "right": ["payment_ref,amount", "a,5", "c,2"]}.items() for i, line in enumerate(lines)]
    findings = files.reconcile_file_dataset(spark, _tables(spark, rows))
    assert sorted((r.kind, r.payment_ref) for r in findings.collect()) == [("CELL", "a"), ("LEFT_ONLY", "b"), ("RIGHT_ONLY", "c")]
    read = {name: [r.payment_ref for r in spark.read.parquet(f"{out}/{name}").collect()] for name in ("mismatches", "left_only", "right_only")}
    assert read == {"mismatches": ["a"], "left_only": ["b"], "right_only": ["c"]}


def test_quarantine_keeps_good_lines_and_counts(spark, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="file-jobs-"), "run")
    monkeypatch.setattr(files, "new_work_path", lambda *_: out)
    rows = [("left", "people", "part-0", i, line) for i, line in enumerate(["id,name", "1,Ann", "2,Bo,extra", ""], 1)]
    rows.append(("right", "people", "part-0", 1, "id,name"))
    got = files.quarantine_malformed_lines(spark, _tables(spark, rows, ["id~people~,~true"]))
    assert [(r.root, r.line_no, r.line, r.field_count) for r in got.collect()] == [("left", 3, "2,Bo,extra", 3)]
    assert [r.line for r in spark.read.parquet(f"{out}/good_lines").collect()] == ["1,Ann"]
    counts = spark.read.parquet(f"{out}/counts").select("root", "good_rows", "malformed_lines")
    assert sorted(map(tuple, counts.collect())) == [("left", 1, 1), ("right", 0, 0)]
