"""Manifest batches over a small lines table built here, with odd rows on purpose."""

from collections import Counter

import pytest

from tallyspark.plans.compat import compare_manifest_compat
from tallyspark.sources.manifest import scan_manifest, validate_manifest
from tallyspark.workspace import new_work_path

MANIFEST = [
    "primary_key~dataset~delimiter~has_header",
    "id~accounts~,~true",
    "ord,line~order_lines~|~true",
    "_c0~shifted~;~false",
    "id~duplicates~,~true",
    "id~malformed~,~true",
    "id~accounts~,~true",
    "id~nowhere~,~true",
    "id~accounts~,",
    "nope~accounts~,~TRUE",
]

FILES = {
    ("left", "accounts"): ["id,qty,big,price,day,active,name", "1,10,3000000000,1.00,2020-01-01,true,Alice",
                           "2,20,3000000001,2.00,2020-01-02,false,Bob", "3,30,3000000002,3.00,2020-01-03,true,",
                           "4,,3000000003,,,,Dan"],
    ("right", "accounts"): ["id,qty,big,price,day,active,name", "4,40,3000000003,4.50,2020-01-04,true,",
                            "3,30,3000000002,3.004,2020-01-03,true,null", "2,21,3000000009,2.02,2020-01-05,true,Rob",
                            "1,10,3000000000,1.01,2020-01-01,true,ALICE"],
    ("left", "order_lines"): ["ord|line|sku", "1|1|a", "1|2|b", "2|1|c", "2|1|c", "|1|d"],
    ("right", "order_lines"): ["ord|line|sku", "1|1|changed", "3|1|e", "|1|d"],
    ("left", "shifted"): ["1;a", "2;b", "3;c"],
    ("right", "shifted"): ["1;a", "3;c", "4;d"],
    ("left", "duplicates"): ["id,v", "1,a", "1,a", "2,b"],
    ("right", "duplicates"): ["id,v", "1,a", "2,b"],
    ("left", "malformed"): ["a,b,id", "1,x,2", "2,y", "3,z,4,5", "4,w,6"],
    ("right", "malformed"): ["a,b,id", "1,x,2", "4,w,6"],
}


@pytest.fixture(scope="module")
def tables(spark):
    rows, line_id = [], 0
    for (root, dataset), lines in FILES.items():
        for i, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, root, dataset, "part-00000", i, line))
        # A stray non-data file that the readers must skip.
        rows.append((line_id + 1000, root, dataset, "notes.txt", 1, "not,data,at,all"))
    lines = spark.createDataFrame(rows, "line_id bigint, root string, dataset string, file_name string, line_no int, line string")
    manifest = spark.createDataFrame([(i + 1, m) for i, m in enumerate(MANIFEST)], "line_no int, line string")
    return lines, manifest


def test_compat_reports(spark, tables):
    lines, manifest = tables
    out = compare_manifest_compat(spark, lines, manifest, new_work_path(spark, "compat-test"))
    got = Counter((r.dataset, r.report, r.line) for r in out.collect())
    want = Counter()
    for line in ["qty~2~1~21~20", "big~2~1~3000000009~3000000001", "price~2~1~2.02~2.0", "day~2~1~2020-01-02~2020-01-05",
                 "active~2~1~true~false", "name~2~1~Rob~Bob", "qty~4~1~40~null", "price~4~1~4.5~null",
                 "day~4~1~2020-01-04~null", "active~4~1~true~null", "name~4~1~null~Dan"]:
        want[("accounts", "mismatches", line)] += 1
    for line in ["1|2", "2|1", "2|1", "|1"]:
        want[("order_lines", "notFoundRecordsInFile2", line)] += 1
    for line in ["3|1", "|1"]:
        want[("order_lines", "notFoundRecordsInFile1", line)] += 1
    for line in ["_c0~2~1~3~2", "_c1~2~1~c~b", "_c0~3~1~4~3", "_c1~3~1~d~c"]:
        want[("shifted", "mismatches", line)] += 1
    assert got == want


def test_manifest_parsing(spark, tables):
    lines, manifest = tables
    scanned = {r.line_no: r for r in scan_manifest(manifest).collect()}
    assert sorted(scanned) == [2, 3, 4, 5, 6, 7, 8, 10]
    assert scanned[10].has_header is True
    checked = {r.line_no: r for r in validate_manifest(manifest, lines).collect()}
    assert checked[9].problem == "FIELD_COUNT" and checked[9].keys is None
    assert checked[7].repeated is True and checked[7].valid is True
    assert checked[3].keys == ["ord", "line"]


def test_compat_survives_mixed_key_types_and_broken_headers(spark):
    """Keys that are numbers on one side only, a repeated header name, and one dataset under two keys."""
    files = {
        ("left", "mixed"): ["id,v", "1,a", "2,b", "10,c"],
        ("right", "mixed"): ["id,v", "1,a", "x,b"],
        ("left", "twice"): ["id,id", "1,2"],
        ("right", "twice"): ["id,id", "1,2"],
        ("left", "sorted"): ["id,v", "2,a", "10,b"],
        ("right", "sorted"): ["id,v", "10,b", "2x,a"],
    }
    rows = [(root, dataset, "part-00000", i, line) for (root, dataset), text in files.items() for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "root string, dataset string, file_name string, line_no int, line string")
    entries = ["key~name~delimiter~header", "id~twice~,~true", "id~mixed~,~true", "v~mixed~,~true", "id~sorted~,~true"]
    manifest = spark.createDataFrame(list(enumerate(entries, 1)), "line_no int, line string")
    out = compare_manifest_compat(spark, lines, manifest, new_work_path(spark, "compat-mixed"))
    found = Counter((r["dataset"], r["report"], r["line"]) for r in out.collect() if r["dataset"] != "twice")
    assert found == Counter([
        ("mixed", "notFoundRecordsInFile2", "2"), ("mixed", "notFoundRecordsInFile2", "10"),
        ("mixed", "notFoundRecordsInFile1", "x"), ("mixed", "notFoundRecordsInFile2", "c"),
        ("sorted", "mismatches", "id~2~1~2x~2"),
    ])
