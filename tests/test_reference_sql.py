"""Jobs against their reference SQL, run in DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from tallyspark.jobs import files, ledger
from tallyspark.jobs.reference_sql import reference_sql

JOBS = {
    "row_count_check": ledger.row_count_check,
    "keys_missing_in_right": ledger.keys_missing_in_right,
    "keys_missing_in_left": ledger.keys_missing_in_left,
    "null_keys_report": ledger.null_keys_report,
    "key_uniqueness_check": ledger.key_uniqueness_check,
    "duplicate_keys_report": ledger.duplicate_keys_report,
    "row_ordinal": ledger.row_ordinal,
    "sort_by_key": ledger.sort_by_key,
    "align_by_position": ledger.align_by_position_report,
    "positional_key_misalignment": ledger.positional_key_misalignment,
    "align_by_key": ledger.align_by_key_report,
    "project_keys": ledger.project_keys,
    "category_count_compare": ledger.category_count_compare,
    "ignored_files_report": files.ignored_files_report,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(sf01, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    got = Counter(tuple(norm(v) for v in r) for r in JOBS[name](spark, sf01).collect())
    want = Counter(tuple(norm(v) for v in r) for r in duck.execute(reference_sql()[name]).fetchall())
    assert got == want
