"""Jobs that carry a posting ledger from one version to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs.ledger import KEYS, read_ledgers
from tallyspark.operators.schema import pair_by_name
from tallyspark.plans import history
from tallyspark.plans.sites import differing_keys, write_fingerprints
from tallyspark.sinks.reports import path_join
from tallyspark.versions import VersionedTable, numbered
from tallyspark.workspace import new_work_path

FIRST_DAY, SECOND_DAY = dt.date(2026, 7, 1), dt.date(2026, 7, 2)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ledger versions in one dated history; the second load meets what the first left in the table."""
    root = new_work_path(spark, "ledger-history")
    for day, rows in zip((FIRST_DAY, SECOND_DAY), read_ledgers(spark, tables_dir)):
        history.load_version(VersionedTable(spark, root), rows, KEYS, day)
    return history.read_history(VersionedTable(spark, root))


def publish_if_within_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that decide whether the right ledger takes the place of the left one."""
    left, right = read_ledgers(spark, tables_dir)
    root = new_work_path(spark, "published-ledger")
    table = VersionedTable(spark, f"{root}/ledger")
    table.add(left, numbered(1))
    return history.publish_if_within_limits(table, VersionedTable(spark, f"{root}/checks"), right, KEYS)


def compare_across_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose rows differ between the ledger versions, found from keys and fingerprints that each site writes."""
    versions = dict(zip(("left", "right"), read_ledgers(spark, tables_dir)))
    columns = pair_by_name(versions["left"].schema, versions["right"].schema).pairs
    shared = new_work_path(spark, "ledger-fingerprints")
    for site, rows in versions.items():
        write_fingerprints(rows, KEYS, columns, path_join(shared, site))
    return differing_keys(*[spark.read.parquet(path_join(shared, site)) for site in versions], KEYS)
