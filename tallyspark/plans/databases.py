"""Comparing all tables of two databases, such as an old one and its migrated copy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.plans.compare import compare
from tallyspark.plans.manifest_batch import COUNT_COLUMNS, NO_COUNTS, SUMMARY_DIR, write_reports
from tallyspark.sinks.reports import path_join, write_parquet

SUMMARY = "table_name string, status string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS) + ", detail string"


def table_names(spark: SparkSession, database: str) -> set[str]:
    """Names of the tables and views kept in a database."""
    return {t.name for t in spark.catalog.listTables(database) if not t.isTemporary}


def compare_databases(spark: SparkSession, left: str, right: str, out_root: str, keys: dict[str, list[str]] | None = None,
                      options: CompareOptions = DEFAULT_OPTIONS, parallelism: int = 4) -> DataFrame:
    """Compare the tables of two databases by name; one summary row per table name.

    A table's key is its first column on the left, unless ``keys`` names another.  Reports are
    written below ``out_root`` as in a manifest batch, and the summary to ``_summary``.  A table
    that only one database has is an ERROR with the detail MISSING_LEFT or MISSING_RIGHT.  So is
    one whose comparison fails, with the reason as detail; the others are still compared.
    """
    ours, theirs = table_names(spark, left), table_names(spark, right)

    def run(name: str) -> tuple:
        if name not in ours or name not in theirs:
            status, counts, detail = "ERROR", NO_COUNTS, "MISSING_RIGHT" if name in ours else "MISSING_LEFT"
        else:
            try:
                a, b = (spark.table(f"`{database}`.`{name}`") for database in (left, right))
                status, counts, detail = write_reports(compare(a, b, (keys or {}).get(name, a.columns[:1]), options), out_root, name)
            except Exception as err:  # one failing table never stops the others
                status, counts, detail = "ERROR", NO_COUNTS, f"{type(err).__name__}: {err}".splitlines()[0]
        return (name, status, *[counts[c] for c in COUNT_COLUMNS], detail)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, sorted(ours | theirs)))
    write_parquet(spark.createDataFrame(rows, SUMMARY), path_join(out_root, SUMMARY_DIR))
    return spark.read.parquet(path_join(out_root, SUMMARY_DIR))
