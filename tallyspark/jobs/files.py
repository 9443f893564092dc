"""Jobs over raw delimited files landed as a lines table, driven by a manifest.

Each public function takes a session and the folder holding the
``file_lines`` table (one row per text line of ``<root>/<dataset>/<file>``,
roots ``left`` and ``right``) and the ``manifest_lines`` table (the raw
manifest text, one row per line).  Jobs that write reports write them to a
fresh folder under the session's work folder
(:func:`tallyspark.workspace.new_work_path`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import linechecks
from tallyspark.plans import compat
from tallyspark.plans.files import compare_dataset, mixed_type_cells
from tallyspark.plans.manifest_batch import compare_manifest, status_rollup, written_reports
from tallyspark.sinks.reports import path_join, write_parquet
from tallyspark.sources import manifest as mf
from tallyspark.sources.delimited import DatasetSpec, read_dataset
from tallyspark.sources.lines import is_part_file
from tallyspark.workspace import new_work_path, reliable

LEFT, RIGHT = "left", "right"
PAYMENTS = DatasetSpec("payments", ",", True)
RATES_FEED = DatasetSpec("rates_feed", ";", False)
MAX_BROADCAST_DATASETS = 100_000


def read_file_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    base = tables_dir.rstrip("/")
    return spark.read.parquet(f"{base}/file_lines.parquet"), spark.read.parquet(f"{base}/manifest_lines.parquet")


def _valid_specs(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    return mf.valid_specs(mf.validate_manifest(manifest_lines, lines, LEFT, RIGHT))


def scan_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest's well-formed entries, typed."""
    _, m = read_file_tables(spark, tables_dir)
    return mf.scan_manifest(m)


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest entry: whether it can run and the first check it fails."""
    lines, m = read_file_tables(spark, tables_dir)
    return mf.validate_manifest(m, lines, LEFT, RIGHT)


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left root's payments dataset as a typed table."""
    lines, _ = read_file_tables(spark, tables_dir)
    return read_dataset(lines, LEFT, PAYMENTS)


def scan_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left root's headerless rates_feed dataset, columns named by position."""
    lines, _ = read_file_tables(spark, tables_dir)
    return read_dataset(lines, LEFT, RATES_FEED)


def scan_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column's inferred type, per root and dataset of a valid entry."""
    lines, m = read_file_tables(spark, tables_dir)
    return linechecks.inferred_types(lines, _valid_specs(lines, m))


def scan_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and lines dropped as malformed, per root and dataset."""
    lines, m = read_file_tables(spark, tables_dir)
    return linechecks.good_and_malformed(lines, _valid_specs(lines, m))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed lines of every valid dataset, kept instead of silently dropped.

    Written as table ``quarantine``, beside ``good_lines`` (the lines that stay)
    and ``counts`` (both numbers per root and dataset).
    """
    lines, m = read_file_tables(spark, tables_dir)
    specs = reliable(_valid_specs(lines, m))
    out = new_work_path(spark, "quarantine")
    write_parquet(linechecks.quarantine(lines, specs), path_join(out, "quarantine"))
    good = linechecks.checked_lines(lines, specs).where("good").select("root", "dataset", "file_name", "line_no", "line")
    write_parquet(good, path_join(out, "good_lines"))
    write_parquet(linechecks.good_and_malformed(lines, specs), path_join(out, "counts"))
    return spark.read.parquet(path_join(out, "quarantine"))


def file_row_counts_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good rows per part file on each root, to locate lost or added rows."""
    lines, m = read_file_tables(spark, tables_dir)
    return linechecks.file_good_rows(lines, _valid_specs(lines, m))


def compare_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header columns of each root per dataset, and names found on one side only."""
    lines, m = read_file_tables(spark, tables_dir)
    return linechecks.header_comparison(lines, _valid_specs(lines, m))


def manifest_dataset_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part files per root for every dataset the manifest names."""
    lines, m = read_file_tables(spark, tables_dir)
    e = mf.entry_fields(m)
    names = e.where((F.col("_n") >= 2) & F.col("_f")[1].isNotNull()).select(F.col("_f")[1].alias("dataset")).distinct()
    files = (lines.where(is_part_file(F.col("file_name")))
             .groupBy("dataset").agg(
                 F.count_distinct(F.when(F.col("root") == LEFT, F.col("file_name"))).alias("left_files"),
                 F.count_distinct(F.when(F.col("root") == RIGHT, F.col("file_name"))).alias("right_files")))
    j = names.join(files, "dataset", "left")
    l, r = F.coalesce("left_files", F.lit(0)).cast("bigint"), F.coalesce("right_files", F.lit(0)).cast("bigint")
    return j.select("dataset", l.alias("left_files"), r.alias("right_files"), ((l > 0) & (r > 0)).alias("present_both"))


def ignored_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the dataset readers skip because they are not part files."""
    lines, _ = read_file_tables(spark, tables_dir)
    return (lines.where(~is_part_file(F.col("file_name")))
            .groupBy("root", "dataset", "file_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def unkeyed_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose number of occurrences differs between the roots, per dataset.

    Where the first manifest entry of a dataset says that it has headers, the first
    line of each of its data files is one and no data.
    """
    lines, m = read_file_tables(spark, tables_dir)
    parts = lines.where(is_part_file(F.col("file_name")))
    headed = mf.scan_manifest(m).groupBy("dataset").agg(F.min_by("has_header", "line_no").alias("_header"))
    both = parts.groupBy("dataset").agg(F.count_distinct("root").alias("_roots")).where("_roots = 2")
    known = both.join(headed, "dataset", "left").select("dataset", F.coalesce("_header", F.lit(False)).alias("_header"))
    known = reliable(known)
    if known.count() <= MAX_BROADCAST_DATASETS:
        known = F.broadcast(known)
    data = parts.join(known, "dataset").where((F.col("line") != "") & ~(F.col("_header") & (F.col("line_no") == 1)))
    counts = data.groupBy("dataset", "line").agg(
        F.count_if(F.col("root") == LEFT).cast("bigint").alias("left_count"),
        F.count_if(F.col("root") == RIGHT).cast("bigint").alias("right_count"))
    return counts.where(F.col("left_count") != F.col("right_count"))


def _payments(spark: SparkSession, tables_dir: str):
    lines, _ = read_file_tables(spark, tables_dir)
    return compare_dataset(lines, PAYMENTS, ["payment_ref"], LEFT, RIGHT)


def reconcile_file_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells and one-sided keys of the payments dataset.

    Also written as reports of their own: ``mismatches``, ``left_only`` and
    ``right_only`` beside the table of all ``findings``.
    """
    comparison = _payments(spark, tables_dir).comparison
    out = new_work_path(spark, "reconcile-payments")
    write_parquet(comparison.report_rows(), path_join(out, "findings"))
    findings = spark.read.parquet(path_join(out, "findings"))
    write_parquet(findings.where("kind = 'CELL'").drop("kind"), path_join(out, "mismatches"))
    for kind in ("LEFT_ONLY", "RIGHT_ONLY"):
        write_parquet(findings.where(F.col("kind") == kind).select(*comparison.keys, "occurrence"), path_join(out, kind.lower()))
    return findings


def diff_mixed_type_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments columns whose inferred types differ between roots, with their differing texts counted."""
    return mixed_type_cells(_payments(spark, tables_dir))


def compare_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest entry compared by key, reports written, one summary row per entry."""
    lines, m = read_file_tables(spark, tables_dir)
    return compare_manifest(spark, lines, m, new_work_path(spark, "manifest-batch"))


def compare_manifest_report_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report folders that a batch wrote, each with the number of its records."""
    lines, m = read_file_tables(spark, tables_dir)
    out = new_work_path(spark, "manifest-batch")
    compare_manifest(spark, lines, m, out)
    return written_reports(spark, out)


def compare_manifest_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest batch run in resumable mode: finished entries are skipped on a rerun."""
    lines, m = read_file_tables(spark, tables_dir)
    out = new_work_path(spark, "manifest-batch")
    compare_manifest(spark, lines, m, out, resume=True)
    return compare_manifest(spark, lines, m, out, resume=True)


def summary_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest batch entries counted by verdict."""
    return status_rollup(compare_manifest_job(spark, tables_dir))


def compare_manifest_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest batch count-gated and position-paired; every written report line."""
    lines, m = read_file_tables(spark, tables_dir)
    return compat.compare_manifest_compat(spark, lines, m, new_work_path(spark, "manifest-compat"), LEFT, RIGHT)
