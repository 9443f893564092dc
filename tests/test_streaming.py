"""Streaming and delivery-by-delivery results equal their batch counterparts."""

from collections import Counter

from pyspark.sql import functions as F

from tallyspark.jobs import files, ledger
from tallyspark.sinks.reports import path_join
from tallyspark.sources.manifest import valid_specs, validate_manifest
from tallyspark.streaming import arrivals, deliveries
from tallyspark.workspace import new_work_path


def _stage(df, folder, files_=4, mode="errorifexists"):
    df.withColumn("_f", F.pmod(F.xxhash64(*df.columns), F.lit(files_))).repartition(files_, "_f").drop("_f") \
        .write.mode(mode).parquet(folder)


def _rows(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_streamed_change_set_equals_batch(spark, sf001):
    left, right = ledger.read_ledgers(spark, sf001)
    work = new_work_path(spark, "stream-test")
    _stage(right, path_join(work, "in"))
    stream = spark.readStream.schema(right.schema).option("maxFilesPerTrigger", 1).parquet(path_join(work, "in"))
    got = arrivals.stream_change_set(spark, left, stream, path_join(work, "job"), buckets=8)
    cols = ["journal_id", "line_no", "occurrence", "change", "changed_columns"]
    assert _rows(got, cols) == _rows(ledger.change_set(spark, sf001), cols)


def test_restarted_stream_keeps_its_result(spark, sf001):
    left, right = ledger.read_ledgers(spark, sf001)
    work = new_work_path(spark, "stream-restart")
    folder = path_join(work, "in")
    _stage(right.where("journal_id % 2 = 0"), folder)

    def run():
        stream = spark.readStream.schema(right.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        return arrivals.stream_change_set(spark, left, stream, path_join(work, "job"), buckets=8)

    run()
    # More files arrive after a stop; the restarted stream picks up only those.
    _stage(right.where("journal_id % 2 = 1"), folder, mode="append")
    cols = ["journal_id", "line_no", "occurrence", "change", "changed_columns"]
    got = _rows(run(), cols)
    assert got == _rows(ledger.change_set(spark, sf001), cols)
    # A further restart with nothing new leaves the result as it is.
    assert _rows(run(), cols) == got


def test_streamed_quarantine_equals_batch(spark, sf001):
    lines, manifest = files.read_file_tables(spark, sf001)
    specs = valid_specs(validate_manifest(manifest, lines))
    work = new_work_path(spark, "stream-test")
    _stage(lines, path_join(work, "in"))
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(path_join(work, "in"))
    got = arrivals.stream_quarantine(spark, stream, specs, path_join(work, "job"))
    cols = ["root", "dataset", "file_name", "line_no", "line", "field_count"]
    assert _rows(got, cols) == _rows(files.quarantine_malformed_lines(spark, sf001), cols)


def test_deliveries_in_any_order_equal_full_comparison(spark, sf001):
    left, right = ledger.read_ledgers(spark, sf001)
    out = new_work_path(spark, "deliveries-test")

    def part(df, d):
        return df.where(F.pmod(F.col("journal_id"), F.lit(3)) == d)

    done = [deliveries.reconcile_delivery(spark, part(left, d), part(right, d), str(d), ledger.KEYS, out)
            for d in (2, 0, 2, 1)]
    assert done == [True, True, False, True]
    cols = ["kind", "journal_id", "line_no", "occurrence", "column_name", "left_value", "right_value"]
    full = ledger.ledger_comparison(spark, sf001).report_rows()
    assert _rows(deliveries.accumulated(spark, out), cols) == _rows(full, cols)
