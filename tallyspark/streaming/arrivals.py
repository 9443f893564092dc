"""Reconciling while one side arrives as a stream.

Each micro-batch is first written to a *state* table under the run's
folder, partitioned by batch id and overwritten on replay, so a restart
from the streaming checkpoint neither loses nor repeats rows.  The
results are then refreshed from the state:

* the ledger change set is kept in a table partitioned by a hash bucket of
  the journal; a batch recomputes only the buckets its rows touch and
  replaces exactly those partitions (dynamic partition overwrite), so the
  table is updated in place and the work per batch follows the batch;
* line counts, quarantines and file-dataset reports depend on values that
  may arrive late (a headerless dataset's first line, a value that changes
  a column's inferred type), so they are recomputed from the state of the
  datasets the batch touches.

After the last arrival every result equals its batch counterpart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs.ledger import KEYS, changes_of
from tallyspark.operators import linechecks
from tallyspark.plans.compare import compare
from tallyspark.plans.files import DatasetError, compare_dataset
from tallyspark.sinks.reports import committed, path_join
from tallyspark.sources.delimited import DatasetSpec

BUCKET = "_bucket"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _stage(batch: DataFrame, state: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(path_join(state, f"batch_id={batch_id}"))


def _dynamic_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    # Each partition's rows go to a few tasks, so that many tasks don't each write a small file to it.
    (df.hint("rebalance", *map(F.col, partitions)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def stream_change_set(spark: SparkSession, left: DataFrame, right_stream: DataFrame, work: str,
                      buckets: int = 64) -> DataFrame:
    """Keep the change set of a streamed right ledger against a fixed left one; returns the final table."""
    state, result = path_join(work, "state"), path_join(work, "changes")
    left_b = left.withColumn(BUCKET, bucket_of("journal_id", buckets))
    left_path = path_join(work, "left")
    left_b.write.mode("ignore").partitionBy(BUCKET).parquet(left_path)
    left_t = spark.read.parquet(left_path)
    schema_right = right_stream.schema
    # Before any arrival every left row is a delete; a restart keeps the table it finds.
    started = path_join(work, "_initialized")
    if not committed(spark, started):
        empty = spark.createDataFrame([], schema_right)
        initial = changes_of(compare(left_t.drop(BUCKET), empty, KEYS))
        _dynamic_overwrite(initial.withColumn(BUCKET, bucket_of("journal_id", buckets)), result, [BUCKET])
        spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(started)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch.withColumn(BUCKET, bucket_of("journal_id", buckets)), state, batch_id)
        touched = [r[BUCKET] for r in spark.read.parquet(path_join(state, f"batch_id={batch_id}"))
                   .select(BUCKET).distinct().collect()]
        if not touched:
            return
        arrived = spark.read.parquet(state).where(F.col(BUCKET).isin(touched)).drop("batch_id", BUCKET)
        fixed = left_t.where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        changes = changes_of(compare(fixed, arrived, KEYS)).withColumn(BUCKET, bucket_of("journal_id", buckets))
        # One placeholder row per touched bucket, so a bucket left with no
        # changes still has its partition replaced.
        placeholders = spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema.fields if f.name != BUCKET], BUCKET)
        _dynamic_overwrite(changes.unionByName(placeholders), result, [BUCKET])

    _run(right_stream, path_join(work, "checkpoint"), handle)
    return spark.read.parquet(result).where(F.col("change").isNotNull()).drop(BUCKET)


def stream_line_counts(spark: SparkSession, lines_stream: DataFrame, specs: DataFrame, work: str) -> DataFrame:
    """Running good-row and malformed-line counts per root and dataset of arriving lines."""
    state, result = path_join(work, "state"), path_join(work, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, state, batch_id)
        arrived = spark.read.parquet(state).drop("batch_id")
        linechecks.good_and_malformed(arrived, specs).write.mode("overwrite").parquet(result)

    _run(lines_stream, path_join(work, "checkpoint"), handle)
    return spark.read.parquet(result)


def stream_quarantine(spark: SparkSession, lines_stream: DataFrame, specs: DataFrame, work: str) -> DataFrame:
    """Quarantine of malformed arriving lines, kept per root and dataset partition."""
    state, result = path_join(work, "state"), path_join(work, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, state, batch_id)
        touched = [(r.root, r.dataset) for r in spark.read.parquet(path_join(state, f"batch_id={batch_id}"))
                   .select("root", "dataset").distinct().collect()]
        if not touched:
            return
        cond = None
        for root, dataset in touched:
            c = (F.col("root") == root) & (F.col("dataset") == dataset)
            cond = c if cond is None else cond | c
        arrived = spark.read.parquet(state).drop("batch_id").where(cond)
        q = linechecks.quarantine(arrived, specs)
        # Placeholders replace a partition whose quarantine became empty
        # (a headerless dataset's first line arrived and changed its width).
        placeholders = spark.createDataFrame(
            [(None, None, None, None, root, dataset) for root, dataset in touched],
            "file_name string, line_no int, line string, field_count int, root string, dataset string")
        _dynamic_overwrite(q.unionByName(placeholders), result, ["root", "dataset"])

    _run(lines_stream, path_join(work, "checkpoint"), handle)
    return (spark.read.parquet(result).where(F.col("line_no").isNotNull())
            .select("root", "dataset", "file_name", "line_no", "line", "field_count"))


def stream_file_dataset(spark: SparkSession, fixed_lines: DataFrame, arriving: DataFrame, spec: DatasetSpec,
                        keys: list[str], work: str, left: str = "left", right: str = "right") -> DataFrame:
    """Report of one file dataset kept current while the right root's lines arrive."""
    state, result = path_join(work, "state"), path_join(work, "report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _stage(batch, state, batch_id)
        arrived = spark.read.parquet(state).drop("batch_id")
        lines = fixed_lines.unionByName(arrived.select(*fixed_lines.columns))
        try:
            rows = compare_dataset(lines, spec, keys, left, right).comparison.report_rows()
        except DatasetError:
            return  # the right side's header has not arrived yet; keep the last report
        rows.write.mode("overwrite").parquet(result)

    _run(arriving, path_join(work, "checkpoint"), handle)
    return spark.read.parquet(result)
