"""Global row ordinals without moving all rows into one task.

An unpartitioned ``row_number()`` window sends every row to a single task.
Instead the rows are range-partitioned on the sort columns (sampled range
bounds split even a single hot key across tasks), sorted within each
partition and tagged with ``monotonically_increasing_id``, whose low 33 bits
count rows within a partition.  The tagged rows are checkpointed, so the
range bounds cannot change on re-evaluation, and each partition's row count
(one number per partition, a bounded result) turns into an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.keys import quoted
from tallyspark.workspace import reliable, shuffle_partitions

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def global_ordinal(df: DataFrame, order: list[Column], name: str = "row_index",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, … in ``order``, consecutive with no gaps, computed in parallel."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_oid", F.monotonically_increasing_id())
    )
    tagged = reliable(tagged)
    pid = F.shiftright(F.col("_oid"), _LOCAL_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).count().orderBy("_pid").collect()
    offsets, running = [], 0
    for row in counts:
        offsets.append((int(row["_pid"]), running))
        running += int(row["count"])
    schema = T.StructType([
        T.StructField("_pid", T.LongType(), False),
        T.StructField("_offset", T.LongType(), False),
    ])
    offset_table = spark.createDataFrame(offsets, schema)
    return (
        tagged.join(F.broadcast(offset_table), pid == F.col("_pid"))
        .withColumn(name, F.col("_offset") + F.col("_oid").bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1))
        .drop("_oid", "_pid", "_offset")
    )


def key_ordinal(df: DataFrame, keys: list[str], name: str = "row_index") -> DataFrame:
    """The key of every row with its position in key order (nulls first), and nothing else.

    Rows with one key are interchangeable here, so only keys are sorted and
    checkpointed, and a random number spreads a key with many rows over all tasks.
    """
    rows = df.select(*map(quoted, keys), F.rand(17).alias("_tie"))
    return global_ordinal(rows, [*[F.col(quoted(k)).asc_nulls_first() for k in keys], F.col("_tie")], name).drop("_tie")
