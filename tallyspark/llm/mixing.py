"""Mix documents of several sources to target shares by systematic sampling.

Every document of a source expects the same number of copies: the source's
target over its size.  Documents are lined up by length, their expected copies
are summed, one offset is added, and a document is taken once for each whole
number its stretch of the sum crosses.  Lining up by length makes the taken words
come near the target.

No source is summed in one task: documents fall into cells by source, length
class and a hash, cells are counted, and only the counts are summed over a
source.  A source has at most ``LENGTH_CLASSES * SPREAD`` cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
CLASSES_PER_DOUBLING = 8
SPREAD = 64


def mix_sources(docs: DataFrame, weights: list[int], total_share: float = 1.5, max_copies: float = 2.0, seed: int = 1) -> DataFrame:
    """How often each document is taken, so that sources reach their target sizes.

    Needs columns ``doc_id, text, source``; others are ignored.  Size is the
    number of words (runs of anything but space and the controls 9 to 13); null
    texts have none.  Sources, in code point order with null last, take
    ``weights`` in turn.  They share ``total_share`` of all words by weight; no
    target exceeds ``max_copies`` times its source, and the excess is shared
    again by weight.

    One row per input row: ``doc_id, size, source_size, target, copies, taken``
    (``copies * size``).  Only ``seed`` decides the draw; reruns agree.
    Repeated rows are drawn separately.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    length = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int")
    sized = sized.withColumn("cell", length * SPREAD + F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    cells = sized.groupBy("source", "cell").agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total_share, max_copies)

    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.select("source", "cell", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("before"))
    plan = placed.join(targets, placed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    plan = plan.withColumnRenamed("source", "of").withColumnRenamed("cell", "in")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in")))

    nth = F.col("before") + F.row_number().over(Window.partitionBy("source", "cell").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    rows = rows.withColumn("nth", nth).withColumn("rate", rate).withColumn("offset", offset)
    copies = (F.floor(F.col("nth") * F.col("rate") + F.col("offset")) - F.floor((F.col("nth") - 1) * F.col("rate") + F.col("offset"))).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", copies.alias("copies")).withColumn("taken", F.col("copies") * F.col("size"))


def source_targets(sources: DataFrame, weights: list[int], total_share: float, max_copies: float) -> DataFrame:
    """``source, source_size, target``: shares by weight, none above ``max_copies`` times its source.

    A source is full where its room over its weight is small.  Going through
    the sources in that order, the words left over are shared by the weights
    left over, and each source takes its share or its room.
    """
    everything = Window.partitionBy()
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    room = F.col("source_size") * max_copies
    ranked = sources.withColumn("weight", weight).withColumn("room", room)
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    words = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    share = words / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    ranked = ranked.withColumn("level", share).withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    # Behind the first source with room to spare the running level only falls.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("room")).otherwise(level * F.col("weight")).alias("target"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighing them 3, 1, 2 in turn."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), [3, 1, 2]).drop("copies")


def taken_rows(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken; rows that share a ``doc_id`` count as one."""
    times = mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0").alias("times")
    rows = docs.select("doc_id", F.struct("*").alias("doc")).alias("rows").join(times, F.expr("rows.doc_id <=> times.doc_id"))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
