"""Checking while two feeds run that what one system sends reaches the other in time.

Both feeds are read by one stream.  Each batch writes the earliest times of its own
events and touches nothing older, so the work of a batch follows its size.  A
batch that is repeated after a restart replaces its own files.  The earliest time of all
batches doesn't depend on their order, nor on which feed is ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sinks.reports import path_join

SENT, RECEIVED = "sent_at", "received_at"


def _times(feed: DataFrame, event: str, time: str, column: str) -> DataFrame:
    kind = feed.schema[time].dataType
    at = {c: F.col(time) if c == column else F.lit(None).cast(kind) for c in (SENT, RECEIVED)}
    return feed.where(F.col(time).isNotNull()).select(event, *[value.alias(c) for c, value in at.items()])


def _earliest(times: DataFrame, event: str) -> DataFrame:
    return times.groupBy(event).agg(F.min(SENT).alias(SENT), F.min(RECEIVED).alias(RECEIVED))


def follow_feeds(sent: DataFrame, received: DataFrame, event: str, time: str, work: str, **trigger) -> None:
    """Read both streams on from where the last run stopped, and keep the times of their events below ``work``.

    ``trigger`` is that of ``writeStream``; by default all that has arrived is read.  Rows without a time are left out.
    """
    both = _times(sent, event, time, SENT).unionByName(_times(received, event, time, RECEIVED))
    folder = path_join(work, "times")
    # A first, empty batch, so that the list can be read before anything arrives.
    sent.sparkSession.createDataFrame([], both.schema).write.mode("ignore").parquet(path_join(folder, "batch_id=-1"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        _earliest(batch, event).write.mode("overwrite").parquet(path_join(folder, f"batch_id={batch_id}"))

    (both.writeStream.foreachBatch(keep).option("checkpointLocation", path_join(work, "checkpoint"))
     .trigger(**(trigger or {"availableNow": True})).start().awaitTermination())


def undelivered(spark: SparkSession, event: str, work: str, minutes: int = 10) -> DataFrame:
    """Events sent but not received within ``minutes``, as of the last finished batch; may be read while the feeds run.

    Columns: the event, ``state`` (MISSING if it was never received, else LATE), sent_at, received_at.
    """
    times = _earliest(spark.read.parquet(path_join(work, "times")), event)
    late = F.col(RECEIVED) > F.col(SENT) + F.make_dt_interval(mins=F.lit(minutes))
    return times.where(F.col(SENT).isNotNull() & (F.col(RECEIVED).isNull() | late)).select(
        event, F.when(F.col(RECEIVED).isNull(), "MISSING").otherwise("LATE").alias("state"), SENT, RECEIVED)
