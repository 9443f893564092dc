"""Two feeds of events, made up here, that arrive in several runs."""

import datetime as dt

from tallyspark.streaming.feeds import follow_feeds, undelivered
from tallyspark.workspace import new_work_path

SCHEMA = "event_id long, ts timestamp_ntz"


def at(minute, second=0):
    return dt.datetime(2026, 1, 1, 12, minute, second)


def test_late_and_missing_events_in_any_order(spark):
    sent = [[(1, at(0)), (2, at(0)), (3, at(0)), (4, None)], [(1, at(5)), (5, at(1)), (3, at(0))]]
    received = [[(2, at(10)), (9, at(1))], [(1, at(10, 1)), (3, at(30)), (3, at(2)), (5, None)]]
    expected = {(1, "LATE", at(0), at(10, 1)), (5, "MISSING", at(1), None)}
    for order in (1, -1):
        root = new_work_path(spark, "feeds")
        spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/sent")
        spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/received")
        feeds = [spark.readStream.schema(SCHEMA).parquet(f"{root}/{name}") for name in ("sent", "received")]
        for part in range(2):
            spark.createDataFrame(sent[::order][part], SCHEMA).write.mode("append").parquet(f"{root}/sent")
            spark.createDataFrame(received[part], SCHEMA).write.mode("append").parquet(f"{root}/received")
            follow_feeds(*feeds, "event_id", "ts", f"{root}/job")
            if order == 1 and part == 0:
                first = {r["event_id"]: r["state"] for r in undelivered(spark, "event_id", f"{root}/job").collect()}
                assert first == {1: "MISSING", 3: "MISSING"}
        follow_feeds(*feeds, "event_id", "ts", f"{root}/job")
        assert set(map(tuple, undelivered(spark, "event_id", f"{root}/job").collect())) == expected
