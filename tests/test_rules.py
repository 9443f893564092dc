"""The per-type comparison rules, cell by cell, in both directions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import rules

# (type, left, right, differs): SQL literals; every row must also hold with the sides swapped.
CASES = [
    ("double", "1.00", "1.01", False),
    ("double", "1.00", "1.02", True),
    ("double", "0.996", "1.014", False),
    ("double", "1.004", "1.016", True),
    ("double", "0.125", "0.14", True),
    ("double", "2.675", "2.66", False),
    ("double", "-0.01", "0.01", True),
    ("double", "1e40", "2e40", True),
    ("double", "NULL", "NULL", False),
    ("double", "NULL", "0.0", True),
    ("double", "'NaN'", "'NaN'", False),
    ("double", "'NaN'", "1.0", True),
    ("double", "'Infinity'", "'Infinity'", False),
    ("double", "'Infinity'", "'-Infinity'", True),
    ("timestamp", "'2020-01-01 00:00:00'", "'2020-01-01 23:59:59'", False),
    ("timestamp", "'2020-01-01 23:59:59'", "'2020-01-02 00:00:00'", True),
    ("timestamp", "NULL", "'2020-01-01 00:00:00'", True),
    ("timestamp", "NULL", "NULL", False),
    ("date", "'2020-01-01'", "'2020-01-02'", True),
    ("int", "1", "2", True),
    ("int", "NULL", "0", True),
    ("bigint", "9007199254740992", "9007199254740993", True),
    ("boolean", "true", "false", True),
    ("boolean", "NULL", "false", True),
    ("string", "'abc'", "'ABC'", False),
    ("string", "'a '", "'a'", True),
    ("string", "NULL", "'Null'", False),
    ("string", "NULL", "''", True),
    ("string", "'straße'", "'STRASSE'", True),
    ("string", "'ς'", "'σ'", False),
    ("string", "'İ'", "'i'", False),
    ("string", "'ı'", "'I'", False),
    ("string", "'Ärger'", "'äRGER'", False),
    ("string", "'Ärger'", "'ärgern'", True),
]

SPARK_TYPES = {"double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
               "int": T.IntegerType(), "bigint": T.LongType(), "boolean": T.BooleanType(), "string": T.StringType()}


@pytest.mark.parametrize("typ,left,right,expected", CASES)
def test_rule_table(spark, typ, left, right, expected):
    dtype = SPARK_TYPES[typ]
    row = spark.sql(f"SELECT CAST({left} AS {typ}) AS l, CAST({right} AS {typ}) AS r")
    rule = rules.rule_for(dtype)
    forward = rules.differs(rule, F.col("l"), F.col("r"), dtype)
    backward = rules.differs(rule, F.col("r"), F.col("l"), dtype)
    got = row.select(forward.alias("f"), backward.alias("b")).collect()[0]
    assert (got["f"], got["b"]) == (expected, expected)


def test_nocase_without_null_token(spark):
    row = spark.sql("SELECT CAST(NULL AS string) AS l, 'NULL' AS r, CAST(NULL AS string) AS n")
    got = row.select(
        rules.nocase_differs(F.col("l"), F.col("r")).alias("token"),
        rules.nocase_differs(F.col("l"), F.col("n")).alias("nulls"),
    ).collect()[0]
    assert got["token"] is True
    assert got["nulls"] is False


def test_tolerance_parameter(spark):
    row = spark.sql("SELECT 1.00D AS l, 1.05D AS r")
    loose = rules.cents_differs(F.col("l"), F.col("r"), 2, "0.05")
    tight = rules.cents_differs(F.col("l"), F.col("r"), 2, "0.01")
    got = row.select(loose.alias("a"), tight.alias("b")).collect()[0]
    assert (got["a"], got["b"]) == (False, True)


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp'2026-01-01 23:30:00 UTC' AS l, timestamp'2026-01-02 00:30:00 UTC' AS r")
        got = row.select(rules.day_differs(F.col("l"), F.col("r"), T.TimestampType()).alias("d")).collect()[0]
        assert got["d"] is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
