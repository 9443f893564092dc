"""Writing reports.

Reports are written by the executors straight from DataFrames; nothing is
collected to the driver.  Text reports are written with ``DataFrame.write.text``
so lines keep leading and trailing spaces and are never quoted, even when
they hold the separator.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyspark.functions.rules import utc_day


# Names of the reports of one dataset; each one-sided report is named for the side that lacks its keys.
MISMATCHES = "mismatches"
LEFT_ONLY_REPORT = "notFoundRecordsInFile2"
RIGHT_ONLY_REPORT = "notFoundRecordsInFile1"


def path_join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def committed(spark, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(path_join(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def report_folder(name: str, report: str) -> str:
    """Where a report of the dataset ``name`` goes below the output root."""
    return name if report == MISMATCHES else f"{name}_{report}"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column DataFrame of text lines, verbatim, headerless."""
    df.select(F.col(df.columns[0]).cast("string").alias("value")).write.mode(mode).text(path)


def write_lines_if_any(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write the lines only when there is at least one; returns whether anything was written."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.isEmpty():
            return False
        write_lines(kept, path, mode)
        return True
    finally:
        kept.unpersist()


def field_text(c: Column, dtype: T.DataType) -> Column:
    """A key value as report text: dates and timestamps as ``yyyy-MM-dd``, a null as an empty field."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        text = utc_day(c, dtype).cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def key_lines(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each row's key values joined by ``|``, one line per row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(F.concat_ws("|", *[field_text(F.col(k), types[k]) for k in keys]).alias("line"))


def read_lines_back(spark, path: str) -> DataFrame:
    """The lines of a text report, or no rows when the report was not written."""
    try:
        return spark.read.text(path).select(F.col("value").alias("line"))
    except AnalysisException:
        return spark.createDataFrame([], "line string")
