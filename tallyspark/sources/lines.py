"""Raw delimited text as a table of lines.

A *lines table* has one row per text line of a file ``<root>/<dataset>/<file>``:
``root``, ``dataset``, ``file_name``, ``line_no`` (1-based) and ``line``
(without the line break).  Landing raw files in this shape keeps the file
name and line position of every row, which the malformed-line quarantine,
per-file counts and header checks need, and lets every reader below work
as plain DataFrame expressions.

Splitting a line into fields is one ``regexp_extract_all`` per line: fields
are separated by the delimiter, and a field wholly inside double quotes may
hold the delimiter (a doubled quote inside stands for one quote).  The
pattern is linear in the line length, so long text fields are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.storage import exists, matches
from tallyspark.workspace import reliable

PART_PREFIX = "part-"
LINES_SCHEMA = "root string, dataset string, file_name string, line_no bigint, line string"
MAX_BROADCAST_RANGES = 1_000_000


def _field_pattern(delimiter: Column) -> Column:
    quoted = [F.lit(r"\Q"), delimiter, F.lit(r"\E")]
    return F.concat(
        *quoted, F.lit(r'("[^"]*(?:""[^"]*)*"(?='), *quoted,
        F.lit(r"|$)|[^"), *quoted, F.lit("]*)"),
    )


def raw_fields(line: Column, delimiter: str | Column) -> Column:
    """The fields of ``line`` as written, quotes included.

    The line is prefixed with the delimiter so that every field match starts
    with one and is never empty (an empty match would make the matcher skip
    the next character).
    """
    d = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    return F.regexp_extract_all(F.concat(d, line), _field_pattern(d), F.lit(1))


def unquote(field: Column) -> Column:
    """Strip the quotes of a field wholly in double quotes; a doubled quote becomes one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    body = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def fields(line: Column, delimiter: str | Column) -> Column:
    """The unquoted fields of ``line``; an empty field is null."""
    return F.transform(
        raw_fields(line, delimiter),
        lambda f: F.when(unquote(f) == F.lit(""), F.lit(None).cast("string")).otherwise(unquote(f)),
    )


def field_count(line: Column, delimiter: str | Column) -> Column:
    return F.size(raw_fields(line, delimiter))


def is_part_file(file_name: Column) -> Column:
    """Data files are the ones whose names start with ``part-`` (case-sensitive)."""
    return file_name.startswith(PART_PREFIX)


def numbered_lines(spark: SparkSession, paths: list[str], range_bytes: int | None = None) -> DataFrame:
    """Every line of some text files: ``path`` (URL-encoded), ``line_no`` from 1 and ``line``.

    LF, CRLF and CR end a line; the text is otherwise kept as it is, apart from a
    byte order mark at the start of a file.  Spark deals a large file to several
    tasks by byte ranges.  The lines of every range are counted first; a line's
    number is its place in its range after the lines of the file's earlier ranges.
    So the files are read twice, and no file has to fit into one task.

    Both readings must cut the files alike.  The ranges Spark chooses depend on the
    number of running executors, so the files are read in a session of their own
    that fixes that number.  ``range_bytes`` sets the largest range.
    """
    fixed = spark.newSession()
    fixed.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    fixed.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes or spark.conf.get("spark.sql.files.maxPartitionBytes")))
    if range_bytes:
        fixed.conf.set("spark.sql.files.openCostInBytes", str(range_bytes))
    raw = fixed.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    ranges = raw.groupBy("path", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = reliable(ranges.select("path", "start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    if shifts.count() <= MAX_BROADCAST_RANGES:
        shifts = F.broadcast(shifts)
    return raw.join(shifts, ["path", "start"]).select("path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _path_part(position: int) -> Column:
    """A part of an encoded path as plain text, counted from its end."""
    return F.url_decode(F.replace(F.element_at(F.split("path", "/"), -position), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, root_path: str, root: str, files: str = "*", range_bytes: int | None = None) -> DataFrame:
    """The text files ``root_path/<dataset>/<file>`` as a lines table; ``files`` is a pattern for their names.

    Folders without such a file have no rows.  A root that does not exist is an error.
    """
    pattern = f"{root_path.rstrip('/')}/*/{files}"
    if not matches(spark, pattern):
        if not exists(spark, root_path):
            raise FileNotFoundError(root_path)
        return spark.createDataFrame([], LINES_SCHEMA)
    lines = numbered_lines(spark, [pattern], range_bytes)
    return lines.select(F.lit(root).alias("root"), _path_part(2).alias("dataset"), _path_part(1).alias("file_name"), "line_no", "line")


def read_data_files(spark: SparkSession, left_root: str, right_root: str, range_bytes: int | None = None) -> DataFrame:
    """The lines of every data file under both roots, marked ``left`` and ``right``."""
    left, right = (read_lines(spark, path, root, PART_PREFIX + "*", range_bytes) for path, root in ((left_root, "left"), (right_root, "right")))
    return left.unionByName(right)
