"""The manifest: which datasets to compare, by which key, read how.

The manifest is a ``~``-separated text file whose first line is a header.
Each further line should hold four fields: key columns (comma-separated),
dataset name, delimiter (a tilde may be quoted as ``"~"``, a tab written as
``\\t``) and a header flag.  Parsing and validation run as Spark
expressions; the facts they need about the data files (which roots hold
part files, and each side's column names) come from one aggregation over
the lines table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.delimited import DatasetSpec
from tallyspark.sources.lines import fields, is_part_file

TAB_TEXT = "\\t"
PROBLEMS = ["FIELD_COUNT", "EMPTY_DATASET", "BAD_DELIMITER", "BAD_FLAG", "MISSING_LEFT", "MISSING_RIGHT", "UNKNOWN_KEY"]


def delimiter_value(field: Column) -> Column:
    """The separator a manifest field names: the two characters ``\\t`` mean a tab."""
    return F.when(field == F.lit(TAB_TEXT), F.lit("\t")).otherwise(field)


def flag_value(field: Column) -> Column:
    """``true`` or ``false`` in any case as a boolean, anything else null."""
    low = F.lower(field)
    return F.when(low.isin("true", "false"), low == F.lit("true"))


def entry_fields(manifest_lines: DataFrame) -> DataFrame:
    """Lines after the header with their ``~``-separated fields (``_f``) and field count (``_n``)."""
    return manifest_lines.where(F.col("line_no") > 1).select(
        "line_no", "line", fields(F.col("line"), "~").alias("_f"),
    ).withColumn("_n", F.size("_f"))


def scan_manifest(manifest_lines: DataFrame) -> DataFrame:
    """Well-formed entries: four fields and a true/false flag; the key list exactly as written."""
    e = entry_fields(manifest_lines)
    return e.where((F.col("_n") == 4) & flag_value(F.col("_f")[3]).isNotNull()).select(
        F.col("line_no").cast("int").alias("line_no"),
        F.col("_f")[0].alias("primary_key"),
        F.col("_f")[1].alias("dataset"),
        delimiter_value(F.col("_f")[2]).alias("delimiter"),
        flag_value(F.col("_f")[3]).alias("has_header"),
    )


def dataset_facts(lines: DataFrame) -> DataFrame:
    """Per root and dataset with part files: their number, the first file's first line and first non-empty line."""
    parts = lines.where(is_part_file(F.col("file_name")))
    pos = F.struct("file_name", "line_no")
    return parts.groupBy("root", "dataset").agg(
        F.count_distinct("file_name").alias("part_files"),
        F.min_by(F.when(F.col("line_no") == 1, F.col("line")), F.when(F.col("line_no") == 1, pos)).alias("header_line"),
        F.min_by(F.when(F.col("line") != "", F.col("line")), F.when(F.col("line") != "", pos)).alias("first_line"),
    )


def side_columns(header_line: Column, first_line: Column, delimiter: Column, has_header: Column) -> Column:
    """Column names of one side: header fields, or ``_c0, _c1, …`` by the first line's field count."""
    positional = F.transform(
        F.sequence(F.lit(0), F.size(fields(first_line, delimiter)) - 1),
        lambda i: F.concat(F.lit("_c"), i.cast("string")),
    )
    header = F.transform(fields(header_line, delimiter), lambda n, i: F.coalesce(n, F.concat(F.lit("_c"), i.cast("string"))))
    return F.when(has_header, header).otherwise(positional)


def validate_manifest(manifest_lines: DataFrame, lines: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Per manifest line after the header: parsed fields, whether it can run, the first failed check, repeats."""
    e = entry_fields(manifest_lines)
    four = F.col("_n") == 4
    e = e.select(
        "line_no", "_n",
        F.when(F.col("_n") >= 2, F.col("_f")[1]).alias("dataset"),
        F.when(four, F.transform(F.split(F.coalesce(F.col("_f")[0], F.lit("")), ","), lambda k: F.trim(k))).alias("keys"),
        F.when(four, delimiter_value(F.col("_f")[2])).alias("delimiter"),
        F.when(four, flag_value(F.col("_f")[3])).alias("has_header"),
        F.when(four, F.col("_f")[3]).alias("_flag_text"),
    )
    facts = dataset_facts(lines)
    lf = facts.where(F.col("root") == left).select(
        "dataset", F.col("part_files").alias("_lfiles"), F.col("header_line").alias("_lhead"), F.col("first_line").alias("_lfirst"))
    rf = facts.where(F.col("root") == right).select(
        "dataset", F.col("part_files").alias("_rfiles"), F.col("header_line").alias("_rhead"), F.col("first_line").alias("_rfirst"))
    j = e.join(lf, "dataset", "left").join(rf, "dataset", "left")
    lcols = side_columns(F.col("_lhead"), F.col("_lfirst"), F.col("delimiter"), F.col("has_header"))
    rcols = side_columns(F.col("_rhead"), F.col("_rfirst"), F.col("delimiter"), F.col("has_header"))
    unknown = F.exists(F.col("keys"), lambda k: ~F.array_contains(lcols, k) | ~F.array_contains(rcols, k))
    problem = (
        F.when(~four, F.lit("FIELD_COUNT"))
        .when(F.col("dataset").isNull() | (F.col("dataset") == ""), F.lit("EMPTY_DATASET"))
        .when(F.col("delimiter").isNull() | (F.length("delimiter") != 1), F.lit("BAD_DELIMITER"))
        .when(F.col("has_header").isNull(), F.lit("BAD_FLAG"))
        .when(F.coalesce(F.col("_lfiles"), F.lit(0)) == 0, F.lit("MISSING_LEFT"))
        .when(F.coalesce(F.col("_rfiles"), F.lit(0)) == 0, F.lit("MISSING_RIGHT"))
        .when(unknown, F.lit("UNKNOWN_KEY"))
    )
    w = Window.partitionBy("keys", "dataset", "delimiter", "has_header").orderBy("line_no")
    repeated = F.when(four, F.row_number().over(w) > 1).otherwise(F.lit(False))
    return j.select(
        F.col("line_no").cast("int").alias("line_no"), "dataset", "keys", "delimiter", "has_header",
        problem.isNull().alias("valid"), problem.alias("problem"), repeated.alias("repeated"),
    )


def valid_specs(validated: DataFrame) -> DataFrame:
    """Distinct (dataset, delimiter, has_header) of the valid entries."""
    return validated.where("valid").select("dataset", "delimiter", "has_header").distinct()


def specs_of(validated: DataFrame) -> list[DatasetSpec]:
    """The valid dataset specifications, collected (a manifest is a handful of lines)."""
    rows = valid_specs(validated).orderBy("dataset").collect()
    return [DatasetSpec(r["dataset"], r["delimiter"], bool(r["has_header"])) for r in rows]
