"""Explaining differing cells by values that a migration replaced throughout a column."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.render import render
from tallyspark.operators.align import KeyAlignment
from tallyspark.operators.diff import Comparison
from tallyspark.sinks.reports import path_join, write_parquet

CHANGE = ["column_name", "left_value", "right_value"]


def _same(a: str, b: str, columns: list[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def _rows_with_left_value(cmp: Comparison, changes: DataFrame) -> DataFrame:
    """How many pairs hold each left value that ``changes`` names; only the columns named there are read."""
    named = {r["column_name"] for r in changes.select("column_name").distinct().collect()}
    cells = [
        F.struct(F.lit(p.name).alias("column_name"), render(cmp.left(p.name), p.compare_type, cmp.options.scale).alias("left_value"))
        for p in cmp.compared if p.name in named]
    wanted = changes.select("column_name", "left_value").distinct()
    if not cells:
        return wanted.withColumn("pairs", F.lit(0).cast("bigint"))
    held = cmp.both().select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
    return (held.alias("h").join(wanted.alias("w"), _same("h", "w", CHANGE[:2]), "left_semi")
            .groupBy("column_name", "left_value").agg(F.count(F.lit(1)).alias("pairs")))


def find_recodings(cmp: Comparison, out_root: str, at_least: int = 20, share: float = 0.9) -> DataFrame:
    """Find replaced values and write the differing cells that they don't explain.

    A left value of a column counts as recoded to a right value if at least ``at_least`` pairs
    of rows differ in just these two, and they are at least ``share`` of all pairs with that left
    value.  Values are the texts of cell reports, taken exactly; null is a value.  Lists, maps and structs
    are left out.  Rows on one side only don't count.

    Written below ``out_root``: ``repeated_changes`` (each change seen ``at_least`` times, with its
    number), ``recodings`` and ``unexplained`` (cells: key, occurrence, column and values).  Only
    differing cells are shuffled to find the changes; left values are counted for those alone.

    Columns of the result: column_name, left_value, right_value, pairs, recoded.
    """
    spark = cmp.paired.sparkSession
    changes_path, found_path = path_join(out_root, "repeated_changes"), path_join(out_root, "recodings")
    plain = [p.name for p in cmp.compared if not isinstance(p.compare_type, (T.ArrayType, T.MapType, T.StructType))]
    paired = cmp.paired.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = Comparison(KeyAlignment(paired, cmp.keys, cmp.alignment.pairing), cmp.options)
        cells = kept.cells()
        counted = cells.where(F.col("column_name").isin(plain)).groupBy(*CHANGE).agg(F.count(F.lit(1)).alias("recoded"))
        write_parquet(counted.where(F.col("recoded") >= at_least), changes_path)
        changes = spark.read.parquet(changes_path)  # as files, so that Spark knows whether they are small enough to broadcast
        pairs = _rows_with_left_value(kept, changes)
        found = (changes.alias("c").join(pairs.alias("p"), _same("c", "p", CHANGE[:2]))
                 .where(F.col("recoded") >= F.col("pairs") * F.lit(share))
                 .select(*[f"c.{c}" for c in CHANGE], "pairs", "recoded"))
        write_parquet(found, found_path)
        recodings = spark.read.parquet(found_path)
        unexplained = cells.alias("d").join(recodings.alias("r"), _same("d", "r", CHANGE), "left_anti")
        write_parquet(unexplained, path_join(out_root, "unexplained"))
    finally:
        paired.unpersist()
    return recodings
