"""Comparing two DataFrames: the main entry point of the library."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted
from tallyspark.operators.align import align_by_key, keys_by_position
from tallyspark.operators.diff import Comparison
from tallyspark.operators.keysets import keys_without_match
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions


def compare(left: DataFrame, right: DataFrame, keys: list[str],
            options: CompareOptions = DEFAULT_OPTIONS) -> Comparison:
    """Pair ``left`` and ``right`` by ``keys`` and expose every report of the comparison.

    Columns pair by name (types widened); copies of a key pair k-th with
    k-th in the order of their other columns.  See
    :class:`~tallyspark.operators.diff.Comparison` for the reports.
    """
    return Comparison(align_by_key(left, right, keys, options), options)


def one_sided_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys found on one side only, both directions: ``side`` LEFT_ONLY or RIGHT_ONLY and the key columns."""
    lo = keys_without_match(left, right, keys).select(F.lit("LEFT_ONLY").alias("side"), *map(quoted, keys))
    ro = keys_without_match(right, left, keys).select(F.lit("RIGHT_ONLY").alias("side"), *map(quoted, keys))
    return lo.unionByName(ro)


def misaligned_positions(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Positions where pairing by sorted position puts rows with different keys together.

    Columns: row_index and, per key column ``k``, ``left_k`` and ``right_k``.
    """
    pos = keys_by_position(left, right, keys)
    same = None
    for k in keys:
        eq = F.col("_l")[k].eqNullSafe(F.col("_r")[k])
        same = eq if same is None else same & eq
    return pos.where(~same).select(
        F.col("row_index").cast("bigint"),
        *[F.col("_l")[k].alias(f"left_{k}") for k in keys],
        *[F.col("_r")[k].alias(f"right_{k}") for k in keys],
    )


def write_comparison(cmp: Comparison, out_root: str, dataset: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the mismatch, left-only and right-only reports and the one-row summary of a comparison.

    The paired rows are persisted once and every report is derived from
    them.  Returns report name -> path.
    """
    from pyspark import StorageLevel

    from tallyspark.operators.align import KeyAlignment
    from tallyspark.sinks.reports import path_join, write_parquet

    flagged = cmp.flagged().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = Comparison(KeyAlignment(flagged.drop("_changed"), cmp.keys, cmp.alignment.pairing), cmp.options)
        paths = {name: path_join(out_root, f"{dataset}/{name}") for name in ("mismatches", "left_only", "right_only", "summary")}
        occ = F.col("occurrence").cast("int").alias("occurrence")
        write_parquet(kept.cells(), paths["mismatches"], mode)
        write_parquet(kept.left_only().select(*cmp.key_columns, occ), paths["left_only"], mode)
        write_parquet(kept.right_only().select(*cmp.key_columns, occ), paths["right_only"], mode)
        write_parquet(kept.summary(dataset), paths["summary"], mode)
    finally:
        flagged.unpersist()
    return paths
