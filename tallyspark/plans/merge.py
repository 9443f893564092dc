"""Merging two independently edited versions of a table over their common base."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.schema import as_text
from tallyspark.sinks.reports import path_join, write_parquet

DELETED = "DELETED"  # conflict of a row that one side changed and the other deleted
SIDES = ("_base", "_ours", "_theirs")


def align_three(base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the three versions' other columns as structs; one shuffle for all three.

    Null keys are equal.  A key that occurs twice in one version is an error, as
    it would be open which copy belongs to which.
    """
    others = [c for c in base.columns if c not in keys]
    rows = [df.select(*keys, F.lit(side).alias("_side"), F.struct(*others).alias("_row")) for side, df in zip(SIDES, (base, ours, theirs))]
    of = {side: F.col("_side") == side for side in SIDES}
    joined = reduce(DataFrame.unionByName, rows).groupBy(*keys).agg(
        *[F.first(F.when(of[side], F.col("_row")), ignorenulls=True).alias(side) for side in SIDES],
        F.greatest(*[F.count_if(of[side]) for side in SIDES]).alias("_copies"),
    )
    repeated = F.raise_error(F.concat(F.lit("more than one row with key "), F.to_json(F.struct(*keys)))).cast("boolean")
    return joined.where(F.when(F.col("_copies") > 1, repeated).otherwise(F.lit(True))).drop("_copies")


def resolved_rows(aligned: DataFrame, keys: list[str]) -> DataFrame:
    """The merge of rows aligned by :func:`align_three`, with the three versions still beside it.

    A cell that one side left as in the base takes the other side's value.  Where both
    sides changed it differently, ours stays and the column is one of the ``conflicts``.
    New rows of either side are kept.  A row that one side deleted goes if the other left
    it as it was; if not, it is kept with the conflict ``DELETED``.
    """
    columns = [f.name for f in aligned.schema["_ours"].dataType.fields]
    in_base, in_ours, in_theirs = (F.col(side).isNotNull() for side in SIDES)

    def same(a: str, b: str, column: str) -> Column:
        return F.col(f"{a}.{column}").eqNullSafe(F.col(f"{b}.{column}"))

    def clash(c: str) -> Column:
        edited_once = in_base & (same("_base", "_ours", c) | same("_base", "_theirs", c))
        return in_ours & in_theirs & ~same("_ours", "_theirs", c) & ~edited_once

    def value(c: str) -> Column:
        from_theirs = ~in_ours | (in_theirs & in_base & same("_base", "_ours", c))
        return F.when(from_theirs, F.col(f"_theirs.{c}")).otherwise(F.col(f"_ours.{c}")).alias(c)

    kept, deleted = F.coalesce("_ours", "_theirs"), in_base & (in_ours != in_theirs)
    unchanged = reduce(Column.__and__, [kept[c].eqNullSafe(F.col(f"_base.{c}")) for c in columns], F.lit(True))
    clashes = F.array_remove(F.array(F.lit(""), *[F.when(clash(c), F.lit(c)).otherwise(F.lit("")) for c in sorted(columns)]), "")
    conflicts = F.when(deleted, F.array(F.lit(DELETED))).otherwise(clashes)
    rows = aligned.where((in_ours | in_theirs) & ~(deleted & unchanged))
    return rows.select(*keys, *map(value, columns), conflicts.alias("conflicts"), *SIDES)


def conflict_values(resolved: DataFrame, keys: list[str]) -> DataFrame:
    """One row per conflict: key, ``column_name``, and its ``base``, ``ours`` and ``theirs`` values as text.

    For a deleted row these are whole rows as JSON, null where there is none.
    """
    fields = resolved.schema["_ours"].dataType.fields
    whole = F.struct(F.lit(DELETED).alias("column_name"), *[F.to_json(side).alias(side[1:]) for side in SIDES])
    cells = [F.struct(F.lit(f.name).alias("column_name"), *[as_text(F.col(f"{side}.{f.name}"), f.dataType).alias(side[1:]) for side in SIDES]) for f in fields]
    listed = resolved.where(F.size("conflicts") > 0).select(*keys, "conflicts", F.explode(F.array(whole, *cells)).alias("_c"))
    return listed.where(F.array_contains("conflicts", F.col("_c.column_name"))).select(*keys, "_c.*")


def three_way_merge(base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: list[str], out_root: str) -> DataFrame:
    """Merge both edited versions and write ``<out_root>/merged`` and ``<out_root>/conflicts``; the merged table."""
    resolved = resolved_rows(align_three(base, ours, theirs, keys), keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(resolved.select(*base.columns, "conflicts"), path_join(out_root, "merged"))
        write_parquet(conflict_values(resolved, keys), path_join(out_root, "conflicts"))
    finally:
        resolved.unpersist()
    return base.sparkSession.read.parquet(path_join(out_root, "merged"))
