"""Key-level reports: one-sided keys, duplicates, incomplete keys, uniqueness.

The one-sided key reports follow ``NOT EXISTS`` semantics with plain
equality: a left row is listed when no right row has every key part equal,
so a null key part never matches and a repeated left key is listed as often
as it occurs.  Only keys are moved, and both sides are sorted in parts: the
keys of a large table look small beside its other columns, but a task that
held all of them would run out of memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted
from tallyspark.workspace import partitions_for

SPREAD = "_spread"


def all_not_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(quoted(k)).isNotNull() for k in keys])


def any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(quoted(k)).isNull() for k in keys])


def keys_without_match(rows: DataFrame, other: DataFrame, keys: list[str], size: int | None = None) -> DataFrame:
    """Key of every row of ``rows`` whose key has no equal key in ``other`` (null never equal).

    ``size`` is the number of rows of both together, if the caller knows it.
    """
    parts = partitions_for(rows.sparkSession, rows.count() + other.count() if size is None else size)
    # Rows with a null key part never match, so a random number spreads them over all tasks; that of all others is 0.
    spread = (F.rand(17) * any_null(keys).cast("int") * (1 << 30)).cast("int").alias(SPREAD)
    # Spark deals the rows into as many parts as the other keys.
    theirs = other.where(all_not_null(keys)).select(*map(quoted, keys), spread).repartition(parts, *map(quoted, keys), SPREAD)
    return rows.select(*map(quoted, keys), spread).join(theirs.hint("merge"), [*keys, SPREAD], "left_anti").drop(SPREAD)


def duplicate_keys(df: DataFrame, keys: list[str], side: str) -> DataFrame:
    """Keys with more than one row: copies and the number of distinct rows among them.

    Distinct rows compare every column exactly (nulls equal, NaN equal to
    NaN).  Exact repeats are collapsed by a partially aggregated count per
    whole row before the per-key count, so a hot key is pre-aggregated.
    """
    cols = df.columns
    per_row = df.groupBy(*map(quoted, cols)).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*map(quoted, keys))
        .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .where(F.col("copies") > 1)
        .select(F.lit(side).alias("side"), *map(quoted, keys), "copies", "distinct_rows")
    )


def null_key_rows(df: DataFrame, group: str, keys: list[str], side: str) -> DataFrame:
    """Per ``group`` value with an incomplete key: rows with a null key part and all rows of the group."""
    return (
        df.groupBy(group)
        .agg(F.count_if(any_null(keys)).alias("null_key_rows"), F.count(F.lit(1)).alias("journal_rows"))
        .where(F.col("null_key_rows") > 0)
        .select(F.lit(side).alias("side"), group, "null_key_rows", "journal_rows")
    )


def key_uniqueness(df: DataFrame, keys: list[str], side: str) -> DataFrame:
    """One row: rows, distinct_keys, duplicate_keys, surplus_rows, null_key_rows, unique."""
    per_key = df.groupBy(*map(quoted, keys)).agg(
        F.count(F.lit(1)).alias("_n"), F.max(any_null(keys).cast("int")).alias("_null")
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    ).select(
        F.lit(side).alias("side"), "rows", "distinct_keys", "duplicate_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"), "null_key_rows",
        ((F.col("duplicate_keys") == 0) & (F.col("null_key_rows") == 0)).alias("unique"),
    )
