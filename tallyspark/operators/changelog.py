"""Checking a replicated table against its old version and the change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted
from tallyspark.operators.cells import differs
from tallyspark.operators.schema import ColumnPair, cast_for_compare, pair_by_name
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions

OLD, LOG, NEW = "old", "log", "new"
DELETE = "DELETE"


def _rows(df: DataFrame, source: str, keys: list[str], pairs: list[ColumnPair], seq: Column, op: Column) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = {p.name: cast_for_compare(F.col(quoted(p.name)), types[p.name], p.compare_type).alias(p.name) for p in pairs}
    return df.select(
        *[cells[k] for k in keys], F.lit(source).alias("_source"), seq.alias("_seq"), op.alias("_op"),
        F.struct(F.lit(True).alias("_there"), *[c for name, c in cells.items() if name not in keys]).alias("_row"))


def audit_change_log(old: DataFrame, log: DataFrame, new: DataFrame, keys: list[str], seq: str = "seq", op: str = "op",
                     options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The keys where ``new`` isn't ``old`` with the changes of ``log`` applied.

    ``log`` has the table's columns, the number ``seq`` and the operation ``op``.  The entry
    with the highest number decides about its key: ``DELETE`` removes the row, any other
    operation puts the entry's row in its place, whether or not there was one.  So neither
    the order of the log nor repeated entries matter; entries without a number are ignored.
    All three tables meet in one shuffle.  A key that occurs twice in a version is an error.

    Columns: the key; ``problem``: MISSING (not in ``new``), UNEXPECTED (only there) or CHANGED;
    ``last_op``: the deciding operation, if any; ``changed_columns``: sorted, null unless CHANGED.
    """
    pairs = pair_by_name(old.schema, new.schema).pairs
    none = F.lit(None)
    number, operation = F.col(seq).cast("decimal(38,0)"), F.upper(F.col(op))
    rows = reduce(DataFrame.unionByName, [
        _rows(old, OLD, keys, pairs, none.cast("decimal(38,0)"), none.cast("string")),
        _rows(log, LOG, keys, pairs, number, operation),
        _rows(new, NEW, keys, pairs, none.cast("decimal(38,0)"), none.cast("string")),
    ])
    is_old, is_new = F.col("_source") == OLD, F.col("_source") == NEW
    by_key = rows.groupBy(*map(quoted, keys)).agg(
        F.first(F.when(is_old, F.col("_row")), ignorenulls=True).alias("_old"),
        F.first(F.when(is_new, F.col("_row")), ignorenulls=True).alias("_new"),
        F.max_by(F.struct("_op", "_row"), "_seq").alias("_last"),
        F.greatest(F.count_if(is_old), F.count_if(is_new)).alias("_copies"),
    )
    repeated = F.raise_error(F.concat(F.lit("more than one row with key "), F.to_json(F.struct(*map(quoted, keys))))).cast("boolean")
    expected = F.when(F.col("_last").isNull(), F.col("_old")).when(
        F.col("_last._op").eqNullSafe(DELETE), F.lit(None)).otherwise(F.col("_last._row"))
    sides = by_key.where(F.when(F.col("_copies") > 1, repeated).otherwise(F.lit(True))).select(
        *map(quoted, keys), F.col("_last._op").alias("last_op"), expected.alias("_l"), F.col("_new").alias("_r"))

    compared = sorted((p for p in pairs if p.name not in keys), key=lambda p: p.name)
    changed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(differs(p, F.col("_l")[p.name], F.col("_r")[p.name], options), F.lit(p.name)) for p in compared]))
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    problem = (
        F.when(F.col("_l").isNotNull() & F.col("_r").isNull(), "MISSING")
        .when(F.col("_l").isNull() & F.col("_r").isNotNull(), "UNEXPECTED")
        .when(F.size("changed_columns") > 0, "CHANGED")
    )
    return (
        sides.withColumn("changed_columns", F.when(both, changed))
        .withColumn("problem", problem).where(F.col("problem").isNotNull())
        .select(*map(quoted, keys), "problem", "last_op", "changed_columns")
    )
