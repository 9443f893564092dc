"""Pairing two schemas: by column name with type widening, or by position.

Pairing by name is the default for comparisons.  Each common column gets
a *compare type* both sides are cast to: the shared type when equal, the
wider of two integer types, double for an integer against a fractional
type, and string for any other mismatch.  Columns found on one side only
are reported, not compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import rules

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def type_name(dtype: T.DataType | None) -> str | None:
    """Lower-case Spark type name, such as ``bigint`` or ``struct<name:string>``."""
    return None if dtype is None else dtype.simpleString()


def _integral_width(dtype: T.DataType) -> int | None:
    return _INTEGRAL_WIDTH.get(type(dtype))


def compare_type(left: T.DataType, right: T.DataType) -> T.DataType:
    """The type a left and a right column of these types are compared in."""
    if left == right:
        return left
    lw, rw = _integral_width(left), _integral_width(right)
    if lw and rw:
        return left if lw >= rw else right
    fractional = (T.DoubleType, T.FloatType)
    if (lw and isinstance(right, fractional)) or (rw and isinstance(left, fractional)):
        return T.DoubleType()
    if isinstance(left, fractional) and isinstance(right, fractional):
        return T.DoubleType()
    return T.StringType()


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A cell as text, for columns whose types cannot be widened to a common one."""
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def cast_for_compare(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.StringType):
        return as_text(c, source)
    return c.cast(target)


@dataclass(frozen=True)
class ColumnPair:
    """One column present on both sides, with the type and rule it is compared under."""

    name: str
    left_type: T.DataType
    right_type: T.DataType
    compare_type: T.DataType
    rule: str


@dataclass(frozen=True)
class SchemaPairing:
    """Result of pairing two schemas by name."""

    pairs: list[ColumnPair]
    left_only: list[str]
    right_only: list[str]

    def pair(self, name: str) -> ColumnPair:
        for p in self.pairs:
            if p.name == name:
                return p
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.pairs]


def pair_by_name(left: T.StructType, right: T.StructType) -> SchemaPairing:
    """Pair columns by exact name, in the left's column order."""
    rtypes = {f.name: f.dataType for f in right.fields}
    lnames = {f.name for f in left.fields}
    pairs = []
    for f in left.fields:
        if f.name in rtypes:
            ct = compare_type(f.dataType, rtypes[f.name])
            pairs.append(ColumnPair(f.name, f.dataType, rtypes[f.name], ct, rules.rule_for(ct)))
    left_only = [f.name for f in left.fields if f.name not in rtypes]
    right_only = [f.name for f in right.fields if f.name not in lnames]
    return SchemaPairing(pairs, left_only, right_only)


def schema_comparison(spark, left: T.StructType, right: T.StructType) -> DataFrame:
    """One row per column name on either side: left_type, right_type, compare_type."""
    ltypes = {f.name: f.dataType for f in left.fields}
    rtypes = {f.name: f.dataType for f in right.fields}
    names = [f.name for f in left.fields] + [f.name for f in right.fields if f.name not in ltypes]
    rows = []
    for n in names:
        lt, rt = ltypes.get(n), rtypes.get(n)
        ct = compare_type(lt, rt) if lt is not None and rt is not None else None
        rows.append((n, type_name(lt), type_name(rt), type_name(ct)))
    return spark.createDataFrame(
        rows, "column_name string, left_type string, right_type string, compare_type string"
    )


def positional_pairing(spark, left: T.StructType, right: T.StructType) -> DataFrame:
    """One row per left column position: the right column at that position and the rule the left type picks."""
    rows = []
    for i, f in enumerate(left.fields):
        r = right.fields[i] if i < len(right.fields) else None
        rows.append((
            i + 1, f.name, type_name(f.dataType),
            None if r is None else r.name, None if r is None else type_name(r.dataType),
            rules.positional_rule_for(f.dataType),
        ))
    return spark.createDataFrame(
        rows,
        "position int, left_column string, left_type string, right_column string, right_type string, rule string",
    )
