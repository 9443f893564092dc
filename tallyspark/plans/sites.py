"""Comparing versions of a table held at sites that may not exchange rows.

Each site writes its keys and a fingerprint of every row; the comparison reads
nothing else.  The sites only have to agree on the columns and their types
(:func:`tallyspark.operators.schema.pair_by_name` on the two schemas).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.keys import quoted
from tallyspark.operators.schema import ColumnPair, cast_for_compare
from tallyspark.sinks.reports import write_parquet

FINGERPRINT = "fingerprint"


def exact_text(c: Column, dtype: T.DataType) -> Column:
    """A text that two cells share only if they are the same, whatever the time zone or machine.

    Every value ends in a comma and texts begin with their length, so that
    values put together can't be mistaken for others.  Null is ``-``, unlike any value.
    """
    if isinstance(dtype, T.StringType):
        text = F.concat(F.length(c).cast("string"), F.lit(":"), c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Hexadecimal digits give the exact binary value; 0.0 and -0.0 are one value.
        text = F.when(c == 0, F.lit("0")).when(c.isNotNull(), F.format_string("%a", c.cast("double")))
    elif isinstance(dtype, T.TimestampType):
        text = F.unix_micros(c).cast("string")
    elif isinstance(dtype, T.BinaryType):
        text = F.hex(c)
    elif isinstance(dtype, T.ArrayType):
        items = F.transform(c, lambda x: exact_text(x, dtype.elementType))
        text = F.concat(F.size(c).cast("string"), F.lit("["), F.array_join(items, ""))
    elif isinstance(dtype, T.MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.concat(exact_text(e["key"], dtype.keyType), exact_text(e["value"], dtype.valueType)))
        text = F.concat(F.size(c).cast("string"), F.lit("{"), F.array_join(F.array_sort(entries), ""))
    elif isinstance(dtype, T.StructType):
        fields = [exact_text(c.getField(f.name), f.dataType) for f in dtype.fields]
        text = F.when(c.isNotNull(), F.concat(F.lit("("), *fields))
    else:
        text = c.cast("string")
    return F.concat(F.coalesce(text, F.lit("-")), F.lit(","))


def write_fingerprints(rows: DataFrame, keys: list[str], columns: list[ColumnPair], path: str) -> None:
    """Write one site's table: the key and a 32-byte SHA-256 ``fingerprint`` of the other ``columns`` of every row."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    cells = {p.name: (cast_for_compare(F.col(quoted(p.name)), types[p.name], p.compare_type), p.compare_type) for p in columns}
    others = [exact_text(*cells[name]) for name in sorted(cells) if name not in keys]
    fingerprint = F.unhex(F.sha2(F.concat(F.lit(""), *others), 256))
    write_parquet(rows.select(*[cells[k][0].alias(k) for k in keys], fingerprint.alias(FINGERPRINT)), path)


def differing_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with rows that have no same row on the other side, from two tables of fingerprints.

    Each row matches at most one row; null is a key value like any other.  Copies are counted
    before they are shuffled, so a key with very many rows fills no task.

    Columns: the key, left_rows, right_rows, left_unmatched, right_unmatched.
    """
    sides = [df.select(*map(quoted, keys), FINGERPRINT, F.lit(side).alias("_side")) for df, side in ((left, "l"), (right, "r"))]
    same = sides[0].unionByName(sides[1]).groupBy(*map(quoted, keys), FINGERPRINT).agg(
        F.count_if(F.col("_side") == "l").alias("_l"), F.count_if(F.col("_side") == "r").alias("_r"))
    zero = F.lit(0).cast("bigint")
    return same.groupBy(*map(quoted, keys)).agg(
        F.sum("_l").alias("left_rows"), F.sum("_r").alias("right_rows"),
        F.sum(F.greatest(F.col("_l") - F.col("_r"), zero)).alias("left_unmatched"),
        F.sum(F.greatest(F.col("_r") - F.col("_l"), zero)).alias("right_unmatched"),
    ).where("left_unmatched + right_unmatched > 0")
