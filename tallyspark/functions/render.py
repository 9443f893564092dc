"""Text rendering of cell values for reports.

Report values are strings so that cells of every type fit one column:
strings verbatim, doubles rounded to the comparison scale (or NaN,
Infinity, -Infinity), dates and timestamps as their UTC day
``yyyy-MM-dd``, lists and structs as JSON with null fields kept, other
scalars as Spark casts them.  Nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.rules import rounded_decimal, rounded_text, utc_day

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def render(x: Column, dtype: T.DataType, scale: int = 2) -> Column:
    """Report text of a cell of type ``dtype``."""
    if isinstance(dtype, T.StringType):
        return x
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return rounded_text(x.cast("double"), scale)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return utc_day(x, dtype).cast("string")
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(x, _JSON_OPTIONS)
    return x.cast("string")


def java_double_text(x: Column, scale: int = 2) -> Column:
    """A double rounded to ``scale`` decimals and printed the way the JVM prints doubles.

    This is the shortest text that reads back as the rounded double, always
    with a fractional digit (``2.0``, ``4.5``), switching to ``1.0E7`` style
    for large magnitudes.  Used by the tilde-separated report lines.
    """
    rounded = rounded_decimal(x, scale).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.coalesce(rounded, x).cast("string"))
    )


def line_text(x: Column, dtype: T.DataType, scale: int = 2) -> Column:
    """Cell text inside a tilde-separated mismatch line; a null prints as ``null``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = java_double_text(x.cast("double"), scale)
    else:
        text = render(x, dtype, scale)
    return F.coalesce(text, F.lit("null"))


def key_label(cols: list[Column]) -> Column:
    """The key values of a row joined by ``|``, a null printed as ``null``."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])
