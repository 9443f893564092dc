"""Per-type cell comparison rules as Spark column expressions.

Every rule takes the left and right cell of one row pair and returns a
boolean column that is true when the cell *differs*.  All rules are built-in
expressions; none needs a Python UDF.

Rules:

* ``cents``: doubles rounded half-even to ``scale`` decimals on their exact
  binary value; the cell differs when the rounded values are more than
  ``tolerance`` apart.  NaN and infinities equal only themselves.
* ``day``: timestamps and dates differ when their UTC calendar days differ.
* ``nocase``: strings equal ignoring case character by character (a pair
  of characters matches when equal, equal upper-cased or equal
  lower-cased); no trimming.  Optionally a null reads as the text ``NULL``.
* ``exact``: null-safe equality, for every other type (lists and structs
  compare element by element, nulls equal).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = "CENTS"
DAY = "DAY"
NOCASE = "NOCASE"
EXACT = "EXACT"
SKIPPED = "SKIPPED"

MICROS_PER_DAY = 86_400_000_000

# The text a null string cell is read as under the string rule.
NULL_TOKEN = "NULL"


def _pattern(scale: int) -> str:
    return "0." + "0" * scale if scale > 0 else "0"


def rounded_decimal(x: Column, scale: int = 2) -> Column:
    """``x`` rounded half-even on its exact binary value, as a decimal.

    ``format_number`` with a fixed pattern formats through
    ``java.text.DecimalFormat``, which rounds the exact binary value
    (2.675 is stored just below the tie and becomes 2.67).  ``round`` and
    ``bround`` would round the shortest decimal text instead.  Values too
    large for ``decimal(38, scale)`` give null.
    """
    formatted = F.call_function("format_number", x, F.lit(_pattern(scale)))
    return formatted.try_cast(T.DecimalType(38, scale))


def rounded_text(x: Column, scale: int = 2) -> Column:
    """``x`` rounded as in :func:`rounded_decimal`, as text; NaN and infinities by name."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.call_function("format_number", x, F.lit(_pattern(scale))))
    )


def is_infinite(x: Column) -> Column:
    return F.abs(x) == F.lit(float("inf"))


def non_finite(x: Column) -> Column:
    return F.isnan(x) | is_infinite(x)


def cents_differs(l: Column, r: Column, scale: int = 2, tolerance: float | Decimal = Decimal("0.01")) -> Column:
    """Double rule: round both sides to ``scale`` decimals, differ when over ``tolerance`` apart.

    Checks run cheapest first: a null-safe equal pair matches (two NaN or two
    equal infinities included); one null differs; a non-finite value
    against anything else differs; a raw gap over ``tolerance + 2 * 10**-scale``
    must survive rounding, so it differs without formatting.  Only close
    pairs are formatted and compared exactly in decimal.
    """
    tol = Decimal(str(tolerance))
    fine = T.DecimalType(38, max(scale, -tol.as_tuple().exponent))  # holds the tolerance unrounded
    shortcut = float(tol + 2 * Decimal(10) ** -scale)
    gap = F.abs(rounded_decimal(l, scale) - rounded_decimal(r, scale))
    return (
        F.when(l.eqNullSafe(r), F.lit(False))
        .when(l.isNull() | r.isNull(), F.lit(True))
        .when(non_finite(l) | non_finite(r), F.lit(True))
        .when(F.abs(l - r) > F.lit(shortcut), F.lit(True))
        .otherwise(F.coalesce(gap.cast(fine) > F.lit(tol).cast(fine), F.lit(True)))
    )


def utc_day(x: Column, dtype: T.DataType) -> Column:
    """Calendar day of a timestamp or date, in UTC for instants."""
    if isinstance(dtype, T.DateType):
        return x
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(x)
    if isinstance(dtype, T.TimestampType):
        micros = F.unix_micros(x)
        days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
        return F.date_from_unix_date(days.cast("int"))
    raise TypeError(f"no calendar day for {dtype.simpleString()}")


def day_differs(l: Column, r: Column, dtype: T.DataType) -> Column:
    """Timestamp rule: differs when the UTC days differ; truncation, not a 24-hour window."""
    return ~utc_day(l, dtype).eqNullSafe(utc_day(r, dtype))


def _char_match(a: Column, b: Column) -> Column:
    # Per-character case folding.  Spark's lower() maps the dotted capital I
    # to two characters, while single-character lower-casing maps it to 'i'.
    return (
        (a == b)
        | (F.upper(a) == F.upper(b))
        | (F.lower(a) == F.lower(b))
        | ((a == F.lit("İ")) & (F.lower(b) == F.lit("i")))
        | ((b == F.lit("İ")) & (F.lower(a) == F.lit("i")))
    )


def nocase_differs(l: Column, r: Column, null_token: bool = False) -> Column:
    """String rule: case ignored character by character, no trimming.

    With ``null_token`` a null reads as the text ``NULL`` first, so a null
    matches ``NULL``, ``null`` or another null.  Without it two nulls match
    and one null differs.  Pure-ASCII pairs are compared with ``lower``;
    only equal-length, non-identical pairs holding other characters are
    compared position by position.
    """
    if null_token:
        l = F.coalesce(l, F.lit(NULL_TOKEN))
        r = F.coalesce(r, F.lit(NULL_TOKEN))
    ascii_pair = (F.octet_length(l) == F.length(l)) & (F.octet_length(r) == F.length(r))
    per_char = F.forall(
        F.zip_with(F.split(l, ""), F.split(r, ""), _char_match),
        lambda m: F.coalesce(m, F.lit(False)),
    )
    return (
        F.when(l.eqNullSafe(r), F.lit(False))
        .when(l.isNull() | r.isNull(), F.lit(True))
        .when(F.length(l) != F.length(r), F.lit(True))
        .when(ascii_pair, F.lower(l) != F.lower(r))
        .otherwise(~per_char)
    )


def exact_differs(l: Column, r: Column) -> Column:
    """Exact rule: null-safe inequality; NaN equals NaN, lists and structs compare whole."""
    return ~l.eqNullSafe(r)


def nulls_differ(l: Column, r: Column) -> Column:
    """True when exactly one side is null."""
    return l.isNull() != r.isNull()


def rule_for(dtype: T.DataType) -> str:
    """Default rule for a compared column of type ``dtype`` (pairing by name)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return CENTS
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DAY
    if isinstance(dtype, T.StringType):
        return NOCASE
    return EXACT


def positional_rule_for(dtype: T.DataType) -> str:
    """Rule the left type selects when columns pair by position.

    Types without a rule of their own (decimals, lists, maps, structs) are
    skipped and never differ, as in the positional batch.
    """
    if isinstance(dtype, T.DoubleType):
        return CENTS
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return DAY
    if isinstance(dtype, T.StringType):
        return NOCASE
    if isinstance(dtype, (T.DecimalType, T.ArrayType, T.MapType, T.StructType)):
        return SKIPPED
    return EXACT


def differs(rule: str, l: Column, r: Column, dtype: T.DataType, *, scale: int = 2,
            tolerance: float | Decimal = Decimal("0.01"), null_token: bool = True) -> Column:
    """Apply ``rule`` to one cell pair of type ``dtype``."""
    if rule == CENTS:
        return cents_differs(l, r, scale, tolerance)
    if rule == DAY:
        return day_differs(l, r, dtype)
    if rule == NOCASE:
        return nocase_differs(l, r, null_token=null_token)
    if rule == SKIPPED:
        return F.lit(False)
    return exact_differs(l, r)
