"""Generic cell-diff expressions over two row structs.

Used wherever rows are already paired into a left and a right struct, by
key or by position: each column pair becomes a ``when(differs, struct)``,
all of them are exploded, and nulls dropped.  This stays inside generated
code, which a filter on the array would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.functions.render import line_text, render
from tallyspark.operators.schema import ColumnPair
from tallyspark.options import CompareOptions


def differs(pair: ColumnPair, l: Column, r: Column, options: CompareOptions, rule: str | None = None) -> Column:
    return rules.differs(
        rule or pair.rule, l, r, pair.compare_type,
        scale=options.scale, tolerance=options.tolerance, null_token=options.null_token,
    )


def cell_array(pairs: list[ColumnPair], options: CompareOptions, left: str = "_l", right: str = "_r",
               rule_of=None) -> Column:
    """Array of (column_name, left_value, right_value) structs for a row pair, null where the cells do not differ."""
    items = []
    for p in pairs:
        l, r = F.col(left)[p.name], F.col(right)[p.name]
        rule = rule_of(p) if rule_of else None
        items.append(F.when(
            differs(p, l, r, options, rule),
            F.struct(
                F.lit(p.name).alias("column_name"),
                render(l, p.compare_type, options.scale).alias("left_value"),
                render(r, p.compare_type, options.scale).alias("right_value"),
            ),
        ))
    if not items:
        return F.array().cast("array<struct<column_name:string,left_value:string,right_value:string>>")
    return F.array(*items)


def explode_cells(rows: DataFrame, kept: list, cells: Column) -> DataFrame:
    """One row per non-null struct in ``cells``: the ``kept`` columns and the struct as ``_c``."""
    return rows.select(*kept, F.explode(cells).alias("_c")).where(F.col("_c").isNotNull())


def mismatch_line(pair: ColumnPair, l: Column, r: Column, label: Column, index: Column,
                  options: CompareOptions) -> Column:
    """``column~label~index~right~left``; both-set temporal cells print ``left~right``."""
    lt = line_text(l, pair.compare_type, options.scale)
    rt = line_text(r, pair.compare_type, options.scale)
    parts_default = [F.lit(pair.name), label, index.cast("string"), rt, lt]
    if pair.rule == rules.DAY:
        swapped = [F.lit(pair.name), label, index.cast("string"), lt, rt]
        return F.when(l.isNotNull() & r.isNotNull(), F.concat_ws("~", *swapped)).otherwise(
            F.concat_ws("~", *parts_default))
    return F.concat_ws("~", *parts_default)
