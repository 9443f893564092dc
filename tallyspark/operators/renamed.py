"""Finding the columns of a table again after a migration renamed and reordered them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import rules
from tallyspark.operators.cells import differs
from tallyspark.operators.schema import ColumnPair, compare_type
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions

COUNTS_AT_ONCE = 300  # agreement counts in one aggregation
RESULT = "left_column string, right_column string, matches bigint, left_set bigint"


def single_pairs(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key has no null and occurs once on each side, as structs ``_l`` and ``_r``; one shuffle for both sides."""
    none_left, none_right = F.lit(None).cast(left.schema), F.lit(None).cast(right.schema)
    ours = left.dropna(subset=keys).select(*keys, F.struct(*left.columns).alias("_l"), none_right.alias("_r"))
    theirs = right.dropna(subset=keys).select(*keys, none_left.alias("_l"), F.struct(*right.columns).alias("_r"))
    grouped = ours.unionByName(theirs).groupBy(*keys).agg(
        F.count("_l").alias("_nl"), F.count("_r").alias("_nr"),
        F.first("_l", ignorenulls=True).alias("_l"), F.first("_r", ignorenulls=True).alias("_r"))
    return grouped.where("_nl = 1 and _nr = 1").select("_l", "_r")


def comparable(left: T.DataType, right: T.DataType) -> bool:
    """Whether two columns may hold the same data: equal types, or both integers."""
    return left == right or (isinstance(left, T.IntegralType) and isinstance(right, T.IntegralType))


def match_columns(left: DataFrame, right: DataFrame, keys: list[str], options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """For each left column outside the key, the right column that agrees with it on most rows.

    Only rows with a key of their own on both sides count, and only cells set on both.
    ``left_set`` is the number of set left cells, ``matches`` that of agreeing ones.  A column
    that agrees on less than half of ``left_set``, or never, has no partner.  Ties go to the
    smaller name; one right column may serve several left ones.
    """
    ours, theirs = ([f for f in df.schema.fields if f.name not in keys] for df in (left, right))
    pairs = single_pairs(left, right, keys)
    counts = [(l.name, None, F.count(F.col(f"_l.{l.name}"))) for l in ours]
    for l in ours:
        for r in theirs:
            if comparable(l.dataType, r.dataType):
                kind = compare_type(l.dataType, r.dataType)
                a, b = F.col(f"_l.{l.name}"), F.col(f"_r.{r.name}")
                alike = a.isNotNull() & b.isNotNull() & ~differs(ColumnPair(l.name, l.dataType, r.dataType, kind, rules.rule_for(kind)), a.cast(kind), b.cast(kind), options)
                counts.append((l.name, r.name, F.count_if(alike)))
    several = len(counts) > COUNTS_AT_ONCE
    if several:
        pairs = pairs.persist(StorageLevel.DISK_ONLY)
    found = []
    for i in range(0, len(counts), COUNTS_AT_ONCE):
        found += pairs.agg(*[count.alias(f"_{n}") for n, (_, _, count) in enumerate(counts[i : i + COUNTS_AT_ONCE])]).first()
    if several:
        pairs.unpersist()
    left_set = {l: n for (l, r, _), n in zip(counts, found) if r is None}
    best: dict[str, tuple[int, str]] = {}
    for (l, r, _), n in zip(counts, found):
        if r is not None and n > 0 and 2 * n >= left_set[l]:
            best[l] = min(best.get(l, (0, "")), (-n, r))
    rows = [(l.name, best[l.name][1], -best[l.name][0], left_set[l.name]) if l.name in best else (l.name, None, 0, left_set[l.name]) for l in ours]
    return left.sparkSession.createDataFrame(rows, RESULT)
