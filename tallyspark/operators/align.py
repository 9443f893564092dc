"""Pairing the rows of two versions of a dataset.

Two alignments:

* **By key** (:func:`align_by_key`): rows pair on the key columns with null
  equal to null.  Rows sharing a key are ranked 1, 2, … on each side in the
  order of their other common columns, and rank k on the left pairs with
  rank k on the right; surplus copies stay one-sided.  Both sides are
  unioned and shuffled **once** on the key: the per-side rank is a window
  on (key, side) and the pairing an aggregation on (key, rank), both of
  which reuse that hash partitioning.  Keys with more rows than
  ``hot_key_rows`` are detected with a partially aggregated count and ranked
  by a range-partitioned sort instead, so no single task receives them.
* **By position** (:func:`align_by_position`): each side is numbered in key
  order by a parallel global ordinal and the two sides join on that number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted
from tallyspark.operators.ordinal import global_ordinal, key_ordinal
from tallyspark.operators.schema import SchemaPairing, cast_for_compare, pair_by_name
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.workspace import partitions_for

LEFT, RIGHT = 0, 1


@dataclass
class KeyAlignment:
    """Rows of two sides paired by key.

    ``paired`` holds the key columns, ``occurrence`` and the structs ``_l`` and
    ``_r`` of the paired rows' compared columns (null for an absent side).
    """

    paired: DataFrame
    keys: list[str]
    pairing: SchemaPairing

    @property
    def compared(self):
        """Column pairs compared as cells: every common column but the key."""
        return [p for p in self.pairing.pairs if p.name not in self.keys]


def _side_rows(df: DataFrame, side: int, keys: list[str], pairing: SchemaPairing,
               extra: list[str]) -> DataFrame:
    typed = {}
    for p in pairing.pairs:
        src = p.left_type if side == LEFT else p.right_type
        typed[p.name] = cast_for_compare(F.col(quoted(p.name)), src, p.compare_type).alias(p.name)
    others = [typed[p.name] for p in pairing.pairs if p.name not in keys] + [F.col(quoted(e)) for e in extra]
    return df.select(
        *[typed[k] for k in keys],
        F.lit(side).alias("_side"),
        F.struct(*others).alias("_row"),
    )


def _order_within_key(pairing: SchemaPairing, keys: list[str], order_fields: list[str] | None) -> list[Column]:
    names = order_fields if order_fields else [p.name for p in pairing.pairs if p.name not in keys]
    return [F.col("_row")[n].asc_nulls_first() for n in names]


def _pair_up(numbered: DataFrame, keys: list[str]) -> DataFrame:
    return numbered.groupBy(*map(quoted, keys), "occurrence").agg(
        F.first(F.when(F.col("_side") == LEFT, F.col("_row")), ignorenulls=True).alias("_l"),
        F.first(F.when(F.col("_side") == RIGHT, F.col("_row")), ignorenulls=True).alias("_r"),
    )


def _null_safe(a: str, b: str, keys: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{quoted(k)}").eqNullSafe(F.col(f"{b}.{quoted(k)}")) for k in keys])


def _cold_pairs(rows: DataFrame, keys: list[str], order: list[Column], partitions: int) -> DataFrame:
    w = Window.partitionBy(*map(quoted, keys), "_side").orderBy(*order)
    numbered = rows.repartition(partitions, *map(quoted, keys)).withColumn("occurrence", F.row_number().over(w))
    return _pair_up(numbered, keys)


def _hot_pairs(rows: DataFrame, hot_keys: DataFrame, keys: list[str], order: list[Column],
               broadcast_ok: bool) -> DataFrame:
    # Start of each (key, side) block in the global sort order, from the
    # per-key counts (one row per hot key and side).
    counts = rows.groupBy(*map(quoted, keys), "_side").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(*[F.col(quoted(k)).asc_nulls_first() for k in keys], "_side").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).drop("_n")
    ordered = global_ordinal(
        rows, [*[F.col(quoted(k)).asc_nulls_first() for k in keys], F.col("_side"), *order], "_pos"
    )
    lookup = F.broadcast(starts) if broadcast_ok else starts
    cond = _null_safe("o", "s", keys) & (F.col("o._side") == F.col("s._side"))
    numbered = (
        ordered.alias("o").join(lookup.alias("s"), cond)
        .select(*[F.col(f"o.{quoted(k)}") for k in keys], F.col("o._side"), F.col("o._row"),
                (F.col("o._pos") - F.col("s._start") + 1).cast("int").alias("occurrence"))
    )
    return _pair_up(numbered, keys)


def align_by_key(left: DataFrame, right: DataFrame, keys: list[str],
                 options: CompareOptions = DEFAULT_OPTIONS,
                 pairing: SchemaPairing | None = None,
                 order_fields: list[str] | None = None,
                 carried: list[str] | None = None) -> KeyAlignment:
    """Pair rows on ``keys`` (null equal to null), k-th copy with k-th copy.

    Copies of a key are ranked by their other common columns, or by
    ``order_fields`` (columns present on both inputs, carried along in the
    row structs) when given.  ``carried`` columns go along without a say in the order.
    """
    pairing = pairing or pair_by_name(left.schema, right.schema)
    missing = [k for k in keys if k not in pairing.names]
    if missing:
        raise ValueError(f"key columns not on both sides: {missing}")
    extra = [*(order_fields or []), *(carried or [])]
    both = _side_rows(left, LEFT, keys, pairing, extra).unionByName(_side_rows(right, RIGHT, keys, pairing, extra))
    order = _order_within_key(pairing, keys, order_fields)

    per_key = both.groupBy(*map(quoted, keys)).agg(F.count(F.lit(1)).alias("_n"))
    is_hot = F.col("_n") > F.lit(options.hot_key_rows)
    hot = per_key.where(is_hot).select(*map(quoted, keys))
    rows, n_hot = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(is_hot)).first()
    partitions = partitions_for(left.sparkSession, rows)
    if n_hot == 0:
        paired = _cold_pairs(both, keys, order, partitions)
    else:
        broadcast_ok = n_hot <= options.max_broadcast_keys
        lookup = F.broadcast(hot) if broadcast_ok else hot
        cond = _null_safe("b", "h", keys)
        hot_rows = both.alias("b").join(lookup.alias("h"), cond, "left_semi")
        cold_rows = both.alias("b").join(lookup.alias("h"), cond, "left_anti")
        paired = _cold_pairs(cold_rows, keys, order, partitions).unionByName(
            _hot_pairs(hot_rows, hot, keys, order, broadcast_ok)
        )
    return KeyAlignment(paired, list(keys), pairing)


def presence(alignment: KeyAlignment) -> DataFrame:
    """One row per pair or lone row: key, occurrence, in_left, in_right."""
    return alignment.paired.select(
        *map(quoted, alignment.keys), "occurrence",
        F.col("_l").isNotNull().alias("in_left"), F.col("_r").isNotNull().alias("in_right"),
    )


def number_by_position(df: DataFrame, keys: list[str], pairing: SchemaPairing, side: int,
                       name: str = "row_index") -> DataFrame:
    """``df`` cast to the compare types, with its 1-based position in key order.

    Sorted by the key ascending, nulls first, ties broken by the other
    common columns ascending, nulls first.
    """
    typed = []
    for p in pairing.pairs:
        src = p.left_type if side == LEFT else p.right_type
        typed.append(cast_for_compare(F.col(quoted(p.name)), src, p.compare_type).alias(p.name))
    cast = df.select(*typed)
    order = [F.col(quoted(k)).asc_nulls_first() for k in keys] + [
        F.col(quoted(p.name)).asc_nulls_first() for p in pairing.pairs if p.name not in keys
    ]
    return global_ordinal(cast, order, name)


def align_by_position(left: DataFrame, right: DataFrame, keys: list[str],
                      pairing: SchemaPairing | None = None) -> DataFrame:
    """Rows paired by their position in key order: row_index, ``_l`` and ``_r`` structs.

    Only positions present on both sides (1 to the smaller row count) appear.
    The structs hold every common column, key columns included.
    """
    pairing = pairing or pair_by_name(left.schema, right.schema)
    names = pairing.names
    lo = number_by_position(left, keys, pairing, LEFT).select(
        "row_index", F.struct(*map(quoted, names)).alias("_l"))
    ro = number_by_position(right, keys, pairing, RIGHT).select(
        "row_index", F.struct(*map(quoted, names)).alias("_r"))
    return lo.join(ro, "row_index")


def keys_by_position(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that :func:`align_by_position` puts together: row_index, ``_l`` and ``_r`` structs of the key columns."""
    sides = []
    for df, name in ((left, "_l"), (right, "_r")):
        sides.append(key_ordinal(df, keys).select("row_index", F.struct(*map(quoted, keys)).alias(name)))
    return sides[0].join(sides[1], "row_index")
