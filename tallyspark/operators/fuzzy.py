"""Pairing rows of two versions that share no reliable key, by the number of cells that agree.

Rows look for partners in blocks of rows that agree in some columns:

1. in all columns;
2. in all columns but one;
3. in one of three, then five, nine, … groups of columns.  Rows that differ in two cells
   agree in one of any three groups, and so on up to half of the cells.

In each block the k-th row of one side meets the k-th of the other, so pairs within a
block are never enumerated, and hot blocks take the range-partitioned path of key
alignment.  Two rows pair if each is the best that the other met; the rest of
the block then meets anew, until no pair is left to make.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted
from tallyspark.functions.render import render
from tallyspark.functions.rules import NOCASE, NULL_TOKEN
from tallyspark.operators.align import align_by_key
from tallyspark.operators.cells import cell_array, differs, explode_cells
from tallyspark.operators.schema import ColumnPair, cast_for_compare, pair_by_name
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.workspace import reliable

ID, ROW, CELLS, BLOCK, REST = "_id", "_row", "_cells", "_block", "_rest"
CONTENT = ["_content", "_check"]  # two hashes of all cells


def _cell_hash(c: Column, pair: ColumnPair, options: CompareOptions) -> Column:
    text = F.lower(render(c, pair.compare_type, options.scale))
    if pair.rule == NOCASE and options.null_token:
        text = F.coalesce(text, F.lit(NULL_TOKEN.lower()))
    return F.xxhash64(text)


def _prepared(df: DataFrame, pairs: list[ColumnPair], options: CompareOptions) -> DataFrame:
    """Rows with an id and hashes of their whole content."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [cast_for_compare(F.col(quoted(p.name)), types[p.name], p.compare_type) for p in pairs]
    rows = df.select(F.monotonically_increasing_id().alias(ID), F.struct(*[c.alias(p.name) for c, p in zip(cells, pairs)]).alias(ROW))
    return rows.withColumns({name: F.xxhash64(F.lit(n), *_cells(pairs, options)) for n, name in enumerate(CONTENT)})


def _cells(pairs: list[ColumnPair], options: CompareOptions) -> list[Column]:
    """A hash of each cell's report text."""
    return [_cell_hash(F.col(ROW)[p.name], p, options) for p in pairs]


def _without_equal_rows(left: DataFrame, right: DataFrame, pairs: list[ColumnPair], options: CompareOptions) -> DataFrame:
    """``_l, _r``: rows that have no partner of equal content, and partners that the rules still tell apart.

    Only here do all rows move, and they move once; those that match are gone afterwards.
    """
    only_ids = pair_by_name(left.select(*CONTENT, ID).schema, right.select(*CONTENT, ID).schema)
    met = align_by_key(left, right, CONTENT, options, pairing=only_ids, carried=[ROW]).paired
    told_apart = [differs(p, F.col("_l")[ROW][p.name], F.col("_r")[ROW][p.name], options) for p in pairs]
    alone = F.col("_l").isNull() | F.col("_r").isNull()
    return reliable(met.where(alone | reduce(Column.__or__, told_apart, F.lit(False))).select("_l", "_r"))


def _block_families(columns: int) -> list[list[list[int]]]:
    """For each step, the sets of columns whose values make a block."""
    every = list(range(columns))
    families = [[[c for c in every if c != free] for free in every]]
    groups = 3
    while groups // 2 < columns / 2 and groups <= columns:
        families.append([every[g::groups] for g in range(groups)])
        groups = 2 * groups - 1
    return families


def _best_pairs(left: DataFrame, right: DataFrame, blocks: list[list[int]], columns: int, options: CompareOptions) -> DataFrame:
    """Pairs of ids, each the best that the other met in a block; they agree in more than half of the cells."""
    def in_blocks(rows: DataFrame) -> DataFrame:
        # Cells that make the block are equal in all of it, so only the others go along.
        names = [F.struct(F.xxhash64(F.lit(n), *[F.col(CELLS)[c] for c in block]).alias(BLOCK),
                          F.array(*[F.col(CELLS)[c] for c in range(columns) if c not in block]).cast("array<bigint>").alias(REST)) for n, block in enumerate(blocks)]
        return rows.select(F.explode(F.array(*names)).alias("_b"), ID).select(f"_b.{BLOCK}", f"_b.{REST}", ID)

    met = align_by_key(in_blocks(left), in_blocks(right), [BLOCK], options).paired.where("_l is not null and _r is not null")
    l_rest, r_rest = F.col("_l")[REST], F.col("_r")[REST]
    most = columns - min(map(len, blocks))
    agree = reduce(Column.__add__, [F.coalesce(F.get(l_rest, F.lit(c)) == F.get(r_rest, F.lit(c)), F.lit(False)).cast("int") for c in range(most)], columns - F.size(l_rest))
    met = reliable(met.select(F.col("_l")[ID].alias("l"), F.col("_r")[ID].alias("r"), agree.alias("agree"))
                   .where(F.col("agree") * 2 > columns))
    of_left = met.groupBy("l").agg(F.max(F.struct("agree", (-F.col("r")).alias("r"))).alias("b")).select("l", (-F.col("b.r")).alias("r"))
    of_right = met.groupBy("r").agg(F.max(F.struct("agree", (-F.col("l")).alias("l"))).alias("b")).select((-F.col("b.l")).alias("l"), "r")
    return reliable(of_left.join(of_right, ["l", "r"]))


def fuzzy_pairs(left: DataFrame, right: DataFrame, label: list[str],
                options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Findings of a keyless comparison.

    Rows that agree in more than half of their cells may pair.  In a block of many rows that
    agree in little else, a row may miss its best partner; it then takes another or stays alone.

    Columns: kind (CELL, LEFT_ONLY, RIGHT_ONLY), the ``label`` columns of
    the left and right row (``left_<c>``, ``right_<c>``), column_name,
    left_value and right_value.  Pairs that match under the rules give no
    row.
    """
    pairs = pair_by_name(left.schema, right.schema).pairs
    rest = _without_equal_rows(_prepared(left, pairs, options), _prepared(right, pairs, options), pairs, options)
    l_rows, r_rows = (rest.where(f"{other} is null").select(f"{side}.{ID}", f"{side}.{ROW}") for side, other in (("_l", "_r"), ("_r", "_l")))
    alone_l, alone_r = (reliable(rows.select(ID, F.array(*_cells(pairs, options)).alias(CELLS))) for rows in (l_rows, r_rows))
    l_rows, r_rows = l_rows.select(F.col(ID).alias("l"), F.col(ROW).alias("_l")), r_rows.select(F.col(ID).alias("r"), F.col(ROW).alias("_r"))
    paired = rest.where("_l is not null and _r is not null").select(F.col("_l")[ROW].alias("_l"), F.col("_r")[ROW].alias("_r"))
    found = []
    for blocks in _block_families(len(pairs)):
        while True:
            matched = _best_pairs(alone_l, alone_r, blocks, len(pairs), options)
            if matched.isEmpty():
                break
            found.append(matched)
            alone_l = reliable(alone_l.join(matched.select(F.col("l").alias(ID)), ID, "left_anti"))
            alone_r = reliable(alone_r.join(matched.select(F.col("r").alias(ID)), ID, "left_anti"))

    labels = [F.col(side)[c].alias(f"{name}_{c}") for side, name in (("_l", "left"), ("_r", "right")) for c in label]
    no_row_l, no_row_r = F.lit(None).cast(l_rows.schema["_l"].dataType), F.lit(None).cast(r_rows.schema["_r"].dataType)
    none = F.lit(None).cast("string")
    values = [none.alias(c) for c in ("column_name", "left_value", "right_value")]
    lone = [
        l_rows.join(alone_l.select(F.col(ID).alias("l")), "l", "left_semi").withColumn("_r", no_row_r).select(F.lit("LEFT_ONLY").alias("kind"), *labels, *values),
        r_rows.join(alone_r.select(F.col(ID).alias("r")), "r", "left_semi").withColumn("_l", no_row_l).select(F.lit("RIGHT_ONLY").alias("kind"), *labels, *values),
    ]
    if found:
        paired = paired.unionByName(reduce(DataFrame.unionByName, found).join(l_rows, "l").join(r_rows, "r").select("_l", "_r"))
    cells = explode_cells(paired, [F.lit("CELL").alias("kind"), *labels], cell_array(pairs, options))
    shown = [quoted(f"{name}_{c}") for name in ("left", "right") for c in label]
    return cells.select("kind", *shown, "_c.*").unionByName(lone[0]).unionByName(lone[1])
