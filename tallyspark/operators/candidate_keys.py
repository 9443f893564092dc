"""Searching for small column sets that identify rows on both sides.

Sets are tried level by level (one column, then pairs, then triples),
skipping supersets of keys already found, so only minimal keys are
reported.  Two rows that agree in some columns show that no set of these
columns is a key.  Such pairs of rows are looked for first, and one of them
often settles most sets:

1. two rows that agree in all columns leave no key at all;
2. of every open set, a share of its values is searched, each with all its rows;
3. the sets that are still open are searched with all their values, so a key is
   only reported after every row of both sides was read.

Values are grouped by a hash, and rows that share one are then compared by
their values, so the result is exact.
"""

from __future__ import annotations

from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import quoted

BATCH = 32
#: About so many rows are searched for each set before all rows are.
FIRST_ROWS = 200_000

SET, HASH, ROW = "_set", "_hash", "_row"


def _agreements(df: DataFrame, sets: list[tuple[str, ...]], share: int = 1) -> list[frozenset[str]]:
    """For each set that has rows with equal values, the columns in which two of these rows agree.

    Of every set, one in ``share`` values is searched.
    """
    # A null has a hash of its own at each place, as xxhash64 over several columns would pass it over.
    hashes = [F.xxhash64(*[F.xxhash64(quoted(c)) for c in s]) for s in sets]
    rows = df.select(F.posexplode(F.array(*hashes)).alias(SET, HASH), F.struct(*map(quoted, df.columns)).alias(ROW))
    if share > 1:
        rows = rows.where(F.pmod(HASH, F.lit(share)) == 0)
    repeated = rows.groupBy(SET, HASH).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(SET, HASH)
    values = [F.when(F.col(SET).isin([i for i, s in enumerate(sets) if c in s]), F.col(ROW)[c]).alias(f"_v{n}")
              for n, c in enumerate(df.columns)]
    equal = (rows.join(repeated, [SET, HASH], "left_semi").groupBy(SET, *values)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(ROW).alias("_a"), F.max(ROW).alias("_b")).where("_n > 1"))
    same = F.array_compact(F.array(*[F.when(F.col("_a")[c].eqNullSafe(F.col("_b")[c]), F.lit(c)) for c in df.columns]))
    widest = equal.select(SET, same.alias("_same")).groupBy(SET).agg(F.max(F.struct(F.size("_same"), "_same")).alias("_w"))
    return [frozenset(r["_same"]) for r in widest.select("_w._same").collect()]


def _without_repeats(sides: list[DataFrame], sets: list[tuple[str, ...]], agreed: set[frozenset[str]],
                     share: int) -> list[tuple[str, ...]]:
    """The sets for which no side has two rows with equal values; ``agreed`` gains what is learnt of the others."""
    for df in sides:
        tried = 0
        while tried < len(sets):
            batch = sets[tried:tried + BATCH]
            agreed.update(_agreements(df, batch, share))
            open_before = [s for s in sets[:tried + len(batch)] if not any(a.issuperset(s) for a in agreed)]
            sets = open_before + [s for s in sets[tried + len(batch):] if not any(a.issuperset(s) for a in agreed)]
            tried = len(open_before)
    return sets


def candidate_keys(left: DataFrame, right: DataFrame, columns: list[str], max_size: int = 3) -> list[tuple[str, ...]]:
    """Minimal column sets (up to ``max_size`` columns) that are keys on both sides after removing exact repeats."""
    cols = sorted(columns)
    if not cols:
        return []
    # Repeats are removed on whole rows, so rows that differ only outside the candidate columns both stay.
    sides = [df.dropDuplicates().select(*map(quoted, cols))
             .persist(StorageLevel.MEMORY_AND_DISK) for df in (left, right)]
    found: list[tuple[str, ...]] = []
    agreed: set[frozenset[str]] = set()
    try:
        if not _without_repeats(sides, [tuple(cols)], agreed, 1):
            return found
        share = max(df.count() for df in sides) // FIRST_ROWS
        for size in range(1, max_size + 1):
            sets = [s for s in combinations(cols, size) if not any(set(k) <= set(s) for k in found)
                    and not any(a.issuperset(s) for a in agreed)]
            if share > 1:
                sets = _without_repeats(sides, sets, agreed, share)
            found.extend(_without_repeats(sides, sets, agreed, 1))
    finally:
        for df in sides:
            df.unpersist()
    return found


def candidate_key_table(spark, keys: list[tuple[str, ...]]) -> DataFrame:
    return spark.createDataFrame([(list(k), len(k)) for k in keys], "columns array<string>, size int")
