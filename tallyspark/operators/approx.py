"""Cheap estimates that size a comparison before it runs.

Distinct-key counts use HyperLogLog++ (``approx_count_distinct``), a
mergeable per-partition sketch: no shuffle of keys, bounded memory.  The
shared-key estimate intersects two theta sketches, so it also holds when few
keys are shared.  Quantiles
use Spark's Greenwald–Khanna summaries.  The changed-row estimate samples
left rows with a fixed seed and compares only the sampled keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import rules
from tallyspark.operators.align import align_by_key
from tallyspark.operators.diff import Comparison
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions

KEY_RSD = 0.005
THETA_LOG_ENTRIES = 18  # 2 MB a sketch; about 2 % error where one key in a hundred is shared
MANY_COPIES = 1000  # keys with more are always looked at


def key_struct(keys: list[str]) -> Column:
    """The key as one value; a null part is one value of its own."""
    return F.struct(*[F.col(k) for k in keys])


def distinct_key_estimate(df: DataFrame, keys: list[str], side: str) -> DataFrame:
    """One row: side, exact row count and estimated distinct keys."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(key_struct(keys), KEY_RSD).cast("double").alias("est_distinct_keys"),
    ).select(F.lit(side).alias("side"), "rows", "est_distinct_keys")


def key_overlap_estimate(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """One row: estimated distinct keys on either side and on both."""
    # A hash skips nulls, so it also takes which parts are null.
    hashed = F.xxhash64(*[F.col(k).isNull() for k in keys], *keys)
    both = left.select(F.lit(True).alias("_l"), *keys).unionByName(right.select(F.lit(False).alias("_l"), *keys))
    sketches = both.agg(
        F.theta_sketch_agg(F.when(F.col("_l"), hashed), THETA_LOG_ENTRIES).alias("l"),
        F.theta_sketch_agg(F.when(~F.col("_l"), hashed), THETA_LOG_ENTRIES).alias("r"),
    )
    return sketches.select(
        F.theta_sketch_estimate(F.theta_union("l", "r", THETA_LOG_ENTRIES)).cast("double").alias("est_union_keys"),
        F.theta_sketch_estimate(F.theta_intersection("l", "r")).cast("double").alias("est_shared_keys"),
    )


def quantile_summary(df: DataFrame, columns: list[str], qs: list[float], side: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Per column and q: the exact count of finite values and an approximate q-quantile of them."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        finite = F.when(v.isNotNull() & ~rules.non_finite(v), v)
        aggs += [F.count(finite).alias(f"{c}__n"), F.percentile_approx(finite, qs, accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__q")[i].alias("value"))
        for c in columns for i, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.lit(side).alias("side"), "_r.column_name", F.col("_r.q").cast("double").alias("q"),
        F.col("_r.n").cast("bigint").alias("n"), F.col("_r.value").cast("double").alias("value"))


def sampled_change_estimate(left: DataFrame, right: DataFrame, keys: list[str], fraction: float,
                            seed: int = 17, options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Estimate changed or unpaired left rows from a Bernoulli sample of left rows.

    A hash of key and copy number draws each left row.  Rows of both sides
    whose key may be drawn take part (a semi join on the key), so the work
    scales with the sample.  All copies of a key are paired before any is left out.
    """
    def drawn(copy: Column) -> Column:
        place = F.pmod(F.xxhash64(*keys, copy.cast("long"), F.lit(seed)), F.lit(1 << 30))
        return place < F.lit(int(fraction * (1 << 30)))

    copies = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    maybe = (F.col("_n") > MANY_COPIES) | F.exists(F.sequence(F.lit(0), F.least("_n", F.lit(MANY_COPIES))), drawn)
    keys_cond = reduce(lambda a, b: a & b, [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    sampled_keys = copies.where(maybe).select(*keys)
    left_part, right_part = (df.alias("r").join(sampled_keys.alias("s"), keys_cond, "left_semi") for df in (left, right))
    cmp = Comparison(align_by_key(left_part, right_part, keys, options), options)
    f = cmp.flagged().where(F.col("_l").isNotNull() & drawn(F.col("occurrence")))
    changed = F.col("_r").isNull() | (F.size("_changed") > 0)
    return f.agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled_rows"),
        F.count_if(changed).cast("bigint").alias("changed_in_sample"),
    ).withColumn("est_changed_rows", (F.col("changed_in_sample") / F.lit(fraction)).cast("double"))
