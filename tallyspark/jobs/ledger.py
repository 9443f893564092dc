"""Reconciliation jobs over two versions of a posting ledger.

Each public function takes a session and the folder holding the
``ledger_left`` and ``ledger_right`` Parquet tables and returns a
DataFrame.  The key is ``(journal_id, line_no)``; the right version has an
extra ``source_system`` column and a wider ``branch`` type, which pairing
by name widens.  Every job reads the whole tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import rules
from tallyspark.functions.render import key_label
from tallyspark.operators import keysets, profile
from tallyspark.operators.align import KeyAlignment, align_by_key, align_by_position, keys_by_position, presence
from tallyspark.operators.bridge import balance_bridge
from tallyspark.operators.cells import cell_array, explode_cells, mismatch_line
from tallyspark.operators.diff import Comparison
from tallyspark.operators.ordinal import key_ordinal
from tallyspark.operators.schema import pair_by_name, positional_pairing, schema_comparison
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.sinks.reports import path_join, write_parquet
from tallyspark.workspace import new_work_path

KEYS = ["journal_id", "line_no"]
DATASET = "ledger"
PERIOD_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def read_ledgers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    base = tables_dir.rstrip("/")
    return (spark.read.parquet(f"{base}/ledger_left.parquet"),
            spark.read.parquet(f"{base}/ledger_right.parquet"))


def ledger_alignment(spark: SparkSession, tables_dir: str,
                     options: CompareOptions = DEFAULT_OPTIONS) -> KeyAlignment:
    left, right = read_ledgers(spark, tables_dir)
    return align_by_key(left, right, KEYS, options)


def ledger_comparison(spark: SparkSession, tables_dir: str,
                      options: CompareOptions = DEFAULT_OPTIONS) -> Comparison:
    return Comparison(ledger_alignment(spark, tables_dir, options), options)


def _rule(cmp_name: str, rule: str, options: CompareOptions = DEFAULT_OPTIONS, null_token: bool = True):
    def build(pairing):
        p = pairing.pair(cmp_name)
        l, r = F.col(f"_l.{cmp_name}"), F.col(f"_r.{cmp_name}")
        return rules.differs(rule, l, r, p.compare_type, scale=options.scale,
                             tolerance=options.tolerance, null_token=null_token)
    return build


def _flags_for(spark, tables_dir, spec: dict[str, tuple[str, str, bool]]) -> DataFrame:
    """Per-pair flags: output name -> (column, rule, null_token)."""
    cmp = ledger_comparison(spark, tables_dir)
    pairing = cmp.alignment.pairing
    cols = {out: _rule(c, rule, null_token=nt)(pairing) for out, (c, rule, nt) in spec.items()}
    return cmp.both().select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"),
                             *[v.alias(k) for k, v in cols.items()])


# -- pairing and cell reports ---------------------------------------------

def diff_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell that differs between key-paired rows under the per-type rules."""
    return ledger_comparison(spark, tables_dir).cells()


def align_by_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair or lone row of the key alignment, with which sides hold it."""
    a = ledger_alignment(spark, tables_dir)
    return presence(a).select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"), "in_left", "in_right")


def align_by_position_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows paired by position in key order, with both keys and whether they agree."""
    left, right = read_ledgers(spark, tables_dir)
    pos = keys_by_position(left, right, KEYS)
    same = F.col("_l.journal_id").eqNullSafe(F.col("_r.journal_id")) & F.col("_l.line_no").eqNullSafe(F.col("_r.line_no"))
    return pos.select(
        F.col("row_index").cast("bigint").alias("row_index"),
        F.col("_l.journal_id").alias("left_journal_id"), F.col("_l.line_no").alias("left_line_no"),
        F.col("_r.journal_id").alias("right_journal_id"), F.col("_r.line_no").alias("right_line_no"),
        same.alias("same_key"),
    )


def positional_key_misalignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many position-paired rows carry different keys, and where the first one is."""
    rows = align_by_position_report(spark, tables_dir)
    left, right = read_ledgers(spark, tables_dir)
    both = (rows.select(F.lit(0).alias("_s"), "row_index", "same_key")
            .unionByName(left.select(F.lit(1).alias("_s"), F.lit(None).cast("bigint").alias("row_index"),
                                     F.lit(None).cast("boolean").alias("same_key")))
            .unionByName(right.select(F.lit(2).alias("_s"), F.lit(None).cast("bigint").alias("row_index"),
                                      F.lit(None).cast("boolean").alias("same_key"))))
    pair = F.col("_s") == 0
    return both.agg(
        F.count_if(pair).cast("bigint").alias("pairs"),
        F.count_if(pair & ~F.col("same_key")).cast("bigint").alias("misaligned_pairs"),
        F.min(F.when(pair & ~F.col("same_key"), F.col("row_index"))).cast("bigint").alias("first_misaligned_index"),
        F.count_if(F.col("_s") == 1).cast("bigint").alias("left_rows"),
        F.count_if(F.col("_s") == 2).cast("bigint").alias("right_rows"),
    )


def diff_cells_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells of rows paired by sorted position, key columns included."""
    left, right = read_ledgers(spark, tables_dir)
    pairing = pair_by_name(left.schema, right.schema)
    pos = align_by_position(left, right, KEYS, pairing)
    arr = cell_array(sorted(pairing.pairs, key=lambda p: p.name), DEFAULT_OPTIONS)
    kept = [F.col("row_index").cast("bigint").alias("row_index"), *[F.col(f"_l.{k}").alias(k) for k in KEYS]]
    return explode_cells(pos, kept, arr).select("row_index", "_c.column_name", *KEYS, "_c.left_value", "_c.right_value")


def keys_missing_in_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key of every left row with no equal key on the right (a null part never matches)."""
    left, right = read_ledgers(spark, tables_dir)
    return keysets.keys_without_match(left, right, KEYS)


def keys_missing_in_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key of every right row with no equal key on the left (a null part never matches)."""
    left, right = read_ledgers(spark, tables_dir)
    return keysets.keys_without_match(right, left, KEYS)


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both versions and whether they agree."""
    left, right = read_ledgers(spark, tables_dir)
    sides = left.select(F.lit(True).alias("_l")).unionByName(right.select(F.lit(False).alias("_l")))
    return sides.agg(
        F.count_if("_l").cast("bigint").alias("left_rows"),
        F.count_if(~F.col("_l")).cast("bigint").alias("right_rows"),
    ).withColumn("equal", F.col("left_rows") == F.col("right_rows"))


def comparison_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the ledger comparison with the counts behind it."""
    return ledger_comparison(spark, tables_dir).summary(DATASET)


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left ledger's keys numbered 1, 2, … in key order."""
    left, _ = read_ledgers(spark, tables_dir)
    return key_ordinal(left, KEYS).select(F.col("row_index").cast("bigint"), *KEYS)


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each key's block starts when the right ledger is sorted by key, and its copies."""
    _, right = read_ledgers(spark, tables_dir)
    numbered = key_ordinal(right, KEYS)
    return numbered.groupBy(*KEYS).agg(
        F.min("row_index").cast("bigint").alias("first_index"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )


def mismatch_sample(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` differing cells in key order (a top-n report)."""
    cells = diff_cells(spark, tables_dir)
    return cells.orderBy(F.col("journal_id").asc_nulls_first(), F.col("line_no").asc_nulls_first(),
                         "occurrence", "column_name").limit(n)


def mismatch_sample_per_column(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` example differing cells per column, first in key order."""
    cells = diff_cells(spark, tables_dir)
    return profile.first_n_per_group(
        cells, "column_name",
        [F.col("journal_id").asc_nulls_first(), F.col("line_no").asc_nulls_first(), F.col("occurrence")],
        n, "sample_rank",
    ).select("column_name", "sample_rank", "journal_id", "line_no", "occurrence", "left_value", "right_value")


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with at least one differing cell and the names of the changed columns."""
    return ledger_comparison(spark, tables_dir).changed_rows().select(
        *KEYS, F.col("occurrence").cast("int"), "changed_columns", "changed_count")


def change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT, DELETE and UPDATE rows that turn the left ledger into the right."""
    cmp = ledger_comparison(spark, tables_dir)
    return changes_of(cmp)


def changes_of(cmp: Comparison) -> DataFrame:
    f = cmp.flagged()
    l_in, r_in = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    change = (F.when(l_in & ~r_in, F.lit("DELETE")).when(r_in & ~l_in, F.lit("INSERT"))
              .when(F.size("_changed") > 0, F.lit("UPDATE")))
    return (
        f.select(*cmp.keys, F.col("occurrence").cast("int").alias("occurrence"), change.alias("change"),
                 F.when(l_in & r_in, F.col("_changed")).alias("changed_columns"))
        .where(F.col("change").isNotNull())
    )


def apply_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left ledger with the right merged in: changed pairs take the right row, new rows are added, removed rows dropped.

    The merged rows are written as the new left version, and the numbers of
    inserted, updated and deleted rows beside it.
    """
    left, _ = read_ledgers(spark, tables_dir)
    out = new_work_path(spark, "merged-ledger")
    write_merged(ledger_comparison(spark, tables_dir), left.columns, out)
    return spark.read.parquet(path_join(out, "version"))


def write_merged(cmp: Comparison, columns: list[str], out: str) -> None:
    """Write the merged left version to ``<out>/version`` and its change counts to ``<out>/counts``."""
    write_parquet(merged_rows(cmp, columns), path_join(out, "version"), "overwrite")
    counts = changes_of(cmp).agg(*[F.count_if(F.col("change") == c).alias(n) for c, n in (
        ("INSERT", "inserted"), ("UPDATE", "updated"), ("DELETE", "deleted"))])
    write_parquet(counts, path_join(out, "counts"), "overwrite")


def merged_rows(cmp: Comparison, columns: list[str]) -> DataFrame:
    f = cmp.flagged()
    take_right = F.col("_l").isNull() | (F.size("_changed") > 0)
    others = [c for c in columns if c not in cmp.keys]
    values = [F.when(take_right, F.col(f"_r.{c}")).otherwise(F.col(f"_l.{c}")).alias(c) for c in others]
    return f.where(F.col("_r").isNotNull()).select(*cmp.keys, *values)


def column_mismatch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per compared column: pairs compared, differing cells, and those that are a null against a value."""
    cmp = ledger_comparison(spark, tables_dir)
    both = cmp.both()
    aggs = [F.count(F.lit(1)).alias("_pairs")]
    names = [p.name for p in cmp.compared]
    for p in cmp.compared:
        d = cmp.differs(p.name)
        one_null = rules.nulls_differ(cmp.left(p.name), cmp.right(p.name))
        aggs += [F.count_if(d).alias(f"_m_{p.name}"), F.count_if(d & one_null).alias(f"_n_{p.name}")]
    wide = both.agg(*aggs)
    stack = ", ".join(f"'{n}', _m_{n}, _n_{n}" for n in names)
    return wide.select(
        F.expr(f"stack({len(names)}, {stack}) as (column_name, mismatched_cells, null_vs_value)"),
        F.col("_pairs").alias("compared_pairs"),
    ).select("column_name", F.col("compared_pairs").cast("bigint"),
             F.col("mismatched_cells").cast("bigint"), F.col("null_vs_value").cast("bigint"))


def mismatches_by_column_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells counted per UTC posting day of the left row and column."""
    cmp = ledger_comparison(spark, tables_dir)
    posted = rules.utc_day(F.col("_l.posted_at"), T.TimestampType())
    cells = cmp.cells(extra={"posted_day": posted})
    return cells.groupBy("posted_day", "column_name").agg(F.count(F.lit(1)).cast("bigint").alias("mismatched_cells"))


def classify_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell that is not identical between paired rows, with the class of its difference."""
    cmp = ledger_comparison(spark, tables_dir)
    items = []
    for p in sorted(cmp.compared, key=lambda p: p.name):
        l, r = cmp.left(p.name), cmp.right(p.name)
        cls = profile.difference_class(p, l, r, cmp.options)
        items.append(F.when(~l.eqNullSafe(r), F.struct(F.lit(p.name).alias("column_name"), cls.alias("class"))))
    return (
        cmp.both().select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"),
                          F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_c"))
        .select(*KEYS, "occurrence", "_c.column_name", "_c.class",
                F.col("_c.class").isin("NULL_VS_VALUE", "WHITESPACE_ONLY", "CHANGED").alias("reported"))
    )


def top_accounts_by_mismatches(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most changed rows (a top-n report)."""
    cmp = ledger_comparison(spark, tables_dir)
    left, _ = read_ledgers(spark, tables_dir)
    changed = (cmp.both().where(F.size(cmp._changed_names()) > 0)
               .groupBy(F.col("_l.account_id").alias("account_id"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("changed_rows")))
    top = changed.orderBy(F.col("changed_rows").desc(), F.col("account_id").asc()).limit(n)
    left_rows = left.groupBy("account_id").agg(F.count(F.lit(1)).cast("bigint").alias("left_rows"))
    ranked = top.join(left_rows, "account_id", "left")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("changed_rows").desc(), F.col("account_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "changed_rows",
                         F.coalesce("left_rows", F.lit(0)).cast("bigint").alias("left_rows"))


def numeric_delta_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far qty, amount and fx_rate moved between paired rows."""
    cmp = ledger_comparison(spark, tables_dir)
    return profile.numeric_deltas(cmp.both(), ["qty", "amount", "fx_rate"])


def control_totals_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account row counts and amount totals on both sides, and whether they balance."""
    left, right = read_ledgers(spark, tables_dir)
    return profile.control_totals(left, right, "account_id", "amount")


def category_count_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per currency (case ignored) on both sides and the change."""
    left, right = read_ledgers(spark, tables_dir)
    return profile.category_counts(left, right, "currency")


def tolerance_sweep(spark: SparkSession, tables_dir: str,
                    tolerances=("0.00", "0.01", "0.05", "0.10", "1.00")) -> DataFrame:
    """Amount cells reported under several money tolerances."""
    cmp = ledger_comparison(spark, tables_dir)
    l, r = cmp.left("amount"), cmp.right("amount")
    aggs = [F.count_if(rules.cents_differs(l, r, 2, Decimal(t))).alias(f"_t{i}") for i, t in enumerate(tolerances)]
    wide = cmp.both().agg(*aggs)
    stack = ", ".join(f"cast('{t}' as decimal(4,2)), _t{i}" for i, t in enumerate(tolerances))
    return wide.select(F.expr(f"stack({len(tolerances)}, {stack}) as (tolerance, mismatched_cells)")).select(
        "tolerance", F.col("mismatched_cells").cast("bigint"))


def compare_nested_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the list and struct cells of each pair differ."""
    return _flags_for(spark, tables_dir, {
        "tags_differs": ("tags", rules.EXACT, False),
        "counterparty_differs": ("counterparty", rules.EXACT, False),
    })


def late_arrivals(spark: SparkSession, tables_dir: str, start: dt.datetime = PERIOD_START) -> DataFrame:
    """Right-only rows posted before the period start, with how many days late they are."""
    a = ledger_alignment(spark, tables_dir)
    start_lit = F.lit(start).cast("timestamp")
    posted = F.col("_r.posted_at")
    start_day = rules.utc_day(start_lit, T.TimestampType())
    return (
        a.paired.where(F.col("_l").isNull() & posted.isNotNull() & (posted < start_lit))
        .select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"),
                F.col("_r.account_id").alias("account_id"), posted.alias("posted_at"),
                F.datediff(start_day, rules.utc_day(posted, T.TimestampType())).cast("int").alias("days_late"))
    )


def diff_double_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {
        "amount_differs": ("amount", rules.CENTS, True), "fx_rate_differs": ("fx_rate", rules.CENTS, True)})


def diff_timestamp_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {
        "posted_at_differs": ("posted_at", rules.DAY, True), "value_date_differs": ("value_date", rules.DAY, True)})


def diff_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {"qty_differs": ("qty", rules.EXACT, True)})


def diff_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {
        "account_id_differs": ("account_id", rules.EXACT, True), "branch_differs": ("branch", rules.EXACT, True)})


def diff_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {"is_reversal_differs": ("is_reversal", rules.EXACT, True)})


def diff_string_nocase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {
        "currency_differs": ("currency", rules.NOCASE, False), "memo_differs": ("memo", rules.NOCASE, False)})


def diff_null_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags_for(spark, tables_dir, {
        "currency_differs": ("currency", rules.NOCASE, True), "memo_differs": ("memo", rules.NOCASE, True)})


def diff_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paired cell where exactly one side is null, naming the null side."""
    cmp = ledger_comparison(spark, tables_dir)
    items = []
    for p in sorted(cmp.compared, key=lambda p: p.name):
        l, r = cmp.left(p.name), cmp.right(p.name)
        side = F.when(l.isNull() & r.isNotNull(), F.lit("left")).when(r.isNull() & l.isNotNull(), F.lit("right"))
        items.append(F.when(side.isNotNull(), F.struct(F.lit(p.name).alias("column_name"), side.alias("null_side"))))
    return (
        cmp.both().select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"),
                          F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_c"))
        .select(*KEYS, "occurrence", "_c.column_name", "_c.null_side")
    )


def compare_decimal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose fixed-point settled amounts differ numerically."""
    cmp = ledger_comparison(spark, tables_dir)
    l, r = cmp.left("settled_amount"), cmp.right("settled_amount")
    return cmp.both().where(~l.eqNullSafe(r)).select(
        *KEYS, F.col("occurrence").cast("int").alias("occurrence"),
        l.cast("decimal(18,4)").alias("left_amount"), r.cast("decimal(18,4)").alias("right_amount"))


def balance_bridge_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each account's total amount moved between the versions: rows removed, added, changed or moved."""
    return balance_bridge(ledger_alignment(spark, tables_dir), "account_id", "amount")


def project_keys(spark: SparkSession, tables_dir: str, spec: str = " journal_id , line_no") -> DataFrame:
    """Only the key columns named by a written key specification, for every left row."""
    from tallyspark.functions.keys import project_keys as project
    left, _ = read_ledgers(spark, tables_dir)
    return project(left, spec)


def schema_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two ledger schemas paired by name, with the type each pair is compared in."""
    left, right = read_ledgers(spark, tables_dir)
    return schema_comparison(spark, left.schema, right.schema)


def diff_columns_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two schemas paired by position and the rule the left type picks."""
    left, right = read_ledgers(spark, tables_dir)
    return positional_pairing(spark, left.schema, right.schema)


def mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each differing cell as a tilde-separated report line with the left key label."""
    cmp = ledger_comparison(spark, tables_dir)
    label = key_label([F.col(k) for k in KEYS])
    items = []
    for p in sorted(cmp.compared, key=lambda p: p.name):
        l, r = cmp.left(p.name), cmp.right(p.name)
        items.append(F.when(cmp.differs(p.name), F.struct(
            F.lit(p.name).alias("column_name"),
            mismatch_line(p, l, r, label, F.lit(1), cmp.options).alias("line"))))
    return (
        cmp.both().select(*KEYS, F.col("occurrence").cast("int").alias("occurrence"),
                          F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_c"))
        .select(*KEYS, "occurrence", "_c.column_name", "_c.line")
    )


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with more than one row on a side, with copies and distinct contents."""
    left, right = read_ledgers(spark, tables_dir)
    return keysets.duplicate_keys(left, KEYS, "left").unionByName(keysets.duplicate_keys(right, KEYS, "right"))


def null_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals holding rows with a null line_no, per side."""
    left, right = read_ledgers(spark, tables_dir)
    return keysets.null_key_rows(left, "journal_id", KEYS, "left").unionByName(
        keysets.null_key_rows(right, "journal_id", KEYS, "right"))


def key_uniqueness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the key identifies rows on each side."""
    left, right = read_ledgers(spark, tables_dir)
    return keysets.key_uniqueness(left, KEYS, "left").unionByName(keysets.key_uniqueness(right, KEYS, "right"))


def column_profile_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and range of every common column on both sides."""
    left, right = read_ledgers(spark, tables_dir)
    return profile.column_profiles(left, right)


# -- written reports --------------------------------------------------------

def compare_ledger_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed cells and one-sided rows in one table, read back from the written reports."""
    from tallyspark.plans.compare import write_comparison
    from tallyspark.workspace import new_work_path

    cmp = ledger_comparison(spark, tables_dir)
    paths = write_comparison(cmp, new_work_path(spark, "ledger-compare"), DATASET)
    none = F.lit(None).cast("string")
    cells = spark.read.parquet(paths["mismatches"]).select(
        F.lit("CELL").alias("kind"), *KEYS, "occurrence", "column_name", "left_value", "right_value")
    lo = spark.read.parquet(paths["left_only"]).select(
        F.lit("LEFT_ONLY").alias("kind"), *KEYS, "occurrence", none.alias("column_name"),
        none.alias("left_value"), none.alias("right_value"))
    ro = spark.read.parquet(paths["right_only"]).select(
        F.lit("RIGHT_ONLY").alias("kind"), *KEYS, "occurrence", none.alias("column_name"),
        none.alias("left_value"), none.alias("right_value"))
    return cells.unionByName(lo).unionByName(ro)


def compare_count_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal counts: differing cells of rows paired by sorted position; else one-sided keys; reports written."""
    from tallyspark.plans import compat

    left, right = read_ledgers(spark, tables_dir)
    out = new_work_path(spark, "ledger-count-gated")
    compat.write_count_gated(left, right, KEYS, out, DATASET)
    return spark.read.parquet(path_join(out, compat.FINDINGS)).drop("line")


def sink_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mismatch lines written as headerless text (only when there are any), read back."""
    from tallyspark.sinks.reports import path_join, read_lines_back, write_lines_if_any
    from tallyspark.workspace import new_work_path

    path = path_join(new_work_path(spark, "ledger-sink"), DATASET)
    write_lines_if_any(mismatch_lines(spark, tables_dir).select("line"), path)
    return read_lines_back(spark, path)


def sink_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both one-sided key reports written as pipe-joined lines (even when empty), read back."""
    from tallyspark.sinks.reports import LEFT_ONLY_REPORT, RIGHT_ONLY_REPORT, key_lines, path_join, read_lines_back, write_lines
    from tallyspark.workspace import new_work_path

    left, right = read_ledgers(spark, tables_dir)
    out = new_work_path(spark, "ledger-sink")
    result = None
    for report, a, b in ((LEFT_ONLY_REPORT, left, right), (RIGHT_ONLY_REPORT, right, left)):
        path = path_join(out, f"{DATASET}_{report}")
        write_lines(key_lines(keysets.keys_without_match(a, b, KEYS), KEYS), path)
        back = read_lines_back(spark, path).select(F.lit(report).alias("direction"), "line")
        result = back if result is None else result.unionByName(back)
    return result


# -- estimates and key discovery ---------------------------------------------

def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct keys per side."""
    from tallyspark.operators import approx

    left, right = read_ledgers(spark, tables_dir)
    return approx.distinct_key_estimate(left, KEYS, "left").unionByName(
        approx.distinct_key_estimate(right, KEYS, "right"))


def approx_key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys on either side and on both."""
    from tallyspark.operators import approx

    left, right = read_ledgers(spark, tables_dir)
    return approx.key_overlap_estimate(left, right, KEYS)


def approx_quantiles_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of qty, amount and fx_rate per side."""
    from tallyspark.operators import approx

    left, right = read_ledgers(spark, tables_dir)
    cols, qs = ["qty", "amount", "fx_rate"], [0.01, 0.25, 0.5, 0.75, 0.99]
    return approx.quantile_summary(left, cols, qs, "left").unionByName(
        approx.quantile_summary(right, cols, qs, "right"))


def sampled_mismatch_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Changed or unpaired left rows estimated from a 1% sample of left rows."""
    from tallyspark.operators import approx

    left, right = read_ledgers(spark, tables_dir)
    return approx.sampled_change_estimate(left, right, KEYS, fraction)


def discover_candidate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal sets of up to three scalar columns that identify rows on both sides."""
    from tallyspark.operators.candidate_keys import candidate_key_table, candidate_keys

    left, right = read_ledgers(spark, tables_dir)
    pairing = pair_by_name(left.schema, right.schema)
    scalar = [p for p in pairing.pairs if not isinstance(p.compare_type, (T.ArrayType, T.StructType, T.MapType))]
    names = [p.name for p in scalar]
    lw, rw = (df.withColumns({p.name: F.col(p.name).cast(p.compare_type) for p in scalar}) for df in (left, right))
    return candidate_key_table(spark, candidate_keys(lw, rw, names))


def fuzzy_pair_unkeyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows paired without trusting the key: equal rows first, then rows differing in one cell; differences listed."""
    from tallyspark.operators.fuzzy import fuzzy_pairs

    left, right = read_ledgers(spark, tables_dir)
    return fuzzy_pairs(left, right, KEYS)
