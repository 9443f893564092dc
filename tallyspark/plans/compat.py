"""The count-gated, position-paired comparison, kept for continuity with older runs.

Per dataset: if both sides have the same row count, rows pair by their
position after sorting each side by the key, and every column compares by
position under the rule the left column's type selects; each differing
cell becomes one ``column~key~1~right~left`` line.  If the counts differ, no
cell is compared; instead the keys found on one side only are listed in
both directions (plain equality, so a null key part never matches).

This mode hides changed cells whenever a row is added or removed and
misaligns every row between an insert and a delete; the key-aligned
comparison in :mod:`tallyspark.plans.manifest_batch` reports both.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import rules
from tallyspark.functions.keys import parse_key_spec
from tallyspark.functions.render import key_label, render
from tallyspark.operators.cells import differs, explode_cells, mismatch_line
from tallyspark.operators.keysets import keys_without_match
from tallyspark.operators.ordinal import global_ordinal
from tallyspark.operators.schema import ColumnPair, cast_for_compare, compare_type, pair_by_name
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.sinks.reports import (
    LEFT_ONLY_REPORT, MISMATCHES, RIGHT_ONLY_REPORT, key_lines, path_join, read_lines_back, report_folder, write_lines,
    write_lines_if_any, write_parquet,
)
from tallyspark.sources.delimited import DatasetSpec, cast_text, infer_types, open_side
from tallyspark.sources.manifest import scan_manifest

logger = logging.getLogger(__name__)

FINDINGS = "_findings"


def _count(df: DataFrame) -> int:
    return int(df.count())


def position_pairs(left: DataFrame, right: DataFrame, keys: list[str], ties: list[str]) -> DataFrame:
    """Rows of both sides paired by position after sorting by ``keys`` then ``ties`` (nulls first)."""
    def numbered(df: DataFrame, tie_cols: list[str]) -> DataFrame:
        order = [F.col(c).asc_nulls_first() for c in keys + [t for t in tie_cols if t in df.columns]]
        return global_ordinal(df, order)

    lo = numbered(left, ties).select("row_index", F.struct(*left.columns).alias("_l"))
    ro = numbered(right, ties).select("row_index", F.struct(*right.columns).alias("_r"))
    return lo.join(ro, "row_index")


def compare_count_gated(left: DataFrame, right: DataFrame, keys: list[str],
                        options: CompareOptions = DEFAULT_OPTIONS, counts: tuple[int, int] | None = None) -> DataFrame:
    """kind CELL rows when counts are equal (pairs by sorted position), else LEFT_ONLY / RIGHT_ONLY keys.

    ``line`` holds each differing cell as a line of the mismatch report.  ``counts``
    are the row counts of both sides, if the caller knows them.
    """
    n_left, n_right = counts or (_count(left), _count(right))
    if n_left == n_right:
        pairing = pair_by_name(left.schema, right.schema)
        ties = [p.name for p in pairing.pairs if p.name not in keys]
        sides = [df.select(*[cast_for_compare(F.col(p.name), df.schema[p.name].dataType, p.compare_type).alias(p.name) for p in pairing.pairs]) for df in (left, right)]
        label, items = key_label([F.col(f"_l.{k}") for k in keys]), []
        for p in sorted(pairing.pairs, key=lambda p: p.name):
            l, r = F.col(f"_l.{p.name}"), F.col(f"_r.{p.name}")
            values = [render(x, p.compare_type, options.scale).alias(name) for x, name in ((l, "left_value"), (r, "right_value"))]
            line = mismatch_line(p, l, r, label, F.lit(1), options).alias("line")
            items.append(F.when(differs(p, l, r, options), F.struct(F.lit(p.name).alias("column_name"), *values, line)))
        kept = [F.lit("CELL").alias("kind"), *[F.col(f"_l.{k}").alias(k) for k in keys]]
        return explode_cells(position_pairs(*sides, keys, ties), kept, F.array(*items)).select("kind", *keys, "_c.*")
    none = [F.lit(None).cast("string").alias(name) for name in ("column_name", "left_value", "right_value", "line")]
    lo = keys_without_match(left, right, keys, n_left + n_right).select(F.lit("LEFT_ONLY").alias("kind"), *keys, *none)
    ro = keys_without_match(right, left, keys, n_left + n_right).select(F.lit("RIGHT_ONLY").alias("kind"), *keys, *none)
    return lo.unionByName(ro)


def write_count_gated(left: DataFrame, right: DataFrame, keys: list[str], out_root: str, name: str,
                      options: CompareOptions = DEFAULT_OPTIONS, mode: str = "errorifexists") -> list[str]:
    """Write the count-gated reports of one dataset; returns the report names written.

    The findings are computed once, into ``<out_root>/_findings``; the text reports are made from them.
    """
    path, counts = path_join(out_root, FINDINGS), (_count(left), _count(right))
    write_parquet(compare_count_gated(left, right, keys, options, counts), path, mode)
    findings = left.sparkSession.read.parquet(path)
    if counts[0] == counts[1]:
        written = write_lines_if_any(findings.select("line"), path_join(out_root, report_folder(name, MISMATCHES)), mode)
        return [MISMATCHES] if written else []
    for report, kind in ((LEFT_ONLY_REPORT, "LEFT_ONLY"), (RIGHT_ONLY_REPORT, "RIGHT_ONLY")):
        write_lines(key_lines(findings.where(F.col("kind") == kind), keys), path_join(out_root, report_folder(name, report)), mode)
    return [LEFT_ONLY_REPORT, RIGHT_ONLY_REPORT]


def _positional_lines(pairs: DataFrame, columns: list[tuple], keys: list[str], options: CompareOptions,
                      texts: dict[int, tuple[str, str]] | None = None) -> DataFrame:
    """One mismatch line per differing cell; ``columns`` are (left name, left type, right name, right type) by position."""
    label = key_label([F.col(f"_l.{k}") for k in keys])
    items = []
    for i, (lname, ltype, rname, rtype) in enumerate(columns):
        if ltype == rtype:
            rule = rules.positional_rule_for(ltype)
            l, r, dtype = F.col(f"_l.{lname}"), F.col(f"_r.{rname}"), ltype
        else:
            rule, dtype = rules.NOCASE, T.StringType()
            if texts and i in texts:
                l, r = F.col(f"_l.{texts[i][0]}"), F.col(f"_r.{texts[i][1]}")
            else:
                l, r = F.col(f"_l.{lname}").cast("string"), F.col(f"_r.{rname}").cast("string")
        if rule == rules.SKIPPED:
            continue
        pair = ColumnPair(lname, dtype, dtype, dtype, rule)
        d = rules.differs(rule, l, r, dtype, scale=options.scale, tolerance=options.tolerance, null_token=True)
        items.append(F.when(d, mismatch_line(pair, l, r, label, F.lit(1), options)))
    if not items:
        return pairs.sparkSession.createDataFrame([], "line string")
    return explode_cells(pairs, [], F.array(*items)).select(F.col("_c").alias("line"))


def _typed_with_text(side, types: list[T.DataType]) -> DataFrame:
    cols = []
    for i, (n, t) in enumerate(zip(side.names, types)):
        cols.append(cast_text(F.col("_f")[i], t).alias(n))
        cols.append(F.col("_f")[i].alias(f"_t{i}"))
    return side.good.select(*cols)


def _shared_columns(side, types: list[T.DataType], other, other_types: list[T.DataType]) -> dict[str, Column]:
    """The side's columns that the other side has too, in a type that sorts and joins alike on both."""
    theirs = dict(zip(other.names, other_types))
    out = {}
    for i, (name, own) in enumerate(zip(side.names, types)):
        if name in theirs:
            shared = compare_type(own, theirs[name])
            as_shared = F.col(f"_t{i}") if isinstance(shared, T.StringType) else F.col(name).cast(shared)
            out[name] = F.col(name) if shared == own else as_shared
    return out


def _write_entry(lines: DataFrame, spec: DatasetSpec, keys: list[str], out_root: str, name: str, left: str, right: str,
                 options: CompareOptions, mode: str) -> list[tuple[str, str]]:
    """Write one entry's reports under ``name``; returns (report, path) of each."""
    ls, rs = open_side(lines, left, spec), open_side(lines, right, spec)
    if not (ls.present and rs.present) or any(k not in ls.names or k not in rs.names for k in keys):
        return []
    lt, rt = infer_types(ls), infer_types(rs)
    ltab, rtab = _typed_with_text(ls, lt), _typed_with_text(rs, rt)
    lcols, rcols = _shared_columns(ls, lt, rs, rt), _shared_columns(rs, rt, ls, lt)
    n_left, n_right = _count(ltab), _count(rtab)
    if n_left == n_right:
        order = keys + [n for n in lcols if n not in keys]
        lo = global_ordinal(ltab, [lcols[c].asc_nulls_first() for c in order])
        ro = global_ordinal(rtab, [rcols[c].asc_nulls_first() for c in order])
        pairs = lo.select("row_index", F.struct(*ltab.columns).alias("_l")).join(
            ro.select("row_index", F.struct(*rtab.columns).alias("_r")), "row_index")
        width = min(len(ls.names), len(rs.names))
        columns = [(ls.names[i], lt[i], rs.names[i], rt[i]) for i in range(width)]
        texts = {i: (f"_t{i}", f"_t{i}") for i in range(width)}
        path = path_join(out_root, name)
        found = write_lines_if_any(_positional_lines(pairs, columns, keys, options, texts), path, mode)
        return [(MISMATCHES, path)] if found else []
    lkeys, rkeys = (tab.select(*[cols[k].alias(k) for k in keys]) for tab, cols in ((ltab, lcols), (rtab, rcols)))
    written = []
    for report, a, b in ((LEFT_ONLY_REPORT, lkeys, rkeys), (RIGHT_ONLY_REPORT, rkeys, lkeys)):
        path = path_join(out_root, report_folder(name, report))
        write_lines(key_lines(keys_without_match(a, b, keys, n_left + n_right), keys), path, mode)
        written.append((report, path))
    return written


def compare_manifest_compat(spark: SparkSession, lines: DataFrame, manifest_lines: DataFrame, out_root: str,
                            left: str = "left", right: str = "right",
                            options: CompareOptions = DEFAULT_OPTIONS, mode: str = "errorifexists") -> DataFrame:
    """Run the manifest count-gated and position-paired; return every written report line.

    Entries whose dataset is missing on a root or whose key names (used as
    written, untrimmed) do not resolve write nothing; a repeated entry writes
    nothing new.  An entry that fails is logged, and the batch continues.  A
    dataset listed again under another key writes to ``<dataset>__line<n>``, n being its manifest line.
    """
    entries = scan_manifest(manifest_lines).orderBy("line_no").collect()
    seen = set()
    named = set()
    outputs = []
    for e in entries:
        ident = (e["primary_key"], e["dataset"], e["delimiter"], e["has_header"])
        if ident in seen or e["dataset"] is None or e["primary_key"] is None:
            continue
        seen.add(ident)
        spec = DatasetSpec(e["dataset"], e["delimiter"], bool(e["has_header"]))
        keys = parse_key_spec(e["primary_key"], trim=False)
        name = f"{spec.dataset}__line{e['line_no']}" if spec.dataset in named else spec.dataset
        named.add(spec.dataset)
        try:
            written = _write_entry(lines, spec, keys, out_root, name, left, right, options, mode)
        except Exception:
            logger.exception("Manifest line %s (%s) failed", e["line_no"], spec.dataset)
            continue
        outputs += [(spec.dataset, report, path) for report, path in written]
    result = spark.createDataFrame([], "dataset string, report string, line string")
    for name, report, path in outputs:
        result = result.unionByName(read_lines_back(spark, path).select(
            F.lit(name).alias("dataset"), F.lit(report).alias("report"), "line"))
    return result
