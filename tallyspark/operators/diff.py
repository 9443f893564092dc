"""Cell-level comparison of key-paired rows.

:class:`Comparison` wraps a :class:`~tallyspark.operators.align.KeyAlignment`
and derives every report from it with column expressions only: per-cell
flags, the long list of differing cells, changed rows, one-sided rows and
the summary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.keys import quoted
from tallyspark.operators.cells import cell_array, differs, explode_cells
from tallyspark.operators.align import KeyAlignment
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions

STATUS_ORDER = ["ERROR", "COUNT_MISMATCH", "KEY_MISMATCH", "SCHEMA_MISMATCH", "CELL_MISMATCH", "MATCH"]


class Comparison:
    """Reports of one key-aligned comparison."""

    def __init__(self, alignment: KeyAlignment, options: CompareOptions = DEFAULT_OPTIONS):
        self.alignment = alignment
        self.options = options
        self.keys = alignment.keys
        self.key_columns = [quoted(k) for k in alignment.keys]
        self.compared = alignment.compared

    # -- cell expressions -------------------------------------------------
    def left(self, name: str) -> Column:
        return F.col("_l")[name]

    def right(self, name: str) -> Column:
        return F.col("_r")[name]

    def differs(self, name: str) -> Column:
        pair = next(p for p in self.compared if p.name == name)
        return differs(pair, self.left(name), self.right(name), self.options)

    def _changed_names(self) -> Column:
        names = sorted(p.name for p in self.compared)
        return F.array_remove(F.array(F.lit(""), *[F.when(self.differs(n), F.lit(n)).otherwise(F.lit("")) for n in names]), "")

    # -- row sets ---------------------------------------------------------
    @property
    def paired(self) -> DataFrame:
        return self.alignment.paired

    def both(self) -> DataFrame:
        """Pairs with a row on each side."""
        return self.paired.where(F.col("_l").isNotNull() & F.col("_r").isNotNull())

    def flagged(self) -> DataFrame:
        """Every pair and lone row, with ``_changed``: the sorted names of differing cells (pairs only)."""
        both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
        return self.paired.withColumn(
            "_changed", F.when(both, self._changed_names()).otherwise(F.array().cast("array<string>"))
        )

    def changed_rows(self) -> DataFrame:
        """Pairs with at least one differing cell: key, occurrence, changed_columns, changed_count."""
        return (
            self.both().withColumn("changed_columns", self._changed_names())
            .where(F.size("changed_columns") > 0)
            .select(*self.key_columns, "occurrence", "changed_columns",
                    F.size("changed_columns").cast("int").alias("changed_count"))
        )

    def left_only(self) -> DataFrame:
        return self.paired.where(F.col("_r").isNull())

    def right_only(self) -> DataFrame:
        return self.paired.where(F.col("_l").isNull())

    def cell_structs(self) -> Column:
        """Array of (column_name, left_value, right_value) for the cells of a pair, null where they do not differ."""
        return cell_array(sorted(self.compared, key=lambda p: p.name), self.options)

    def cells(self, extra: dict[str, Column] | None = None) -> DataFrame:
        """One row per differing cell: key, occurrence, any ``extra`` columns, column_name, left_value, right_value."""
        extra = extra or {}
        kept = [*self.key_columns, F.col("occurrence").cast("int").alias("occurrence"), *[c.alias(n) for n, c in extra.items()]]
        return explode_cells(self.both(), kept, self.cell_structs()).select(*self.key_columns, "occurrence", *map(quoted, extra), "_c.*")

    def report_rows(self) -> DataFrame:
        """Every finding in one table: ``kind`` CELL, LEFT_ONLY or RIGHT_ONLY, key, occurrence, cell values.

        One-sided rows carry null column_name and values.  Built in a single
        pass over the pairs, so the alignment is computed once.
        """
        l_in, r_in = F.col("_l").isNotNull(), F.col("_r").isNotNull()
        kind = F.when(l_in & r_in, "CELL").when(l_in, "LEFT_ONLY").otherwise("RIGHT_ONLY").alias("kind")
        none = F.lit(None).cast("string")
        no_cell = F.array(F.struct(none.alias("column_name"), none.alias("left_value"), none.alias("right_value")))
        kept = [kind, *self.key_columns, F.col("occurrence").cast("int").alias("occurrence")]
        findings = explode_cells(self.paired, kept, F.when(l_in & r_in, self.cell_structs()).otherwise(no_cell))
        return findings.select("kind", *self.key_columns, "occurrence", "_c.*")

    # -- summary ----------------------------------------------------------
    def counts(self) -> DataFrame:
        """One row: left_rows, right_rows, left_only_rows, right_only_rows, mismatched_rows, mismatched_cells."""
        f = self.flagged()
        l_in, r_in = F.col("_l").isNotNull(), F.col("_r").isNotNull()
        n = F.size("_changed")
        return f.agg(
            F.count_if(l_in).alias("left_rows"),
            F.count_if(r_in).alias("right_rows"),
            F.count_if(l_in & ~r_in).alias("left_only_rows"),
            F.count_if(r_in & ~l_in).alias("right_only_rows"),
            F.count_if(n > 0).alias("mismatched_rows"),
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("mismatched_cells"),
        )

    def summary(self, dataset: str) -> DataFrame:
        """The verdict row: dataset, status, the six counts and detail (columns on one side only)."""
        one_sided = sorted(self.alignment.pairing.left_only + self.alignment.pairing.right_only)
        detail = ",".join(one_sided) if one_sided else None
        return summary_from_counts(self.counts(), dataset, bool(one_sided), detail)


def summary_from_counts(counts: DataFrame, dataset: str, schema_mismatch: bool,
                        detail: str | None) -> DataFrame:
    status = (
        F.when(F.col("left_rows") != F.col("right_rows"), F.lit("COUNT_MISMATCH"))
        .when((F.col("left_only_rows") + F.col("right_only_rows")) > 0, F.lit("KEY_MISMATCH"))
        .when(F.lit(schema_mismatch), F.lit("SCHEMA_MISMATCH"))
        .when(F.col("mismatched_cells") > 0, F.lit("CELL_MISMATCH"))
        .otherwise(F.lit("MATCH"))
    )
    return counts.select(
        F.lit(dataset).alias("dataset"), status.alias("status"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ["left_rows", "right_rows", "left_only_rows", "right_only_rows", "mismatched_rows", "mismatched_cells"]],
        F.lit(detail).cast(T.StringType()).alias("detail"),
    )
