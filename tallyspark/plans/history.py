"""What became of a table over many versions: dated rows, guarded releases, findings by run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.align import align_by_key
from tallyspark.operators.diff import Comparison
from tallyspark.operators.schema import pair_by_name
from tallyspark.options import DEFAULT_OPTIONS, CompareOptions
from tallyspark.plans.compare import compare
from tallyspark.versions import VersionedTable, numbered

VALIDITY = ["valid_from", "valid_to"]
CHECKS = "check_name string, value double, limit_value double, passed boolean"


# -- dated history ----------------------------------------------------------
def load_version(history: VersionedTable, rows: DataFrame, keys: list[str], date: dt.date, options: CompareOptions = DEFAULT_OPTIONS) -> bool:
    """Add the table as it stood on ``date`` to its history; False if that date is loaded already.

    Rows in force pair with the new ones by key.  A pair without a differing cell
    stays in force as it is; one with a differing cell is closed and a new row opened;
    rows without a partner are closed or opened.  Only rows in force are written
    again; each closed row lies in the version that closed it.
    """
    day = date.isoformat()
    if day in history.versions():
        return False
    today, never = F.lit(date), F.lit(None).cast("date")
    if history.latest() is None:
        return history.add(rows.withColumns({"valid_from": today, "valid_to": never, "closed": F.lit(0)}), day, ("closed",))
    in_force = history.read().where("closed = 0").drop("valid_to", "closed")
    columns = [c for c in in_force.columns if c != "valid_from"]
    pairing = pair_by_name(in_force.drop("valid_from").schema, rows.schema)
    if pairing.left_only:
        raise ValueError(f"columns missing in the new version: {pairing.left_only}")
    new = rows.withColumn("valid_from", today)
    cmp = Comparison(align_by_key(in_force, new, keys, options, pairing=pairing, carried=["valid_from"]), options)

    def row(side: str, valid_to):
        others = [F.col(f"{side}.{c}").alias(c) for c in columns if c not in keys]
        return F.struct(*others, F.col(f"{side}.valid_from").alias("valid_from"), valid_to.alias("valid_to"))

    kept, closed, opened = row("_l", never), row("_l", today), row("_r", never)
    after = (
        F.when(F.col("_r").isNull(), F.array(closed)).when(F.col("_l").isNull(), F.array(opened))
        .when(F.size("_changed") > 0, F.array(closed, opened)).otherwise(F.array(kept))
    )
    dated = cmp.flagged().select(*keys, F.explode(after).alias("row")).select(*keys, "row.*")
    return history.add(dated.select(*columns, *VALIDITY, F.col("valid_to").isNotNull().cast("int").alias("closed")), day, ("closed",))


def read_history(history: VersionedTable) -> DataFrame:
    """Every row ever opened, with ``valid_from`` and ``valid_to`` (null while in force)."""
    *earlier, last = history.versions()
    rows = history.read(last)
    for version in earlier:
        rows = rows.unionByName(history.read(version).where("closed = 1"))
    return rows.drop("closed")


def as_of(history: VersionedTable, date: dt.date) -> DataFrame:
    """The table as it stood on ``date``."""
    return read_history(history).where((F.col("valid_from") <= F.lit(date)) & (F.coalesce("valid_to", F.lit(dt.date.max)) > F.lit(date))).drop(*VALIDITY)


# -- guarded release --------------------------------------------------------
def release_checks(current: DataFrame, candidate: DataFrame, keys: list[str], row_limit: float = 0.05, cell_limit: float = 0.02,
                   options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """How far ``candidate`` is from ``current``, as shares of rows and of pairs, each against its limit."""
    cmp = compare(current, candidate, keys, options)
    l_in, r_in = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    names = [p.name for p in cmp.compared]
    counts = cmp.paired.agg(
        F.count_if(l_in), F.count_if(r_in), F.count_if(l_in & r_in), *[F.count_if(l_in & r_in & cmp.differs(name)) for name in names]
    ).first()
    left, right, pairs, *changed = counts
    shares = [("left_only", left - pairs, left, row_limit), ("right_only", right - pairs, right, row_limit)]
    shares += [(f"changed_{name}", n, pairs, cell_limit) for name, n in zip(names, changed)]
    values = [(name, n / of if of else 0.0, limit) for name, n, of, limit in shares]
    return current.sparkSession.createDataFrame([(name, value, limit, value <= limit) for name, value, limit in values], CHECKS)


def publish_if_within_limits(table: VersionedTable, outcomes: VersionedTable, candidate: DataFrame, keys: list[str],
                             row_limit: float = 0.05, cell_limit: float = 0.02, options: CompareOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Put ``candidate`` into use as the next version of ``table`` if every check passes; the checks.

    The checks of every run are recorded in ``outcomes`` before the table changes.
    After a failed check or a stopped run the version in use stays.
    """
    checks = release_checks(table.read(), candidate, keys, row_limit, cell_limit, options)
    run = numbered(1 + int(outcomes.latest() or 0))
    outcomes.add(checks, run)
    checks = outcomes.read(run)
    if checks.where(~F.col("passed")).isEmpty():
        table.add(candidate, numbered(1 + int(table.latest())))
    return checks


# -- findings over runs -----------------------------------------------------
def record_findings(table: VersionedTable, run: int, findings: DataFrame, identity: list[str]) -> bool:
    """Bring the findings of one comparison run up to date with those of the run before; False if recorded already.

    ``findings`` are rows of :meth:`~tallyspark.operators.diff.Comparison.report_rows`;
    ``identity`` names the columns that tell one from another, null equal to null.
    ``state`` becomes NEW, PERSISTING, CHANGED (other values than before) or RESOLVED
    (not found again); a resolved finding is left out from the next run on.
    """
    name = numbered(run)
    if name in table.versions():
        return False
    values = F.struct("left_value", "right_value")
    both = findings.select(*identity, values.alias("now"), F.lit(None).cast("struct<left_value:string,right_value:string>").alias("before"))
    if table.latest() is not None:
        known = table.read().where("state <> 'RESOLVED'")
        both = both.unionByName(known.select(*identity, F.lit(None).cast(both.schema["now"].dataType).alias("now"), values.alias("before")))
    latest = both.groupBy(*identity).agg(F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))
    state = (
        F.when(F.col("before").isNull(), "NEW").when(F.col("now").isNull(), "RESOLVED")
        .when(F.col("now").eqNullSafe(F.col("before")), "PERSISTING").otherwise("CHANGED")
    )
    shown = F.coalesce("now", "before")
    return table.add(latest.select(*identity, state.alias("state"), shown["left_value"].alias("left_value"), shown["right_value"].alias("right_value")), name)
