"""How totals moved from one version of a ledger to the next, account by account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.rules import rounded_decimal
from tallyspark.operators.align import KeyAlignment

TOO_LARGE = 1e20
STEPS = ["opening", "removed", "moved_out", "changed", "moved_in", "added", "closing"]


def _counts(amount: Column) -> Column:
    """Whether an amount is a finite number below the limit."""
    return F.coalesce(~F.isnan(amount) & (F.abs(amount) < F.lit(TOO_LARGE)), F.lit(False))


def balance_bridge(alignment: KeyAlignment, account: str, amount: str) -> DataFrame:
    """Per account: ``opening`` and ``closing`` totals and the movements between them.

    ``opening + removed + moved_out + changed + moved_in + added = closing`` holds exactly, as
    amounts are rounded to cents before they are summed as decimals.  A pair whose account
    changed leaves one account (``moved_out``) and enters another (``moved_in``).  Amounts that
    are null, not finite or of at least 10^20 count as 0; ``uncounted_rows`` says how many.
    """
    l_in, r_in = F.col("_l").isNotNull(), F.col("_r").isNotNull()
    stays = l_in & r_in & F.col(f"_l.{account}").eqNullSafe(F.col(f"_r.{account}"))

    def value(side: str) -> Column:
        cents = rounded_decimal(F.col(f"{side}.{amount}")).cast("decimal(28,2)")
        return F.when(_counts(F.col(f"{side}.{amount}")), cents).otherwise(F.lit(0).cast("decimal(28,2)"))

    def entry(side: str, **steps: Column) -> Column:
        zero = F.lit(0).cast("decimal(28,2)")
        amounts = [steps.get(step, zero).cast("decimal(28,2)").alias(step) for step in STEPS]
        return F.struct(F.col(f"{side}.{account}").alias(account), *amounts, (~_counts(F.col(f"{side}.{amount}"))).cast("int").alias("uncounted"))

    def only(condition: Column, amount_: Column) -> Column:
        return F.when(condition, amount_).otherwise(F.lit(0))

    old, new = value("_old"), value("_new")
    rows = alignment.paired.select(stays.alias("_stays"), F.col("_l").alias("_old"), F.col("_r").alias("_new"))
    gone, came, stayed = F.col("_new").isNull(), F.col("_old").isNull(), F.col("_stays")
    leaving = entry("_old", opening=old, removed=only(gone, -old), moved_out=only(~gone & ~stayed, -old), changed=only(stayed, -old))
    arriving = entry("_new", closing=new, added=only(came, new), moved_in=only(~came & ~stayed, new), changed=only(stayed, new))
    entries = rows.select(F.explode(F.when(gone, F.array(leaving)).when(came, F.array(arriving)).otherwise(F.array(leaving, arriving))).alias("e"))
    sums = [F.sum(f"e.{step}").cast("decimal(38,2)").alias(step) for step in STEPS]
    return entries.groupBy(F.col(f"e.{account}").alias(account)).agg(*sums, F.sum("e.uncounted").cast("bigint").alias("uncounted_rows"))
