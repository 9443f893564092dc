"""Reconciling two versions one delivery at a time.

Each delivery adds whole key groups (for a ledger, whole journals) to both
sides, so comparing a delivery's rows alone gives exactly that delivery's
share of the full comparison.  A delivery's findings are written first and
its done-marker last; a delivery whose marker exists is skipped, and one
interrupted before its marker is compared again and its findings
overwritten.  The accumulated report is the union of the findings of the
deliveries marked done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyspark.plans.compare import compare
from tallyspark.sinks.reports import committed, path_join

FINDINGS, DONE = "findings", "_done"


def reconcile_delivery(spark: SparkSession, left_part: DataFrame, right_part: DataFrame, delivery: str,
                       keys: list[str], out_root: str) -> bool:
    """Compare one delivery and append its findings; returns False when it was already done."""
    marker = path_join(out_root, f"{DONE}/delivery={delivery}")
    if committed(spark, marker):
        return False
    rows = compare(left_part, right_part, keys).report_rows()
    rows.write.mode("overwrite").parquet(path_join(out_root, f"{FINDINGS}/delivery={delivery}"))
    spark.createDataFrame([(delivery,)], "done string").write.mode("overwrite").parquet(marker)
    return True


def accumulated(spark: SparkSession, out_root: str) -> DataFrame:
    """Findings of every delivery marked done."""
    try:
        done = spark.read.parquet(path_join(out_root, DONE)).select(F.col("delivery").cast("string"))
        found = spark.read.parquet(path_join(out_root, FINDINGS)).withColumn("delivery", F.col("delivery").cast("string"))
    except AnalysisException:
        return None
    return found.join(done.distinct(), "delivery", "left_semi").drop("delivery")
