"""Plan shape: no Python in the hot path, one exchange per side for key alignment, pushed-down scans."""

from tallyspark.jobs import ledger


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_diff_cells_runs_without_python(spark, sf001):
    plan = _plan(ledger.diff_cells(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_key_alignment_shuffles_once(spark, sf001):
    df = ledger.ledger_alignment(spark, sf001).paired
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_key_reports_read_only_key_columns(spark, sf001):
    plan = _plan(ledger.keys_missing_in_right(spark, sf001))
    assert "ReadSchema: struct<journal_id:bigint,line_no:int>" in plan


def test_row_numbering_never_uses_a_single_partition(spark, sf001):
    for df in (ledger.row_ordinal(spark, sf001), ledger.align_by_position_report(spark, sf001)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
