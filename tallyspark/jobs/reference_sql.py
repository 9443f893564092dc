"""Reference SQL for reports whose result plain SQL can state exactly.

Each ``sql/<report>.sql`` file computes the same rows as the job of that
name over tables registered under their own names (``ledger_left``,
``ledger_right``, ``file_lines``, …).  The test suite runs them in DuckDB
and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    folder = resources.files("tallyspark.jobs") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
