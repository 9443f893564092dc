"""tallyspark: a Spark-native engine that shows how two versions of a large dataset differ.

Given two DataFrames, or two folders of delimited files and a manifest of
datasets and keys, it checks row counts, lists keys found on one side only
and reports every changed cell under type-aware rules (two-decimal money
tolerance, same-day timestamps, case-insensitive text, null handling).
"""

from tallyspark.options import CompareOptions
from tallyspark.plans.compare import compare, misaligned_positions, one_sided_keys

__all__ = ["CompareOptions", "compare", "misaligned_positions", "one_sided_keys"]
