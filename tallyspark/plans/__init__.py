"""Whole comparison runs built from the operators: per dataset, count-gated and manifest batches."""
