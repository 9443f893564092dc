"""Column names, and written key specifications such as ``"sku, site"``."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """``name`` as Spark reads a whole column name, even if it holds dots or backquotes."""
    return "`" + name.replace("`", "``") + "`"


def parse_key_spec(spec: str, trim: bool = True) -> list[str]:
    """Split a comma-separated key list; names are trimmed unless ``trim`` is false."""
    names = spec.split(",")
    return [n.strip() for n in names] if trim else names


def resolve_keys(columns: list[str], spec: str, trim: bool = True) -> list[str]:
    """The key names of ``spec``, checked against ``columns`` (exact match).

    An empty or unknown name is an error, never an empty result.
    """
    names = parse_key_spec(spec, trim)
    bad = [n for n in names if n == "" or n not in columns]
    if bad:
        raise ValueError(f"key names not found: {bad!r} in {spec!r}")
    return names


def project_keys(df: DataFrame, spec: str) -> DataFrame:
    """Only the key columns of every row, in the order the specification names them."""
    return df.select(*map(quoted, resolve_keys(df.columns, spec)))
