"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.workspace import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link, with the smallest id it can reach.

    ``links`` has columns ``a`` and ``b``.  In every round nodes are ordered, those
    with the most links first and ties at random.  Each moves to its first
    neighbour if that comes before itself, and the links are contracted to the
    nodes that stay.  The number of
    nodes falls by a constant factor, also along chains.  Rounds are written to
    the checkpoint folder; nothing is collected but whether links remain.
    """
    labels = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id"))
    edges, seed = reliable(_canonical(links)), 0
    while edges.take(1):
        seed += 1
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        degree = both.groupBy("a").agg((-F.count("*")).alias("links"))
        ranked = both.join(degree, "a").select(F.col("b").alias("at"), F.struct("links", F.xxhash64("a", F.lit(seed)).alias("place"), F.col("a").alias("node")).alias("near"))
        own = degree.select(F.col("a").alias("at"), F.struct("links", F.xxhash64("a", F.lit(seed)).alias("place"), F.col("a").alias("node")).alias("near"))
        first = ranked.union(own).groupBy("at").agg(F.min("near").alias("first"))
        moves = reliable(first.where("first.node != at").select(F.col("at").alias("a"), F.col("first.node").alias("to")))
        onward = moves.select(F.col("a").alias("to"), F.col("to").alias("next"))
        moves = moves.join(onward, "to", "left").select("a", F.coalesce("next", "to").alias("to"))
        labels = reliable(_moved(labels, moves, "root"))
        edges = reliable(_canonical(_moved(_moved(edges, moves, "a"), moves, "b")))
    least = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(least, "root").select("id", "component")


def _moved(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    moved = rows.join(moves.withColumnRenamed("a", column), column, "left")
    return moved.withColumn(column, F.coalesce("to", column)).drop("to")


def _canonical(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
