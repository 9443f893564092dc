"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept and returns documents again,
so stages can be written, inspected and rerun one at a time:

1. quality: documents that the line classifier rejects go;
2. near duplicates: one document of each group stays;
3. repeated strings: bytes of 100-byte strings that occurred earlier go;
4. benchmark items: documents that hold a test item go;
5. mix: documents are taken as often as their source's target asks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import contained_items
from tallyspark.llm.line_quality import quality_scores
from tallyspark.llm.mixing import mix_sources, taken_rows
from tallyspark.llm.near_dedup import near_duplicate_groups
from tallyspark.llm.suffix_dedup import remove_earlier_strings
from tallyspark.workspace import new_work_path, reliable

SOURCE_WEIGHTS = [3, 1, 2]
NEAR_PERCENT = 80  # similarity from which documents are near duplicates
REPLACEMENT, MARK = "\ufffd", "\x1a"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are judged as one empty line."""
    rows = _keyed(docs)
    scores = quality_scores(_by_key(rows), spark.read.parquet(f"{sf_dir}/labels.parquet"), spark.read.parquet(f"{sf_dir}/documents.parquet"))
    accepted = scores.where("predicted = 1").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(accepted, "row", "left_semi").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``; null and empty texts stay."""
    rows = _distinct(docs)
    groups = near_duplicate_groups(_by_key(rows), NEAR_PERCENT).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings that occurred earlier; characters cut in half go too, null texts stay null."""
    rest = F.struct(*(_column(name) for name in docs.columns if name not in ("text", "n_chars"))).alias("rest")
    rows = docs.select("doc_id", "text", F.struct(rest, "n_chars", F.col("text").isNotNull().alias("has_text")).alias("row"))
    kept, whole, cut = remove_earlier_strings(rows, carried="row"), F.col("kept").cast("string"), F.col("n_removed") > 0
    text = F.when(F.col("row.has_text"), F.when(cut, _without_halves(whole)).otherwise(whole))
    n_chars = F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    kept = kept.withColumn("text", text).select("row.rest.*", "text", n_chars.alias("n_chars"))
    return kept.select(*map(_column, docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    rows = _keyed(docs)
    found = contained_items(_by_key(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions their sources should have: some are repeated, some left out.

    Null and empty texts have no words, so how often they are taken does not matter to the proportions.
    """
    rows = _distinct(docs)
    sized = rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")
    return taken_rows(rows.select(F.col("row").alias("doc_id"), "doc"), mix_sources(sized, SOURCE_WEIGHTS)).select("doc.*")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_copies),
    ("repeated_strings", without_repeated_strings),
    ("benchmark_items", without_benchmark_items),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _column(name: str) -> Column:
    return F.col(f"`{name}`")


def _keyed(docs: DataFrame) -> DataFrame:
    """Every document whole as ``doc``, with a key ``row`` of id and text, as different texts may share a ``doc_id``.

    Kept together like this, columns of any name pass the stages.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*map(_column, docs.columns)).alias("doc"))


def _by_key(rows: DataFrame) -> DataFrame:
    """Keyed rows as ``doc_id, text``, with the key in place of the ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _distinct(docs: DataFrame) -> DataFrame:
    """Keyed rows, one for each ``doc_id`` and text; only repeated rows are shuffled."""
    rows = _keyed(docs)
    repeated = reliable(rows.groupBy("row").count().where("count > 1").select("row"))
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, "row", "left_anti").unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))


def _without_halves(text: Column) -> Column:
    """Valid text without the characters that a cut broke; replacement characters that the text had itself stay."""

    def each(column: Column, *pairs: tuple[str, str]) -> Column:
        for old, new in pairs:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column

    hidden = each(text, (MARK, MARK + "0"), (REPLACEMENT, MARK + "1"))
    return each(F.make_valid_utf8(hidden), (REPLACEMENT, ""), (MARK + "1", REPLACEMENT), (MARK + "0", MARK))
