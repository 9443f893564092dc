"""Choose bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.workspace import reliable

LABEL_BYTES = 16 << 20  # of all training texts of one label


def held_out(doc_id: str) -> Column:
    """The ids kept for testing: crc32 of the id as text leaves 2 modulo 4 (a null id is not held out)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(labelled: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all it has; the same rows on every run.

    ``labelled`` has ``doc_id`` and the label column, of few distinct values.
    Rows without a label are left out.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    share = F.lit(0.0)
    for row in labelled.groupBy(label).agg(F.count("*").alias("n")).collect():
        share = F.when(F.col(label) == row[label], F.lit(per_label / row["n"])).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("training sample")), F.lit(1 << 20)) / (1 << 20)
    return labelled.where(place < share)


def with_texts(sample: DataFrame, docs: DataFrame, label: str) -> DataFrame:
    """A training sample with its whole texts, null ones left out, within ``LABEL_BYTES`` for each label.

    The sample is bounded, so it is sent to the documents and not the reverse.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return within_bytes(texts.join(F.broadcast(sample), "doc_id"), label)


def within_bytes(rows: DataFrame, label: str, most: int = LABEL_BYTES) -> DataFrame:
    """A bounded sample without the texts that would take a label beyond ``most`` bytes.

    Every label keeps its shortest text, however long that is; the others are
    taken in a fixed random order, and one that no longer fits is passed over.
    """
    rows = reliable(rows.withColumn("_size", F.octet_length("text"))).withColumn("_row", F.monotonically_increasing_id())
    listed = rows.select("_row", F.col(label).alias("label"), "_size", F.xxhash64("doc_id", "_size").alias("place")).collect()
    shortest = {}
    for row in listed:
        shortest[row["label"]] = min(shortest.get(row["label"], row), row, key=lambda r: (r["_size"], r["place"]))
    kept, used = [], dict.fromkeys(shortest, 0)
    for row in sorted(listed, key=lambda r: (r is not shortest[r["label"]], r["place"], r["_size"])):
        if used[row["label"]] + row["_size"] <= most or row is shortest[row["label"]]:
            used[row["label"]] += row["_size"]
            kept.append(row["_row"])
    if len(kept) < len(listed):
        rows = rows.where(F.col("_row").isin(kept))
    return rows.drop("_row", "_size")
