"""Texts and labels below are made up for the tests."""

from pyspark.sql import functions as F

from tallyspark.llm.language_id import identify_languages
from tallyspark.llm.line_quality import quality_scores
from tallyspark.llm.toxicity import toxicity_scores
from tallyspark.llm.training import within_bytes


def test_a_label_with_long_texts_only_is_learned(spark):
    rows = []
    for i in range(120):
        long = i % 2 == 1
        text = "The river runs over green stones. \n" * 1500 if long else "BUY SCHWUNG NOW!!! UND $$$"
        rows.append((i, f"{text}{i}", "en" if long else "de", int(long), int(not long)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    languages = identify_languages(docs, docs).collect()
    assert {(r["doc_id"] % 2, r["lang_pred"]) for r in languages} == {(0, "de"), (1, "en")}
    quality = quality_scores(docs, docs, docs).collect()
    assert {(r["doc_id"] % 2, r["predicted"]) for r in quality} == {(0, 0), (1, 1)}
    toxic = toxicity_scores(docs, docs, docs, ["toxic"]).collect()
    assert {(r["doc_id"] % 2, r["is_toxic"]) for r in toxic} == {(0, True), (1, False)}


def test_bytes_are_bounded_and_no_label_is_lost(spark):
    rows = [(i, "x" * size, label) for label, size in (("a", 10), ("b", 60), ("c", 500)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    kept = within_bytes(docs, "label", 200).groupBy("label").agg(F.count("*").alias("n")).collect()
    assert {r["label"]: r["n"] for r in kept} == {"a": 20, "b": 3, "c": 1}
