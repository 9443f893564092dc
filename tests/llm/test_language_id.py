import random

from tallyspark.llm.language_id import identify_languages

# Invented languages: each builds words from its own syllables.
SYLLABLES = {"aa": ["tho", "ing", "er", "and"], "bb": ["ñe", "los", "ción", "que"], "cc": ["sch", "ung", "ü", "der"]}


def text(rng, lang):
    word = lambda: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
    return " ".join(word() for _ in range(rng.randint(3, 60)))


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(10)
    rows = [(i, text(rng, lang), lang, 1) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 3], k=400))]
    odd = [(900, None, "aa", 1), (901, "", None, 1), (902, "12 !? 3", "bb", 1), (903, "THO ING " * 30000, None, 1), (None, "der schung", None, 1)]
    docs = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string, lang_pred int")
    got = {r["doc_id"]: r for r in identify_languages(docs, docs.where("doc_id < 200 or doc_id >= 900")).collect()}
    assert sum(got[i]["lang_pred"] == rows[i][2] for i in range(200, 400)) >= 196
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "cc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
