import random

from tallyspark.llm.toxicity import toxicity_scores


def test_finds_unseen_toxic_texts(spark):
    rng = random.Random(9)
    plain, bad = [f"word{i}" for i in range(300)], ["zarkfool", "zarkhead", "grumbit"]  # insults made up for the test
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(20, 80))
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(bad)
        rows.append((i, " ".join(words), int(i % 6 == 0), int(i % 12 == 0), "clash"))
    docs = spark.createDataFrame(rows + [(2000, None, None, None, None), (2001, "", None, None, None), (None, "w " * 50000, None, None, None)], "doc_id long, text string, rude int, severe int, p_rude string")
    labels = docs.where("doc_id < 600").select("doc_id", "rude", "severe", "text")
    got = {r["doc_id"]: r for r in toxicity_scores(docs, labels, docs, ["rude", "severe"]).collect()}
    assert len(got) == 903
    assert sum(got[i]["is_rude"] == (i % 6 == 0) for i in range(600, 900)) >= 297
    assert not got[2000]["is_rude"] and not got[2001]["is_rude"]
    assert all(0 <= r["p_rude"] <= 1 and 0 <= r["p_severe"] <= 1 for r in got.values())
    none = toxicity_scores(docs, labels.limit(0), docs, ["rude", "severe"])
    assert none.where("is_rude or is_severe").count() == 0
