import random

import numpy as np

from tallyspark.llm.decontamination import _bin_scale, contained_items

DOCS = "doc_id long, text string, item_id string, shared int"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_matches_brute_force(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(25)] + [(90, "two words"), (91, None), (92, "")]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 1500))]
        if i % 2:
            passage = items[rng.randrange(25)][1].upper().split()
            for _ in range(rng.randint(0, 3)):
                passage[rng.randrange(len(passage))] = "edit"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        docs.append((i, " ".join(text), "clash", 1))
    docs += [(100, "Two  words", None, 1), (101, None, None, 1), (102, "", None, 1), docs[1]]
    expected = []
    for doc_id, text, *_ in docs:
        for item_id, item in items:
            wanted = shingles(item)
            both = len(wanted & shingles(text))
            if wanted and both >= 0.8 * len(wanted):
                expected.append((doc_id, item_id, both, len(wanted), both / len(wanted)))
    got = contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(expected) > 10
    assert sorted(map(tuple, got)) == sorted(expected)


def test_short_items_are_found_in_every_document(spark):
    rng = random.Random(6)
    docs = [(i, " ".join([f"w{rng.randrange(10**6)}" for _ in range(1000)] + ["five", "words", "make", "one", "shingle"]), None, 1) for i in range(400)]
    items = spark.createDataFrame([(1, "Five words make one shingle")], "item_id long, text string")
    got = contained_items(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(400))


def test_small_signatures_find_nearly_all(spark):
    """Signatures hold a part of the shingles; recall is measured on matches right at the threshold."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    items = [(i, " ".join(word() for _ in range(rng.choice([15, 30, 60, 400])))) for i in range(300)]
    docs = []
    for i in range(3000):
        words = items[i % 300][1].split()
        cut = (len(words) - 4) // 5  # so many shingles fewer leave 80 %
        text = [word() for _ in range(rng.choice([0, 50, 700, 3000]))]
        docs.append((i, " ".join(text + words[cut:]), None, 1))
    got = contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]) for r in got}
    assert found <= {(i, i % 300) for i in range(3000)}
    assert len(found) >= 0.995 * 3000
    kept = {shared: 2.0 ** _bin_scale(np.array([shared]))[0] for shared in (8, 32, 320)}
    assert kept == {8: 1, 32: 1 / 4, 320: 1 / 32}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert contained_items(docs, items).collect() == []
    assert contained_items(spark.createDataFrame([(1, "a b c d e", None, None)], DOCS), items).collect() == []
