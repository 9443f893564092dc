import random
import re

import pytest

from tallyspark.llm import near_dedup
from tallyspark.llm.components import connected_components
from tallyspark.llm.near_dedup import near_duplicate_groups

SCHEMA = "doc_id long, text string, node string, band int"


def shingles(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), ids[g], r[0] == ids[g]) for r, s, g in zip(rows, sets, group))


def copies(rng, words, n, edits):
    out = []
    for _ in range(n):
        text = list(words)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("small_bucket", [24, 3])
def test_matches_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", small_bucket)
    rng = random.Random(4)
    texts = []
    for _ in range(8):
        texts += copies(rng, [f"w{rng.randrange(400)}" for _ in range(rng.randint(60, 300))], 9, 5)
    texts += ["One two THREE", "one two three", "one two", "", None, " \n", "é É five six seven", "É é five six seven"]
    rng.shuffle(texts)
    rows = [(i * 3, t, "clash", None) for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", None, 1), (1, "a b c d e f", None, 1), (None, "q r s t u", None, 1), (None, "a b c d e f", None, 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (None, 1, None, True), (None, 2, 1, False)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_copy_without_an_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), None, 1), (None, " ".join(words[:-1] + ["x"]), None, 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 96, 1, True), (None, 96, 1, False)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 5), (5, 7), (9, 9), (7, 6)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {5: 5, 6: 5, 7: 5, 9: 9}


def test_links_that_leaders_miss_are_found(spark, monkeypatch):
    """Without any candidate from leaders or small buckets, comparing blocks of a bucket finds all links."""
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 3000)
    monkeypatch.setattr(near_dedup, "_candidates", lambda nodes, buckets, percent: buckets.selectExpr("node a", "node b").limit(0))
    rng = random.Random(5)
    template = [f"w{i}" for i in range(200)]
    pages = [copies(rng, template, 1, 9)[0] for _ in range(60)]
    texts = pages + [copies(rng, page.split(), 1, 2)[0] for page in pages[:30]]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
