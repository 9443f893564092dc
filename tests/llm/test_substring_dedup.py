import hashlib
import random
import re
from collections import Counter

from tallyspark.llm.substring_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, chunk string, block int"


def brute_force(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    runs = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, *_), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if runs[tuple(w[i : i + window])] > 1:
                gone |= set(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def random_rows(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(60)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(10, 60))) for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 50))) for _ in range(rng.randint(0, 4))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts), "clash", i))
    return rows


def test_matches_brute_force(spark):
    rows = random_rows(1, 60)
    rows += [(100, None, None, None), (101, "", "x", 1), (102, "a " * 200, "x", 1), (103, "b\x0b" * 35, "x", 1), (104, "nbsp stays one word", "x", 1)]
    rows += [rows[5], rows[6]]
    for window in (35, 8, 5):
        got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA), window=window).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], SCHEMA)).collect() == []
