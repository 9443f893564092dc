import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import suffix_dedup
from tallyspark.llm.suffix_dedup import multikey_sort, remove_earlier_strings

SCHEMA = "doc_id long, text string, chunk string, start int"


def brute_force(rows, length):
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    seen, out = set(), []
    for doc_id, text, *_ in ordered:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), runs, kept, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def random_rows(seed, n):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcé ñ\n", k=rng.randint(60, 260))) for _ in range(8)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcé ñ\n", k=rng.randint(0, 150))) for _ in range(rng.randint(0, 5))]
        rows.append((i * 7 - 50, "".join(parts), "clash", i))
    return rows


@pytest.mark.parametrize("bucket_rows", [20_000, 7])
def test_matches_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", bucket_rows)
    rows = random_rows(2, 70)
    rows += [(900, None, None, None), (901, "", "x", 1), (902, "z" * 700, "x", 1), (903, "z" * 130, "x", 1), (None, rows[5][1], "x", 1)]
    rows += [rows[5], rows[6], (rows[7][0], rows[8][1], "x", 1)]
    for length in (100, 12):
        got = [tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, r)) for r in remove_earlier_strings(spark.createDataFrame(rows, SCHEMA), length).collect()]
        assert sorted(got, key=str) == brute_force(rows, length)


def test_empty_table(spark):
    assert remove_earlier_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_multikey_sort_orders_strings():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    begin = rng.integers(0, 3900, 3000)
    order, group = multikey_sort(data, begin, 13)
    texts = [data[b : b + 13].tobytes() for b in begin[order]]
    assert texts == sorted(texts)
    assert [a == b for a, b in zip(texts, texts[1:])] == (group[1:] == group[:-1]).tolist()


def test_equal_hashes_alone_remove_nothing(spark, monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdef ", k=130)) for _ in range(30)]
    table = pa.table({"text": texts + texts[:5]})
    assert sum(int(part.seen.sum()) for part in suffix_dedup._spans(table, 100)) >= 5
    runs = suffix_dedup.byte_hasher

    class Colliding:  # every span gets one hash
        def __init__(self, texts):
            self.real = runs(texts)
            self.grams = self.real.grams

        def runs(self, start, end):
            return np.zeros(len(start), dtype=np.uint64)

    monkeypatch.setattr(suffix_dedup, "byte_hasher", Colliding)
    parts = suffix_dedup._spans(pa.table({"text": texts}), 100)
    assert not any(part.seen.any() for part in parts)
