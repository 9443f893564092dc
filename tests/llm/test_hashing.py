"""Texts are worked on in runs of documents that need little memory at once."""

import tracemalloc

import pyarrow as pa

from tallyspark.llm.shingles import shingle_sets


def test_memory_does_not_follow_the_batch():
    texts = pa.array([" ".join(str(i * k) for k in range(200)) for i in range(4000)])
    tracemalloc.start()
    try:
        sets = sum(len(part.texts) for part in shingle_sets(texts, 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sets == 4000
    assert peak < 30 << 20, peak
