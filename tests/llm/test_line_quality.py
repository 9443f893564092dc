import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm.hashing import text_slices
from tallyspark.llm.line_quality import _marginals, line_features, quality_scores


def text(rng, good):
    # Made up for the test: bad texts shout or repeat themselves.
    line = lambda: " ".join(rng.choice(["river", "stone", "talk", "green", "walks", "over"]) for _ in range(rng.randint(4, 15))) + "."
    lines = [line() if good else rng.choice([line().upper() + "!!", "buy " * 12]) for _ in range(rng.randint(1, 6))]
    return "\n".join(lines)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(7)
    rows = [(i, text(rng, i % 3 > 0), int(i % 3 > 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", None, None), (None, "x\n" * 3000, None, None), rows[0]], "doc_id long, text string, quality int, score string")
    labels = docs.where("quality is not null").select("doc_id", "quality", F.lit("x").alias("text"))
    got = quality_scores(docs, labels, docs).collect()
    assert len(got) == 604 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)
    tested = [r for r in got if r["held_out"]]
    assert len(tested) > 100
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 > 0) for r in tested]) > 0.95
    assert {r["score"] for r in quality_scores(docs, labels.where("quality = 1"), docs).collect()} == {1.0}
    assert quality_scores(docs.limit(0), labels.limit(0), docs).collect() == []


def test_marginals_match_enumeration():
    score, follow, lines = np.array([0.3, -1.2, 2.0, 0.1]), np.array([[0.5, -0.2], [0.1, 0.7]]), np.array([1, 3])
    good, _ = _marginals(score, follow, lines)
    total, by_line = 0.0, np.zeros(3)
    for states in np.ndindex(2, 2, 2):
        weight = np.exp(sum(score[1 + i] * s for i, s in enumerate(states)) + follow[states[0], states[1]] + follow[states[1], states[2]])
        total, by_line = total + weight, by_line + weight * np.array(states)
    np.testing.assert_allclose(good, [1 / (1 + np.exp(-0.3)), *(by_line / total)])


def test_lines_of_each_document():
    _, lines, lengths = line_features(next(text_slices(pa.array(["a\nbb\n", None, "", "c", "\n\n"]))))
    assert lines.tolist() == [2, 1, 1, 1, 2]
    assert lengths.tolist() == [2, 3, 1, 1, 1, 1, 1]
