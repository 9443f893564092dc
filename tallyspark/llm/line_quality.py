"""Score document quality with a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features describe its letters, marks and
repetition, and those of the lines before and after it; the field also learns
how states follow each other.  Forward-backward gives each line's probability of
being good, and a document's score is their mean weighted by line length.

Training needs only document labels: each line of a labelled document takes the
document's label.  The weights are then fixed, and a short calibration maps the
mean to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import Texts, lower_ascii, text_slices, words_of
from tallyspark.llm.training import held_out, training_sample, with_texts

TRAINING_DOCS = 3000  # per label
ACCEPT = 0.7


@dataclass
class LineField:
    """Weights of the field: line features to the score of "good", state changes, and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    follow: np.ndarray  # follow[s, t]: score of state t after state s
    slope: float = 1.0
    offset: float = 0.0

    def good(self, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The probability that each line is good; document i has ``lines[i]`` lines."""
        return _marginals(self._scores(features), self.follow, lines)[0]

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def document_scores(self, features: np.ndarray, lines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        good = self.good(features, lines)
        starts = np.cumsum(lines) - lines
        mean = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-(self.slope * np.log(mean / (1 - mean)) + self.offset)))


def quality_scores(docs: DataFrame, labels: DataFrame, label_texts: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``docs`` and ``label_texts`` need ``doc_id`` and ``text``, ``labels`` needs
    ``doc_id`` and ``quality`` (1 good, 0 bad; other values and nulls are left
    out); other columns are ignored.  About ``TRAINING_DOCS`` texts of each
    label are used to fit, of at most ``training.LABEL_BYTES`` together and none
    of them held out; every text is scored whole.
    Scores go from 0 to 1; ``predicted`` is 1 from ``ACCEPT`` on.  Null and
    empty texts count as one empty line.  With one label or none to learn from,
    every score is that label's value, or 0.5.
    """
    field = fit_line_field(labels.select("doc_id", "quality").where(~held_out("doc_id")), label_texts)
    if isinstance(field, float):
        scores = docs.select("doc_id", F.lit(field).alias("score"))
    else:
        scores = docs.select("doc_id", "text").mapInArrow(lambda batches: _scored(batches, field), "doc_id long, score double")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document; a fixed quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), docs)


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features by line, lines by document, and line lengths in bytes (at least 1)."""
    data, n = texts.data, len(texts.data)
    breaks = np.flatnonzero(data == 10) + 1
    doc_start = texts.bounds[:-1]
    # A line starts with its document or after a line feed that does not end it.
    start = np.concatenate((doc_start, breaks[~np.isin(breaks, texts.bounds)]))
    doc = np.concatenate((np.arange(len(texts)), np.searchsorted(texts.bounds, start[len(texts) :], side="right") - 1))
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    lines = np.bincount(doc, minlength=len(texts))
    end = np.append(start[1:], n)
    lengths = np.maximum(end - start, 1).astype(np.float64)

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marks)))
        return (sums[end] - sums[start]) / lengths

    upper, space = (data >= 65) & (data <= 90), (data == 32) | ((data >= 9) & (data <= 13))
    lower, digit = (data >= 97) & (data <= 122), (data >= 48) & (data <= 57)
    stop = (data == 46) | (data == 44)
    words = words_of(Texts(0, lower_ascii(data), np.append(start, n)))
    counts = np.diff(words.bounds)
    of_line = np.repeat(np.arange(len(start)), counts)
    ranked = np.lexsort((words.hashes, of_line))
    hashes, owner = words.hashes[ranked], of_line[ranked]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(start))
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    some = np.maximum(counts, 1)
    own = np.stack(
        [
            np.log1p(lengths),
            np.log1p(counts),
            share(upper),
            share(lower),
            share(digit),
            share(space),
            share(stop),
            share((data > 32) & (data < 128) & ~upper & ~lower & ~digit & ~stop),
            share(data >= 128),
            np.log1p(distinct) - np.log1p(counts),
            np.bincount(of_line, weights=again, minlength=len(start)) / some,
            np.log1p((lengths - share(space) * lengths) / some),
        ],
        axis=1,
    )
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    firsts = np.cumsum(lines) - lines
    before[firsts], after[firsts + lines - 1] = own[firsts], own[firsts + lines - 1]
    return np.hstack([own, before, after]), lines, lengths


def _marginals(score: np.ndarray, follow: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents side by side.

    Returns each line's probability of "good" and the expected number of every
    state change.  Documents run longest first, so step t touches a prefix.
    """
    order = np.argsort(-lines, kind="stable")
    first, sizes = (np.cumsum(lines) - lines)[order], lines[order]
    steps = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(steps), side="left")  # documents with more than t lines
    emit = np.exp(np.stack([np.minimum(-score, 0), np.minimum(score, 0)], axis=1))  # per line, scaled to at most 1
    move = np.exp(follow - follow.max())
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(steps):
        at = first[: running[t]] + t
        state = emit[at] if t == 0 else (ahead[at - 1] @ move) * emit[at]
        ahead[at] = state / state.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = first[: running[t]] + t
        later = back[at] * emit[at]
        joint = ahead[at - 1][:, :, None] * move * later[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = later @ move.T
        back[at - 1] = state / state.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), pairs


def fit_line_field(labels: DataFrame, label_texts: DataFrame, steps: int = 150) -> LineField | float:
    """Maximise the field's likelihood on a bounded sample of labelled texts; the one label's value if there are not two."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    rows = with_texts(training_sample(known, "quality", TRAINING_DOCS), label_texts, "quality").toArrow()
    quality = rows["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        return float(quality[0]) if len(quality) else 0.5
    parts = [line_features(texts) for texts in text_slices(rows["text"])]
    features, lines, lengths = (np.concatenate(x) for x in zip(*parts))
    field = LineField(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    state = np.repeat(quality, lines)
    weight = np.where(state == 1, 0.5 / max(1, (state == 1).sum()), 0.5 / max(1, (state == 0).sum()))
    inputs = np.hstack([(features - field.mean) / field.scale, np.ones((len(features), 1))])
    changes = np.zeros((2, 2))
    for label in (0, 1):
        changes[label, label] = (lines - 1)[quality == label].sum()
    momentum, spread = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)
    for step in range(1, steps + 1):
        good, pairs = _marginals(inputs @ field.weights, field.follow, lines)
        slope = inputs.T @ ((state - good) * weight) - 1e-4 * field.weights
        turn = (changes - pairs).ravel() / len(features) - 1e-2 * field.follow.ravel()
        gradient = np.concatenate((slope, turn))
        momentum = 0.9 * momentum + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:-4]
        field.follow = field.follow + move[-4:].reshape(2, 2)
    _calibrate(field, field.document_scores(features, lines, lengths), quality)
    return field


def _calibrate(field: LineField, scores: np.ndarray, quality: np.ndarray) -> None:
    """Fit the slope and offset that turn the mean into a probability, both labels weighing the same."""
    logit = np.log(np.clip(scores, 1e-6, 1 - 1e-6) / np.clip(1 - scores, 1e-6, 1))
    weight = np.where(quality == 1, 0.5 / (quality == 1).sum(), 0.5 / (quality == 0).sum())
    inputs, fit = np.stack([logit, np.ones_like(logit)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ fit))
        curve = inputs.T @ (inputs * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        fit = fit + np.linalg.solve(curve, inputs.T @ (weight * (quality - p)) - 1e-3 * (fit - [1.0, 0.0]))
    field.slope, field.offset = float(max(fit[0], 0.05)), float(fit[1])


def _scored(batches: Iterator[pa.RecordBatch], field: LineField) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            scores = field.document_scores(*line_features(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], names=["doc_id", "score"])
