"""Find toxic documents with a chain of linear classifiers.

The categories are predicted one after the other.  Each has a logistic regression
on the words a text holds and on the first letters of those words; from the
second category on, the probabilities of the earlier ones are inputs too.  While
learning, those probabilities come from models that did not see the text
(out-of-fold predictions), so later models learn how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import Texts, byte_hasher, text_slices, words_of
from tallyspark.llm.training import training_sample, with_texts

TRAINING_DOCS = 2000  # per combination of labels
FEATURE_BITS = 18
FOLDS = 3
START_BYTES = 5
STEPS = 40


@dataclass
class Link:
    """One category's model: weights of words, of earlier categories, and the constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float
    threshold: float = 0.5

    def probability(self, features: Features, earlier: np.ndarray) -> np.ndarray:
        score = features.times(self.words) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    categories: list[str]
    links: list[Link] = field(default_factory=list)

    def probabilities(self, features: Features) -> np.ndarray:
        """One column for each category, in the order of the chain."""
        found = np.zeros((len(features), 0))
        for link in self.links:
            found = np.column_stack([found, link.probability(features, _logit(found))])
        return found


class Features:
    """Which hashed words and word starts each text holds."""

    def __init__(self, columns: np.ndarray, sizes: np.ndarray):
        self.columns, self.sizes = columns, sizes
        self.owner = np.repeat(np.arange(len(sizes)), sizes)

    def __len__(self) -> int:
        return len(self.sizes)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights=weights[self.columns], minlength=len(self.sizes))

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, weights=values[self.owner], minlength=1 << FEATURE_BITS)

    def rows(self, chosen: np.ndarray) -> Features:
        return Features(self.columns[chosen[self.owner]], self.sizes[chosen])


def toxicity_scores(docs: DataFrame, labels: DataFrame, label_texts: DataFrame, categories: list[str]) -> DataFrame:
    """``doc_id``, a probability ``p_<category>`` and a decision ``is_<category>`` for every row of ``docs``.

    ``docs`` and ``label_texts`` need ``doc_id`` and ``text``; ``labels`` needs
    ``doc_id`` and a column of 0 and 1 for each category, in the order of the
    chain; other columns are ignored, and rows with a null label are left out.
    About ``TRAINING_DOCS`` texts of each combination of labels are used to fit, of
    at most ``training.LABEL_BYTES`` together;
    every text is scored whole.  A null or empty text, or one without letters and
    digits, gets probability 0, as does every text if there is nothing to learn from.
    """
    chain = fit_chain(labels, label_texts, categories)
    columns = [f"p_{c} double" for c in categories] + [f"is_{c} boolean" for c in categories]
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scored(batches, chain), ", ".join(["doc_id long", *columns]))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents found toxic.  Poor quality comes first in the chain: it tells junk from insults."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").withColumn("poor", 1 - F.col("quality"))
    scores = toxicity_scores(docs, labels, docs, ["poor", "toxic"])
    return scores.where("is_toxic").select("doc_id", F.col("p_toxic").alias("score"), F.col("p_poor").alias("poor_score"))


def fit_chain(labels: DataFrame, label_texts: DataFrame, categories: list[str]) -> Chain:
    known = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna(subset=categories)
    known = known.withColumn("labels", F.concat_ws("", *categories))
    rows = with_texts(training_sample(known, "labels", TRAINING_DOCS), label_texts, "labels").orderBy(F.xxhash64("doc_id"), "doc_id", "text").toArrow()
    chain = Chain(categories)
    if not rows.num_rows:
        chain.links = [Link(np.zeros(1 << FEATURE_BITS), np.zeros(i), -50.0) for i in range(len(categories))]
        return chain
    parts = [text_features(texts) for texts in text_slices(rows["text"])]
    features = Features(np.concatenate([p.columns for p in parts]), np.concatenate([p.sizes for p in parts]))
    total = {row["labels"]: row["n"] for row in known.groupBy("labels").agg(F.count("*").alias("n")).collect()}
    group = np.array(rows["labels"].to_pylist())
    names, at, sampled = np.unique(group, return_inverse=True, return_counts=True)
    weight = (np.array([total[name] for name in names.tolist()]) / sampled)[at]
    fold = np.arange(len(features)) % FOLDS
    earlier = np.zeros((len(features), 0))
    for category in categories:
        truth = rows[category].to_numpy().astype(np.float64)
        unseen = np.zeros(len(features))
        for part in range(FOLDS):
            learn, test = fold != part, fold == part
            link = _fit(features.rows(learn), _logit(earlier[learn]), truth[learn])
            unseen[test] = link.probability(features.rows(test), _logit(earlier[test]))
        link = _fit(features, _logit(earlier), truth)
        link.threshold = _best_threshold(unseen, truth, weight)
        chain.links.append(link)
        earlier = np.column_stack([earlier, unseen])
    return chain


def _fit(features: Features, earlier: np.ndarray, truth: np.ndarray) -> Link:
    """Logistic regression in which a word counts by how much more often one class holds it."""
    yes, no = max(truth.sum(), 1.0), max((1 - truth).sum(), 1.0)
    share = yes / (yes + no)
    held_yes = features.back(truth)
    held_no = features.back(1 - truth)
    doubt = 2 * np.sqrt(1 / (held_yes + 2 * share) + 1 / (held_no + 2 * (1 - share)))
    lean = np.log((held_yes + 2 * share) / yes) - np.log((held_no + 2 * (1 - share)) / no)
    lean = np.sign(lean) * np.maximum(np.abs(lean) - doubt, 0)  # what may be chance counts for nothing
    inputs = np.column_stack([earlier, np.ones(len(truth))])
    words, own = np.zeros(1 << FEATURE_BITS), np.zeros(inputs.shape[1])
    words_seen, own_seen = np.full(len(words), 1e-12), np.full(len(own), 1e-12)
    for _ in range(STEPS):
        score = np.clip(features.times(words * lean) + inputs @ own, -30, 30)
        error = (1 / (1 + np.exp(-score)) - truth) / len(truth)
        for_words, for_own = lean * features.back(error) + 1e-5 * words, inputs.T @ error
        words_seen += for_words**2
        own_seen += for_own**2
        words -= 0.2 * for_words / np.sqrt(words_seen + 1e-6)
        own -= 0.2 * for_own / np.sqrt(own_seen)
    return Link(words * lean, own[:-1], float(own[-1]))


def _best_threshold(scores: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the best F1 on unseen texts, half way to the next lower score.

    ``weight`` says how many labelled texts each sampled one stands for.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum((truth * weight)[order])
    f1 = 2 * right / (np.cumsum(weight[order]) + max((truth * weight).sum(), 1))
    best = int(f1.argmax())
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(np.clip((scores[order[best]] + below) / 2, 0.05, 0.999))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def text_features(texts: Texts) -> Features:
    """Distinct words and word starts of each text, ASCII letters only lower-cased and marks cut off."""
    data = texts.data.copy()
    upper = (data >= 65) & (data <= 90)
    data[upper] += 32
    letter = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    data[~letter] = 32
    words = words_of(Texts(texts.first, data, texts.bounds))
    starts = byte_hasher(Texts(texts.first, data, texts.bounds)).runs(words.start, np.minimum(words.start + START_BYTES, words.end))
    hashes = np.concatenate([words.hashes, starts + np.uint64(1)]) >> np.uint64(64 - FEATURE_BITS)
    doc = np.tile(np.repeat(np.arange(len(texts)), np.diff(words.bounds)), 2)
    keys = np.unique((doc.astype(np.int64) << FEATURE_BITS) | hashes.astype(np.int64))
    return Features(keys & ((1 << FEATURE_BITS) - 1), np.bincount(keys >> FEATURE_BITS, minlength=len(texts)))


def _scored(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    cuts = np.array([link.threshold for link in chain.links])
    names = ["doc_id", *(f"p_{c}" for c in chain.categories), *(f"is_{c}" for c in chain.categories)]
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            features = text_features(texts)
            found = chain.probabilities(features) * (features.sizes > 0)[:, None]
            columns = [pa.array(np.ascontiguousarray(c)) for c in (*found.T, *(found >= cuts).T)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), *columns], names=names)
