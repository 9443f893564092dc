"""Tell the language of a text with a string kernel.

A text is the set of its one- to three-byte strings, lower-cased.  The kernel of
two texts is the number of strings they share over the geometric mean of their
set sizes (a blended-spectrum presence kernel).  A few hundred landmark texts
stand for the whole training sample (Nyström), and one kernel ridge regression
per language separates it from the rest.  Texts are scored in batches: one
matrix product with the landmarks, one with the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import Texts, text_slices
from tallyspark.llm.training import held_out, training_sample, within_bytes

TRAINING_TEXTS = 500  # per language
LANDMARKS = 240  # over all languages
GRAM_BITS = 13
RIDGE = 1e-3
SHARPNESS = 6.0
UNKNOWN = "und"


@dataclass
class KernelModel:
    languages: list[str]
    landmarks: np.ndarray  # one packed set of strings for each row
    weights: np.ndarray  # landmark similarities to language scores

    def similarities(self, present: np.ndarray) -> np.ndarray:
        marks = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        return _similarities(present, marks)

    def predict(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its language, and that language's share of the scores."""
        scores = self.similarities(present) @ self.weights
        best = scores.argmax(axis=1)
        odds = np.exp(SHARPNESS * (scores - scores.max(axis=1, keepdims=True)))
        return best, 1 / odds.sum(axis=1)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; others are ignored.  ``labelled`` has
    ``doc_id, text, lang``; about ``TRAINING_TEXTS`` texts of each language are
    used to fit, of at most ``training.LABEL_BYTES`` together.  Texts are read whole.  A text that is null, empty or without a
    letter gets ``und`` with score 0, as does every text if nothing was learned.
    """
    model = fit_languages(labelled)
    texts = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(lambda batches: _predicted(batches, model), "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def fit_languages(labelled: DataFrame) -> KernelModel | None:
    usable = labelled.select("doc_id", "lang", "text").where(F.col("text").rlike(r"\p{L}"))
    rows = within_bytes(training_sample(usable, "lang", TRAINING_TEXTS), "lang")
    rows = rows.select("lang", F.lower("text").alias("text")).orderBy(F.xxhash64("text"), "lang").toArrow()
    if not rows.num_rows:
        return None
    present = np.vstack([grams_present(texts) for texts in text_slices(rows["text"])])
    lang = np.array(rows["lang"].to_pylist())
    languages, of = np.unique(lang, return_inverse=True)
    # Landmarks in turn from every language, so rare ones are represented.
    turn = np.zeros(len(of), dtype=np.int64)
    for i in range(len(languages)):
        turn[of == i] = np.arange((of == i).sum())
    marks = np.argsort(turn, kind="stable")[:LANDMARKS]
    kernel = _similarities(present, present[marks].astype(np.float32)).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ root
    weight = 1 / np.bincount(of)[of]  # every language counts the same
    target = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    fit = np.linalg.solve(mapped.T @ (mapped * weight[:, None]) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (target * weight[:, None]))
    return KernelModel(languages.tolist(), np.packbits(present[marks], axis=1), (root @ fit).astype(np.float32))


def grams_present(texts: Texts) -> np.ndarray:
    """Which strings of one to three bytes each text holds, hashed to ``2 ** GRAM_BITS`` columns."""
    present = np.zeros((len(texts), 1 << GRAM_BITS), dtype=np.uint8)
    flat, data = present.reshape(-1), texts.data.astype(np.uint32)
    place = np.repeat(np.arange(len(texts), dtype=np.int64) << GRAM_BITS, np.diff(texts.bounds))
    code = np.zeros(len(data), dtype=np.uint32)
    for size in range(1, 4):
        n = len(data) - size + 1
        if n <= 0:
            break
        code = (code[:n] << np.uint32(8)) | data[size - 1 :]
        column = ((code + np.uint32(size << 24)) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        inside = place[:n] == place[size - 1 :]
        flat[(place[:n] + column)[inside]] = 1
    return present


def _similarities(present: np.ndarray, marks: np.ndarray) -> np.ndarray:
    shared = present.astype(np.float32) @ marks.T
    sizes = np.sqrt(np.maximum(present.sum(axis=1, dtype=np.float32), 1))
    return shared / sizes[:, None] / np.sqrt(np.maximum(marks.sum(axis=1), 1))


def _predicted(batches: Iterator[pa.RecordBatch], model: KernelModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, dtype=object)
    for batch in batches:
        known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        for texts in text_slices(batch.column(1), 1 << 19):
            rows = slice(texts.first, texts.first + len(texts))
            best, score = model.predict(grams_present(texts))
            lang = np.where(known[rows], names[best], UNKNOWN)
            score = np.where(known[rows], score.astype(np.float64), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(lang, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
            )
