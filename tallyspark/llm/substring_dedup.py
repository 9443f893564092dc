"""Remove every passage of 35 words that occurs more than once in a corpus.

A count-min sketch first finds the few windows that can repeat; a second pass
counts only those exactly:

1. Every window of words picks an anchor, the short word run in it with the
   smallest hash.  Equal windows pick equal anchors, so the number of anchors
   with one hash is never below the count of a window that picked it.
2. Each chunk of documents sketches its anchors in two rows of cells.  The
   sketches are merged block by block, and each chunk learns which of its cells
   were hit at least twice.
3. Windows whose anchor is repeated in both rows are grouped by their 64-bit
   hash over the whole corpus.  Those that occur once more anywhere are removed.

The sketch grows with the text and is never held in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.hashing import RunHasher, Texts, Words, anchors, covered, mix, text_slices, window_room, words_of
from tallyspark.llm.key_exchange import PACKED, KeyBlocks, chunk_count, contains, deal_chunks

SKETCH_ROWS = 2
ANCHOR_WORDS = 8
CHUNK_BYTES = 8 << 20
TEXT_BYTES_PER_CELL = 20  # about four cells for each anchor of ordinary prose

KEPT_COLUMNS = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_windows(docs: DataFrame, window: int = 35, with_text: bool = True) -> DataFrame:
    """Drop every word inside a window of ``window`` words that also starts elsewhere.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Words are runs
    of anything but space and the controls 9 to 13, unchanged.  Windows are
    judged on the input, in whole texts, and never cross documents.  All
    occurrences go, the first included.

    One row per input row: ``doc_id, n_words, n_removed, kept_text,
    kept_sha256``.  The kept words are joined by one space; ``kept_text`` is
    null unless ``with_text``.  Null and empty texts have no words; repeated
    rows are separate documents, so they remove each other's windows.
    """
    chunks, total = deal_chunks(docs, CHUNK_BYTES)
    cells = KeyBlocks(1 + total // (TEXT_BYTES_PER_CELL << 16), 16)
    exact = KeyBlocks(chunk_count(total, CHUNK_BYTES), 64)
    by_chunk = chunks.groupBy("chunk")

    def sketch(table: pa.Table) -> pa.Table:
        found = [_anchor_hashes(w, window)[2] for _, w in _words(table)]
        return cells.pack(table["chunk"][0].as_py(), _cells(cells, _joined(found)).ravel())

    def suspects(table: pa.Table, hit: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.schema(_PACKED_ARROW).empty_table()
        often, found = cells.received(hit), []
        for _, words in _words(table):
            starts, anchor, hashes = _anchor_hashes(words, window)
            if len(starts):
                repeated = contains(often, _cells(cells, hashes)).all(axis=0)
                starts = starts[repeated[anchor]]
                found.append(RunHasher(words.hashes).runs(starts, starts + window))
        return exact.pack(table["chunk"][0].as_py(), _joined(found))

    def rewrite(table: pa.Table, hit: pa.Table) -> pa.Table:
        often, rows = exact.received(hit), []
        ids = table["doc_id"].to_pylist()
        for texts, words in _words(table):
            starts = window_room(words.bounds, window)
            starts = starts[contains(often, RunHasher(words.hashes).runs(starts, starts + window))]
            gone = covered(starts, starts + window, len(words.start))
            rows += _kept(ids, texts, words, gone, with_text)
        return pa.Table.from_pylist(rows, schema=_KEPT_ARROW)

    cell_hits = by_chunk.applyInArrow(sketch, PACKED).groupBy("block").applyInArrow(lambda rows: cells.merge(rows), PACKED)
    windows = by_chunk.cogroup(cell_hits.groupBy("chunk")).applyInArrow(suspects, PACKED)
    repeats = windows.groupBy("block").applyInArrow(lambda rows: exact.merge(rows), PACKED)
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(rewrite, KEPT_COLUMNS)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 35-word windows that occur more than once: counts and a digest of the kept words."""
    kept = remove_repeated_windows(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


_PACKED_ARROW = [("chunk", pa.int64()), ("block", pa.int64()), ("keys", pa.binary())]
_KEPT_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())]
)


def _words(table: pa.Table) -> Iterator[tuple[Texts, Words]]:
    for texts in text_slices(table["text"]):
        yield texts, words_of(texts)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def _anchor_hashes(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the number of the anchor each one picked, and the anchors' hashes."""
    size = min(ANCHOR_WORDS, window)
    starts = window_room(words.bounds, window)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    grams = RunHasher(words.hashes).grams(size)
    at = anchors(grams, starts, window - size + 1)
    new = np.ones(len(at), dtype=bool)
    new[1:] = at[1:] != at[:-1]
    return starts, np.cumsum(new) - 1, grams[at[new]]


def _cells(cells: KeyBlocks, hashes: np.ndarray) -> np.ndarray:
    """Each hash's cell in every sketch row; rows use separate blocks."""
    rows = [cells.codes(mix(hashes + np.uint64(row))) + np.uint64(row * cells.blocks << 16) for row in range(SKETCH_ROWS)]
    return np.stack(rows)


def _kept(ids: list, texts: Texts, words: Words, gone: np.ndarray, with_text: bool) -> Iterator[dict]:
    """The output rows of some documents: kept words joined by one space."""
    start, end = words.start[~gone], words.end[~gone]
    removed = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
    left = words.bounds - removed
    last = np.zeros(len(start), dtype=bool)
    last[left[1:][np.diff(left) > 0] - 1] = True
    data = np.append(texts.data, np.uint8(32))
    data[end[~last]] = 32
    kept = data[covered(start, end + ~last, len(data))]
    bounds = np.concatenate(([0], np.cumsum(end - start + ~last)))[left]
    for i in range(len(texts)):
        text = kept[bounds[i] : bounds[i + 1]].tobytes()
        yield {
            "doc_id": ids[texts.first + i],
            "n_words": int(words.bounds[i + 1] - words.bounds[i]),
            "n_removed": int(removed[i + 1] - removed[i]),
            "kept_text": text.decode("utf-8", "replace") if with_text else None,
            "kept_sha256": hashlib.sha256(text).hexdigest(),
        }
