"""Word shingle sets of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyspark.llm.hashing import RunHasher, Texts, lower_ascii, text_slices, words_of


@dataclass
class ShingleSets:
    """Distinct shingles of some documents; document i has ``hashes[bounds[i]:bounds[i + 1]]``, sorted."""

    texts: Texts
    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[ShingleSets]:
    """Sets of runs of ``size`` words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    for texts in text_slices(column):
        words = words_of(Texts(texts.first, lower_ascii(texts.data), texts.bounds))
        counts = np.diff(words.bounds)
        shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        doc = np.repeat(np.arange(len(texts)), shingles)
        start = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.bounds[doc]
        hashes = RunHasher(words.hashes).runs(start, np.minimum(start + size, words.bounds[doc + 1]))
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        yield ShingleSets(texts, hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1)))
