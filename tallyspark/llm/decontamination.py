"""Find benchmark items inside documents with a size-partitioned MinHash search.

Items are short and documents long, so plain MinHash similarity says little.
What counts is containment: the share of an item's word shingles that the
document holds.  The search works as follows:

1. Documents are partitioned by the number of their shingles, in powers of two, and
   items by the number of shingles that they must share.  A signature keeps the smallest
   hash of each bin (one-permutation MinHash).  Each pair of partitions has its own number
   of bins: the fewest with which a match at the threshold shares a bin value but for about
   one in a thousand.  Against an item of 40 shingles a document keeps a quarter to two
   fifths of its own, against one of 400 a sixteenth at most; whole passages are missed far more rarely.
2. A document that shares a bin value with an item is a candidate.  Items that may
   share fewer than seven shingles are looked up by all shingles of the document.
3. Candidates are confirmed by exact containment on the full shingle sets.

Items go to the tasks in blocks of bounded size, and each block is held against
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.key_exchange import contains
from tallyspark.llm.shingles import ShingleSets, shingle_sets

SHINGLE_WORDS = 5
BLOCK_BYTES = 8 << 20  # text of one block of items
MISSED = 0.001  # share of matches at the threshold that may have no bin value in common

PAIRS = "doc_id long, item_id long, shared long, item_shingles long, containment double"


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment`` of the shingles.

    ``docs`` needs ``doc_id, text`` and ``items`` needs ``item_id, text``; other
    columns are ignored.  Words are runs of anything but space and the controls
    9 to 13, with A-Z lower-cased; an item of one to four words is one shingle,
    which only a text of just those words holds.  Null and empty texts match
    nothing.  Repeated rows give repeated pairs.
    About one match in a thousand at the threshold is missed (:data:`MISSED`).

    Columns: ``doc_id, item_id, shared, item_shingles, containment``.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = _ItemIndex(rows, containment)
        found.append(docs.mapInArrow(lambda batches, index=index: _search(batches, index, containment), PAIRS))
    return reduce(DataFrame.union, found)


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of it that the document holds."""
    return contained_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


class _ItemIndex:
    """The shingles of some items, and which of them are bin minima for each number of bins."""

    def __init__(self, rows: pa.Table, containment: float):
        parts = [parts for parts in shingle_sets(rows["text"], SHINGLE_WORDS)]
        sets = [part.of(i) for part in parts for i in range(len(part.texts))]
        self.ids = rows["item_id"].to_pylist()
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        hashes = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
        least = np.zeros(len(hashes), dtype=np.uint64)  # bit b: a minimum among 2**b bins
        for bits in range(1, 64):
            least |= _minima(hashes, owner, np.full(len(hashes), bits)).astype(np.uint64) << np.uint64(bits)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.least = hashes[order], owner[order], least[order]
        self.sets = sets
        scale = _bin_scale(containment * self.sizes)
        self.few = (scale > 0)[self.owner]
        self.few_hashes = self.hashes[self.few]
        self.scales, place = np.unique(np.minimum(scale, 0), return_inverse=True)
        self.scale_of = place[self.owner]


def _bin_scale(shared: np.ndarray) -> np.ndarray:
    """By what power of two the bins may be fewer than a document's shingles, if it shares so many with an item.

    1 stands for too few shared shingles: not even a bin for each shingle of the document is enough.
    """
    scales = -np.arange(40)
    kept = 2.0**scales * -np.expm1(-(2.0**-scales))  # chance of a shingle to be the smallest of its bin
    return 1 - np.searchsorted(np.log(MISSED) / np.log1p(-kept), shared, side="right")


def _minima(hashes: np.ndarray, owner: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes, sorted within each owner, are the smallest of their bin (their leading bits)."""
    place = hashes >> (np.uint64(64) - bits.astype(np.uint64))
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    return first


def _search(batches: Iterator[pa.RecordBatch], index: _ItemIndex, containment: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in shingle_sets(batch.column(1), SHINGLE_WORDS):
            rows = [
                {"doc_id": batch.column(0)[sets.texts.first + doc].as_py(), "item_id": index.ids[item], "shared": shared, "item_shingles": int(index.sizes[item]), "containment": shared / int(index.sizes[item])}
                for doc, item, shared in _confirmed(sets, index)
                if shared >= containment * index.sizes[item] - 1e-9
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=_PAIRS)


def _confirmed(sets: ShingleSets, index: _ItemIndex) -> Iterator[tuple[int, int, int]]:
    """Candidates of some documents: document, item, and the shingles they really share."""
    if not len(index.hashes) or not len(sets.hashes):
        return
    sizes = np.diff(sets.bounds)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    partition = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)[doc]
    bits = [np.clip(partition + scale, 1, 63) for scale in index.scales]
    signatures = np.array([_minima(sets.hashes, doc, b) for b in bits])
    kept = np.flatnonzero(signatures.any(axis=0) | contains(index.few_hashes, sets.hashes))
    low = np.searchsorted(index.hashes, sets.hashes[kept], side="left")
    hit = np.flatnonzero(index.hashes[np.minimum(low, len(index.hashes) - 1)] == sets.hashes[kept])
    kept, low = kept[hit], low[hit]
    times = np.searchsorted(index.hashes, sets.hashes[kept], side="right") - low
    entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    kept = np.repeat(kept, times)
    scale = index.scale_of[entry]
    item_bits = np.clip(partition[kept] + index.scales[scale], 1, 63).astype(np.uint64)
    both = index.few[entry] | (signatures[scale, kept] & ((index.least[entry] >> item_bits) & np.uint64(1) == 1))
    pairs = np.unique(doc[kept[both]] * len(index.sizes) + index.owner[entry[both]])
    for pair in pairs.tolist():
        document, item = divmod(pair, len(index.sizes))
        yield document, item, len(np.intersect1d(sets.of(document), index.sets[item], assume_unique=True))


_PAIRS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()), ("item_shingles", pa.int64()), ("containment", pa.float64())])
