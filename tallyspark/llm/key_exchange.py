"""Find out which hash keys repeat across a corpus, in packed arrays.

Documents are dealt into chunks of a few megabytes.  Each chunk sends its keys,
sorted and split into blocks by value; each block counts the keys of all chunks
and sends back those that occur at least twice to the chunks that asked.  A row
carries thousands of keys, so Spark moves few, dense rows, and a key that fills
a third of the corpus costs one or two entries per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "chunk long, block long, keys binary"


def deal_chunks(docs: DataFrame, chunk_bytes: int, *carried: str) -> tuple[DataFrame, int]:
    """``doc_id, text``, the ``carried`` columns, ``chunk``, and the total text bytes; rows with one doc_id share a chunk."""
    docs = docs.select("doc_id", "text", *carried)
    total = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    return docs.withColumn("chunk", chunk_of("doc_id", chunk_count(total, chunk_bytes))), total


def chunk_count(total_bytes: int, chunk_bytes: int) -> int:
    return 1 + total_bytes // chunk_bytes


def chunk_of(doc_id: str, chunks: int):
    return F.pmod(F.xxhash64(doc_id), F.lit(chunks))


@dataclass(frozen=True)
class KeyBlocks:
    """How keys are split: ``blocks`` ranges, each keeping ``bits`` (16, 32 or 64) of a key.

    With 16 bits a block is one stretch of a count-min sketch row: different
    keys may share a cell, so counts are overestimated and never too low.
    """

    blocks: int
    bits: int

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits == 64:
            return hashes
        low = hashes & np.uint64((1 << self.bits) - 1)
        return (self._block(hashes) << np.uint64(self.bits)) | low

    def _block(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.blocks)) >> np.uint64(32)

    def pack(self, chunk: int, codes: np.ndarray) -> pa.Table:
        """Rows for the blocks; a code is sent once, or twice if the chunk itself repeats it."""
        codes = np.sort(codes)
        keep = np.ones(len(codes), dtype=bool)
        keep[2:] = codes[2:] != codes[:-2]
        codes = codes[keep]
        block = self._block(codes) if self.bits == 64 else codes >> np.uint64(self.bits)
        return _rows(np.full(len(codes), chunk), block, codes.astype(f"u{self.bits // 8}"))

    def merge(self, table: pa.Table) -> pa.Table:
        """All rows of one block: the keys sent at least twice, for each chunk that sent them."""
        parts = [np.frombuffer(x, dtype=f"u{self.bits // 8}") for x in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        sender = np.repeat(table["chunk"].to_numpy(), [len(x) for x in parts])
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        same = ranked[1:] == ranked[:-1]
        often = np.zeros(len(keys), dtype=bool)
        often[order[1:][same]] = True
        often[order[:-1][same]] = True
        again = np.zeros(len(keys), dtype=bool)
        again[1:] = (keys[1:] == keys[:-1]) & (sender[1:] == sender[:-1])
        kept = often & ~again
        return _rows(sender[kept], np.full(int(kept.sum()), table["block"][0].as_py()), keys[kept])

    def received(self, table: pa.Table) -> np.ndarray:
        """The repeated codes that came back to a chunk, sorted."""
        if not table.num_rows:
            return np.zeros(0, dtype=np.uint64)
        parts = [np.frombuffer(x, dtype=f"u{self.bits // 8}").astype(np.uint64) for x in table["keys"].to_pylist()]
        codes = np.concatenate(parts)
        if self.bits != 64:
            block = np.repeat(table["block"].to_numpy().astype(np.uint64), [len(x) for x in parts])
            codes |= block << np.uint64(self.bits)
        return np.sort(codes)


def contains(ranked: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which ``codes`` are in the sorted array ``ranked``."""
    if not len(ranked):
        return np.zeros(len(codes), dtype=bool)
    return ranked[np.minimum(np.searchsorted(ranked, codes), len(ranked) - 1)] == codes


def _rows(chunk: np.ndarray, block: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for each run of equal chunk and block."""
    n = len(keys)
    if not n:
        return pa.table({"chunk": pa.array([], pa.int64()), "block": pa.array([], pa.int64()), "keys": pa.array([], pa.binary())})
    cuts = np.flatnonzero((chunk[1:] != chunk[:-1]) | (block[1:] != block[:-1])) + 1
    first = np.concatenate(([0], cuts))
    offsets = (np.append(first, n) * keys.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(keys))])
    return pa.table({"chunk": chunk[first].astype(np.int64), "block": block[first].astype(np.int64), "keys": packed})
