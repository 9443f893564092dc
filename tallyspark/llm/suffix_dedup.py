"""Remove every 100-byte string that already occurred earlier in a corpus.

Repeats are found in a sparse suffix array that Spark keeps in sorted ranges:

1. Every 100-byte window picks an anchor, the 50-byte string in it with the
   smallest hash.  Equal windows pick equal anchors, so only suffixes that start
   at an anchor are needed.  Chunks of documents first exchange anchor hashes;
   anchors that occur once in the corpus are dropped.
2. The remaining suffixes, with the few bytes before them that their windows
   reach, are range-partitioned by their leading bytes; Spark samples the
   splitters.
3. Each range is cut into buckets between different leading strings.  A bucket
   sorts its windows with a multikey quicksort over 8-byte tokens, which goes on
   only where windows still tie.  Of equal windows the earliest stays.
4. Windows of leading strings that reach over the edge of a bucket are compared
   across buckets by their full content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.hashing import Texts, anchors, byte_hasher, covered, text_slices, window_room
from tallyspark.llm.key_exchange import PACKED, KeyBlocks, chunk_count, contains, deal_chunks

CHUNK_BYTES = 8 << 20
BUCKET_ROWS = 20_000
COMPARED_BYTES = 1 << 17  # at once

SUFFIXES = "chunk long, doc long, doc_id long, start long, before binary, suffix binary"
REPEATS = "chunk long, doc long, doc_id long, start long, stop long, edge binary"
KEPT_COLUMNS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def remove_earlier_strings(docs: DataFrame, length: int = 100, with_bytes: bool = True, carried: str | None = None) -> DataFrame:
    """Drop every byte inside a ``length``-byte string that also starts earlier.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Texts are UTF-8
    bytes, taken whole; matches never cross documents.  Earlier means a smaller
    ``doc_id`` (null first), or an earlier start in the same document.
    Overlapping matches count, and strings are judged on the input.  Rows that
    share a ``doc_id`` are ordered by text.

    One row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed runs), ``kept, kept_sha256``.  ``kept`` is null unless
    ``with_bytes``.  Null and empty texts have no bytes.  A ``carried`` column of
    ``docs`` follows, with the value of the same input row.
    """
    extra = [carried] if carried else []
    chunks, total = deal_chunks(docs, CHUNK_BYTES, *extra)
    columns = StructType([*StructType.fromDDL(KEPT_COLUMNS), *(docs.schema[name] for name in extra)])
    keys = KeyBlocks(chunk_count(total, 4 * CHUNK_BYTES), 32)
    by_chunk = chunks.groupBy("chunk")

    def send_anchors(table: pa.Table) -> pa.Table:
        found = [s.anchor_hash[~s.seen] for s in _spans(_in_order(table), length)]
        return keys.pack(table["chunk"][0].as_py(), keys.codes(np.concatenate(found)))

    def suffixes(table: pa.Table, hit: pa.Table) -> pa.Table:
        often, rows = keys.received(hit), [_SUFFIXES.empty_table()]
        table = _in_order(table)
        for spans in _spans(table, length):
            rows.append(spans.rows(~spans.seen & contains(often, keys.codes(spans.anchor_hash)), table))
        return pa.concat_tables(rows)

    def rewrite(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = _in_order(table)
        gone = _Removed(repeats)
        rows = [row for spans in _spans(table, length) for row in spans.kept(gone, table, with_bytes)]
        kept = pa.Table.from_pylist(rows, schema=_KEPT)
        for name in extra:
            kept = kept.append_column(name, table[name])
        return kept

    asked = by_chunk.applyInArrow(send_anchors, PACKED).groupBy("block").applyInArrow(lambda rows: keys.merge(rows), PACKED)
    ranges = by_chunk.cogroup(asked.groupBy("chunk")).applyInArrow(suffixes, SUFFIXES)
    ranges = ranges.repartitionByRange("suffix").sortWithinPartitions("suffix")
    found = ranges.mapInArrow(lambda batches: _buckets(batches, length), REPEATS)
    inside = found.where("edge is null").drop("edge")
    # One bucket sends a window once, so a window has at most one row per bucket here.
    across = found.where("edge is not null").withColumn("nth", F.row_number().over(Window.partitionBy("edge").orderBy("doc_id", "doc", "start")))
    repeats = inside.union(across.where("nth > 1").drop("edge", "nth"))
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(rewrite, columns)


def suffix_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier: counts and a digest of the remaining bytes."""
    kept = remove_earlier_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_bytes=False)
    return kept.drop("kept")


_SUFFIXES = pa.schema(
    [("chunk", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("before", pa.binary()), ("suffix", pa.binary())]
)
_REPEATS = pa.schema(
    [("chunk", pa.int64()), ("doc", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("edge", pa.binary())]
)
_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]
)


def _in_order(table: pa.Table) -> pa.Table:
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    return table.take(order)


class _Spans:
    """The windows of some documents, grouped by anchor into spans.

    Span i serves the windows that start in ``[low[i], high[i]]``; ``seen`` marks
    spans whose whole content occurred earlier in the chunk.
    """

    def __init__(self, texts: Texts, length: int):
        self.texts, self.length = texts, length
        gram = max(1, length // 2)
        starts = window_room(texts.bounds, length)
        if not len(starts):
            self.low = self.high = self.anchor = np.zeros(0, dtype=np.int64)
            self.anchor_hash = self.content = np.zeros(0, dtype=np.uint64)
            return
        hasher = byte_hasher(texts)
        grams = hasher.grams(gram)
        at = anchors(grams, starts, length - gram + 1)
        cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
        self.low = starts[np.concatenate(([0], cuts))]
        self.high = starts[np.append(cuts, len(starts)) - 1]
        self.anchor = at[np.concatenate(([0], cuts))]
        self.anchor_hash = grams[self.anchor]
        self.content = hasher.runs(self.low, self.high + length)

    def rows(self, chosen: np.ndarray, table: pa.Table) -> pa.Table:
        low, high, anchor = self.low[chosen], self.high[chosen], self.anchor[chosen]
        doc = np.searchsorted(self.texts.bounds, low, side="right") - 1
        row = doc + self.texts.first
        return pa.table(
            [
                np.full(len(low), table["chunk"][0].as_py()),
                row,
                table["doc_id"].take(pa.array(row)).combine_chunks(),
                low - self.texts.bounds[doc],
                _pieces(self.texts.data, low, anchor),
                _pieces(self.texts.data, anchor, high + self.length),
            ],
            schema=_SUFFIXES,
        )

    def kept(self, gone: _Removed, table: pa.Table, with_bytes: bool) -> Iterator[dict]:
        bounds, data = self.texts.bounds, self.texts.data
        low, high = gone.of(self.texts.first, bounds)
        low, high = np.concatenate((low, self.low[self.seen])), np.concatenate((high, self.high[self.seen]))
        removed = covered(low, high + self.length, len(data))
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = bounds[1:-1]
        inner = inner[inner < len(data)]
        opens[inner] = removed[inner]
        lost = np.concatenate(([0], np.cumsum(removed)))[bounds]
        runs = np.concatenate(([0], np.cumsum(opens)))[bounds]
        rest, left = data[~removed], bounds - lost
        for i in range(len(self.texts)):
            kept = rest[left[i] : left[i + 1]].tobytes()
            yield {
                "doc_id": table["doc_id"][self.texts.first + i].as_py(),
                "n_bytes": int(bounds[i + 1] - bounds[i]),
                "n_removed": int(lost[i + 1] - lost[i]),
                "n_spans": int(runs[i + 1] - runs[i]),
                "kept": kept if with_bytes else None,
                "kept_sha256": hashlib.sha256(kept).hexdigest(),
            }


def _spans(table: pa.Table, length: int) -> list[_Spans]:
    """The spans of one chunk, whose documents are in order."""
    parts = [_Spans(texts, length) for texts in text_slices(table["text"])]
    content = np.concatenate([part.content for part in parts])
    _, first, same = np.unique(content, return_index=True, return_inverse=True)
    again = np.flatnonzero(first[same] != np.arange(len(content)))
    seen = np.zeros(len(content), dtype=bool)
    seen[again] = _equal_bytes(parts, length, again, first[same[again]])
    for part, own in zip(parts, np.split(seen, np.cumsum([len(part.content) for part in parts[:-1]]))):
        part.seen = own
    return parts


def _equal_bytes(parts: list[_Spans], length: int, spans: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether spans of one chunk hold the same bytes as others; equal hashes alone remove nothing."""
    base = np.cumsum([0] + [len(part.texts.data) for part in parts])
    data = np.concatenate([part.texts.data for part in parts])
    low = np.concatenate([part.low + at for part, at in zip(parts, base)])
    sizes = np.concatenate([part.high - part.low for part in parts]) + length
    equal = sizes[spans] == sizes[others]
    rows = np.flatnonzero(equal)
    ends = np.cumsum(sizes[spans[rows]])
    for some in np.split(rows, np.searchsorted(ends, np.arange(COMPARED_BYTES, ends[-1] if len(ends) else 0, COMPARED_BYTES))):
        if len(some):
            size = sizes[spans[some]]
            starts = np.cumsum(size) - size
            at = np.arange(size.sum())
            differ = data[np.repeat(low[spans[some]] - starts, size) + at] != data[np.repeat(low[others[some]] - starts, size) + at]
            equal[some] = ~np.logical_or.reduceat(differ, starts)
    return equal


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """``data[start[i]:end[i]]`` for each i, as binary values."""
    sizes = end - start
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    take = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[take])])


class _Removed:
    """Window starts found to repeat earlier ones, by document of one chunk."""

    def __init__(self, repeats: pa.Table):
        doc, start, stop = (repeats[name].to_numpy() for name in ("doc", "start", "stop"))
        order = np.argsort(doc, kind="stable")
        self.doc, self.start, self.stop = doc[order], start[order], stop[order]

    def of(self, first: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.doc, [first, first + len(bounds) - 1])
        base = bounds[self.doc[a:b] - first]
        return self.start[a:b] + base, self.stop[a:b] + base


def _buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut one sorted range into buckets between different leading strings and resolve each.

    A leading string that may go on in another bucket or range is an edge.
    """
    held, open_start = [], True
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < BUCKET_ROWS:
            continue
        table = pa.Table.from_batches(held)
        cut = _last_change(table, length // 2)
        if cut:
            yield from _resolved(table.slice(0, cut), length, open_start, False)
            held, open_start = table.slice(cut).to_batches(), False
        else:  # one leading string fills the bucket and goes on
            yield from _resolved(table, length, True, True)
            held, open_start = [], True
    if held and sum(b.num_rows for b in held):
        yield from _resolved(pa.Table.from_batches(held), length, open_start, True)


def _leads(table: pa.Table, size: int) -> np.ndarray:
    """A number for each row's first ``size`` bytes."""
    lead = pc.binary_slice(table["suffix"], 0, size).combine_chunks()
    return lead.dictionary_encode().indices.to_numpy()


def _last_change(table: pa.Table, size: int) -> int:
    leads = _leads(table, size)
    changes = np.flatnonzero(leads[1:] != leads[:-1])
    return int(changes[-1]) + 1 if len(changes) else 0


def _resolved(table: pa.Table, length: int, open_start: bool, open_end: bool) -> Iterator[pa.RecordBatch]:
    leads = _leads(table, max(1, length // 2))
    spans = pc.binary_join_element_wise(table["before"].combine_chunks(), table["suffix"].combine_chunks(), b"")
    order = np.asarray(pc.sort_indices(table.select(["doc_id", "doc", "start"]), [(c, "ascending") for c in ("doc_id", "doc", "start")], null_placement="at_start"))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))

    # Equal spans: the earliest stands for all.
    same = spans.dictionary_encode().indices.to_numpy()
    earliest = np.full(same.max() + 1, len(order))
    np.minimum.at(earliest, same, rank)
    first = earliest[same] == rank
    offsets = np.frombuffer(spans.buffers()[1], dtype=np.int32)[spans.offset : spans.offset + len(spans) + 1].astype(np.int64)
    windows = np.diff(offsets) - length + 1
    later = np.flatnonzero(~first)
    out = [_found(table, later, np.zeros(len(later), np.int64), windows[later] - 1, None)]

    # Different spans with one leading string: compare window by window.
    edge = (open_start & (leads == leads[0])) | (open_end & (leads == leads[-1]))
    rows = np.flatnonzero(first & ((np.bincount(leads[first], minlength=leads.max() + 1)[leads] > 1) | edge))
    if len(rows):
        data = np.frombuffer(spans.buffers()[2], dtype=np.uint8)
        row = np.repeat(rows, windows[rows])
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows[rows]) - windows[rows], windows[rows])
        begin = offsets[row] + offset
        ranked, group = multikey_sort(data, begin, length)
        place = rank[row[ranked]]
        least = np.full(group[-1] + 1, len(order))
        np.minimum.at(least, group, place)
        keeps = np.zeros(len(row), dtype=bool)
        keeps[ranked[place == least[group]]] = True  # the windows of one row all differ: they share an anchor
        repeated = np.flatnonzero(~keeps)
        if len(repeated):
            breaks = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(row[repeated]) != 0)) + 1
            a, b = repeated[np.concatenate(([0], breaks))], repeated[np.append(breaks, len(repeated)) - 1]
            out.append(_found(table, row[a], offset[a], offset[b], None))
        asks = np.flatnonzero(keeps & edge[row])
        if len(asks):
            out.append(_found(table, row[asks], offset[asks], offset[asks], _pieces(data, begin[asks], begin[asks] + length)))
    yield from pa.concat_tables(out).to_batches()


def _found(table: pa.Table, rows: np.ndarray, start: np.ndarray, stop: np.ndarray, edge: pa.Array | None) -> pa.Table:
    picked = table.select(["chunk", "doc", "doc_id", "start"]).take(pa.array(rows)).combine_chunks()
    base = picked["start"].to_numpy()
    edge = pa.nulls(len(rows), pa.binary()) if edge is None else edge
    return pa.table([picked["chunk"], picked["doc"], picked["doc_id"], pa.array(base + start), pa.array(base + stop), edge], schema=_REPEATS)


def multikey_sort(data: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[b:b + length]``; returns their order and, along it, the number of each distinct string.

    A multikey quicksort with tokens of up to eight bytes: strings are split by
    one token, and only groups that still tie go on to the next.
    """
    order = np.arange(len(begin))
    group = np.zeros(len(begin), dtype=np.int64)
    active = np.arange(len(begin))  # places in ``order`` that still tie
    for depth in range(0, length, 8):
        token = np.zeros(len(active), dtype=np.uint64)
        for i in range(depth, min(depth + 8, length)):
            token = (token << np.uint64(8)) | data[begin[order[active]] + i]
        by = np.lexsort((token, group[active]))
        order[active] = order[active[by]]
        token, of = token[by], group[active]
        new = np.ones(len(active), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (of[1:] != of[:-1])
        group[active] = active[np.flatnonzero(new)][np.cumsum(new) - 1]  # a group is named by its first place
        size = np.diff(np.append(np.flatnonzero(new), len(active)))
        active = active[np.repeat(size, size) > 1]
        if not len(active):
            break
    first = np.ones(len(order), dtype=bool)
    first[1:] = group[1:] != group[:-1]
    return order, np.cumsum(first) - 1
