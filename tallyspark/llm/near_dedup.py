"""Group near-duplicate documents with min-max hashing and exact checks.

1. A document is the set of its five-word shingles.  Equal sets are one node.
2. Min-max hashing keeps the smallest and the largest value under each of 65
   permutations: 130 signature values for 65 hash evaluations.  Five values make
   a band, 26 bands in all.  Sets that share 85 % miss each other in every band
   once in four million pairs.
3. Small buckets compare all their sets.  In a large bucket every set is compared
   with eight leaders, the sets that meet the most others over all bands: copies
   of one text lie around those.  Comparisons so grow with the bucket, not with
   its square.
4. Pairs from small buckets whose signatures cannot agree enough are dropped; all
   others are confirmed on their full shingle sets.
5. Confirmed links form components.
6. A large bucket may hold sets outside its largest component, such as pages of one
   template.  These are compared with all sets of the bucket, block by block: by
   signature, then on the full sets.  Only links between components leave a block, one
   for each set and component, so no link hides behind the leaders and the output does
   not grow with the square of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.hashing import mix
from tallyspark.llm.shingles import ShingleSets, shingle_sets
from tallyspark.workspace import reliable

SHINGLE_WORDS = 5
PERMUTATIONS = 65
BAND_VALUES = 5
SMALL_BUCKET = 24
LEADERS = 8  # of each larger bucket
BLOCK_SHINGLES = 1 << 18  # of the sets compared at once where leaders left several components
SCREEN_SLACK = 0.15  # over four standard deviations of a 130-value estimate

_MULTIPLIERS = np.random.default_rng(20260102).integers(1, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Words are runs
    of anything but space and the controls 9 to 13, with A-Z lower-cased.  A
    text of one to four words is one shingle; a null or empty text has none and
    is linked with nothing.

    One row per input row: ``doc_id, n_shingles, component_id`` (the smallest
    ``doc_id`` that links reach, its own included) and ``kept`` (``doc_id`` is
    ``component_id``).  A null ``doc_id`` is never the smallest; its row is kept
    only if nothing is linked with it.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    signed = reliable(docs.mapInArrow(_signatures, "doc_id long, row long, node long, n_shingles long, signature binary, bands array<long>"))
    nodes = signed.where("n_shingles > 0").select("node", "n_shingles", "signature", "bands").dropDuplicates(["node"])
    buckets = _buckets(nodes)
    links = _confirmed(reliable(_candidates(nodes, buckets, percent)), signed, docs, percent)
    components = connected_components(links)
    missed = _between_components(nodes, buckets, components, signed, docs, percent)
    if missed.take(1):
        components = connected_components(links.union(missed))
    grouped = signed.select("doc_id", "node", "n_shingles").join(components.withColumnRenamed("id", "node"), "node", "left")
    alone = F.when(F.col("n_shingles") == 0, F.xxhash64("doc_id", F.lit("alone"))).otherwise(F.col("node"))
    grouped = grouped.withColumn("component", F.coalesce("component", alone)).drop("node")
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component").select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group; the smallest doc_id of each group is kept."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _buckets(nodes: DataFrame) -> DataFrame:
    """``band, node, size``: the sets of every band value that several share."""
    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    sizes = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return reliable(in_bands.join(sizes, "band"))


def _candidates(nodes: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that share a band, to be confirmed."""
    small = buckets.where(F.col("size") <= SMALL_BUCKET).join(nodes.select("node", "signature"), "node")
    one, other = (small.select("band", F.col("node").alias(x), F.col("signature").alias(f"of_{x}")) for x in "ab")
    least = percent / 100 - SCREEN_SLACK
    met = one.join(other, "band").where("a < b").select("a", "b", "of_a", "of_b")
    likely = met.mapInArrow(lambda batches: _screened(batches, least), "a long, b long")

    # Leaders are named once for each bucket, and a set meets each of its leaders once.
    weight = buckets.groupBy("node").agg(F.sum("size").alias("met"))
    large = buckets.where(F.col("size") > SMALL_BUCKET).join(weight, "node").select("band", "node", "met")
    leaders = large.groupBy("band", F.pmod("node", F.lit(LEADERS)).alias("part")).agg(F.max(F.struct("met", "node")).alias("first"))
    leaders = leaders.groupBy("band").agg(F.collect_list("first.node").alias("leaders"))
    led = large.join(leaders, "band").groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("leaders"))).alias("leaders"))
    led = led.select(F.col("node").alias("a"), F.explode("leaders").alias("b")).where("a != b")
    return likely.union(led).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).repartition("a").distinct()


def _between_components(nodes: DataFrame, buckets: DataFrame, components: DataFrame, signed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` inside large buckets whose ends the leaders left in different components."""
    large = buckets.where(F.col("size") > SMALL_BUCKET).join(components.withColumnRenamed("id", "node"), "node", "left")
    large = large.join(nodes.select("node", "n_shingles"), "node").select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    parts = large.groupBy("band", "component").agg(F.sum("n_shingles").alias("n"))
    main = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("whole"))
    main = main.where("main.n < whole").select("band", F.col("main.component").alias("main"), "whole", (F.col("whole") - F.col("main.n")).alias("outside"))
    split = reliable(large.join(main, "band"))
    sets = _shingles_of(split.select("node").distinct(), signed, docs)
    full = split.join(nodes.drop("n_shingles").join(sets, "node"), "node")

    def blocks(shingles: str) -> Column:
        return F.ceil(F.col(shingles) / BLOCK_SHINGLES)

    members = F.collect_list(F.struct("node", "component", "signature", "bands", "shingles"))
    theirs = full.groupBy("band", F.pmod(F.xxhash64("node"), blocks("whole")).alias("block")).agg(members.alias("theirs"))
    ours = full.where("component != main").groupBy("band", "whole", F.pmod(F.xxhash64("node"), blocks("outside")).alias("part")).agg(members.alias("ours"))
    ours = ours.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks("whole") - 1)))
    met = ours.join(theirs, ["band", "block"]).select("band", "ours", "theirs")
    return reliable(met.mapInArrow(lambda batches: _linked_in_blocks(batches, percent), "a long, b long"))


def _confirmed(pairs: DataFrame, signed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _shingles_of(ends, signed, docs)
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b")
    return reliable(both.mapInArrow(lambda batches: _linked(batches, percent), "a long, b long"))


def _shingles_of(wanted: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """``node, shingles``: the whole shingle sets of the ``wanted`` nodes, made from one document of each."""
    holders = signed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    texts = docs.join(holders.select("row").distinct(), "row").select("doc_id", "text")
    return reliable(texts.mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]))


def _nodes(sets: ShingleSets) -> np.ndarray:
    """One number for each shingle set, whatever document holds it."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets.hashes), dtype=np.uint64)))
    return mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]] + np.diff(sets.bounds).astype(np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = 2 * PERMUTATIONS // BAND_VALUES
    for batch in batches:
        for sets in shingle_sets(batch.column(1), SHINGLE_WORDS):
            n = len(sets.texts)
            sizes = np.diff(sets.bounds)
            full = np.flatnonzero(sizes)
            values = np.zeros((n, 2 * PERMUTATIONS), dtype=np.uint32)
            if len(full):
                low, starts = (sets.hashes >> np.uint64(32)).astype(np.uint32), sets.bounds[:-1][full]
                for i, multiplier in enumerate(_MULTIPLIERS):
                    permuted = low * multiplier
                    values[full, i] = np.minimum.reduceat(permuted, starts)
                    values[full, PERMUTATIONS + i] = np.maximum.reduceat(permuted, starts)
            keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
            for i in range(BAND_VALUES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i::BAND_VALUES])
            offsets = pa.array(np.arange(n + 1, dtype=np.int32) * bands)
            signature = np.ascontiguousarray((values >> np.uint32(12)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(sets.texts.first, n),
                    batch.column(2).slice(sets.texts.first, n),
                    pa.array(_nodes(sets)),
                    pa.array(sizes.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * values.shape[1]), pa.py_buffer(signature)]),
                    pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "row", "node", "n_shingles", "signature", "bands"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in shingle_sets(batch.column(1), SHINGLE_WORDS):
            offsets = (sets.bounds * 8).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(sets.texts), [None, pa.py_buffer(offsets), pa.py_buffer(sets.hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(_nodes(sets)), packed], names=["node", "shingles"])


def _screened(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (_matrix(batch.column(i)) for i in (2, 3))
        yield _pairs(batch, (a == b).mean(axis=1) >= least if batch.num_rows else [])


def _linked_in_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of sets; a pair is compared only under the first band that it shares."""
    least = percent / 100 - SCREEN_SLACK
    for batch in batches:
        for i in range(batch.num_rows):
            band = batch.column(0)[i].as_py()
            ours, theirs = (_Block(batch.column(j)[i].values) for j in (1, 2))
            for at, shingles in enumerate(ours.shingles):
                likely = np.count_nonzero(theirs.signatures == ours.signatures[at], axis=1) >= least * theirs.signatures.shape[1]
                near = np.flatnonzero(likely & (theirs.components != ours.components[at]))
                near = near[ours.bands[at][(theirs.bands[near] == ours.bands[at]).argmax(axis=1)] == band]
                if not len(near):
                    continue
                others = [theirs.shingles[k] for k in near]
                sizes = np.array([len(other) for other in others])
                joined, own = np.concatenate(others), np.sort(shingles)
                found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
                near = near[100 * both >= percent * (len(own) + sizes - both)]
                near = near[np.unique(theirs.components[near], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), ours.nodes[at])), pa.array(theirs.nodes[near])], names=["a", "b"])


class _Block:
    """Sets packed as one list of structs."""

    def __init__(self, rows: pa.StructArray):
        self.nodes, self.components = (rows.field(k).to_numpy() for k in (0, 1))
        self.signatures = _matrix(rows.field(2))
        self.bands = rows.field(3).flatten().to_numpy().reshape(len(rows), -1)
        self.shingles = [np.frombuffer(value.as_buffer(), dtype=np.uint64) for value in rows.field(4)]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.uint8)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = np.zeros(batch.num_rows, dtype=bool)
        for i in range(batch.num_rows):
            a, b = (np.frombuffer(batch.column(j)[i].as_buffer(), dtype=np.uint64) for j in (2, 3))
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                good[i] = 100 * both >= percent * (len(a) + len(b) - both)
        yield _pairs(batch, good)


def _pairs(batch: pa.RecordBatch, chosen) -> pa.RecordBatch:
    return batch.select(["a", "b"]).filter(pa.array(chosen, pa.bool_()))
