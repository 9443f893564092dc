"""Nearest neighbours by a block matrix join with 8-bit products.

Vectors are packed into blocks.  Every block of queries meets every block of
candidates once, as one tile:

1. Vectors are scaled to whole numbers from -127 to 127.  One matrix product of
   the tile gives all inner products up to a rounding error whose bound follows
   from the scales and the sums of magnitudes.
2. A pair survives if its upper bound reaches the k-th best lower bound of its
   query in the tile, so no neighbour is lost.
3. Surviving pairs are computed again in double precision, and each tile sends the
   k best of each query.  A heap merges the tiles' lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192

BLOCKS = "block long, ids binary, vectors binary"
NEIGHBOURS = "query_id long, rank int, vec_id long, score double"


def nearest_by_product(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, none but exact results.

    Both tables need ``vec_id`` and ``embedding`` (float or double numbers);
    others are ignored.  A candidate with the query's own ``vec_id`` is left out.
    Ties go to the smaller ``vec_id``.  Vectors take no part if they are null,
    empty, zero, hold a null or non-finite number, have no ``vec_id``, or differ
    in length from most.  Repeated candidates count once for each.  Each query id
    has one list, however many rows it has; if their vectors differ, a candidate
    counts by its largest product with any of them.

    Columns: ``query_id, rank`` (from 1), ``vec_id, score`` (the product of the
    original vectors, in double precision).
    """
    queries, vectors = _usable(queries), _usable(vectors)
    common = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return queries.sparkSession.createDataFrame([], NEIGHBOURS)
    width = common["length"]
    left, right = (_blocks(t.where(F.size("embedding") == width), rows) for t, rows in ((queries, QUERY_BLOCK), (vectors, CANDIDATE_BLOCK)))
    blocks = right[1]
    tiles = left[0].withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumnRenamed("ids", "query_ids").withColumnRenamed("vectors", "query_vectors")
    tiles = tiles.drop("block").join(right[0].withColumnRenamed("block", "at"), "at").select("query_ids", "query_vectors", "ids", "vectors")
    best = tiles.mapInArrow(lambda batches: _tiles(batches, width, k), "query_id long, vec_ids array<long>, scores array<double>")
    return best.groupBy("query_id").applyInArrow(lambda lists: _merged(lists, k), NEIGHBOURS)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_by_product(vectors.where("vec_id % 20 = 0"), vectors)


def _usable(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors dealt by id into blocks of about ``rows``, and the number of blocks."""
    blocks = 1 + vectors.count() // rows
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(_packed, BLOCKS), blocks


def _packed(table: pa.Table) -> pa.Table:
    order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)[order]
    ids = table["vec_id"].to_numpy()[order]
    return pa.table({"block": [table["block"][0].as_py()], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers of 8 bits, the scale of each vector, and the sum of its magnitudes."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.abs(small.astype(np.float64)).sum(axis=1)


def _tiles(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            query_ids, ids = (np.frombuffer(batch.column(c)[row].as_buffer(), dtype=np.int64) for c in (0, 2))
            queries, vectors = (np.frombuffer(batch.column(c)[row].as_buffer()).reshape(-1, width) for c in (1, 3))
            query_ids, found = _tile(query_ids, queries, ids, vectors, k)
            offsets = np.concatenate(([0], np.cumsum([len(x[0]) for x in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(query_ids),
                    pa.ListArray.from_arrays(offsets, np.concatenate([x[0] for x in found])),
                    pa.ListArray.from_arrays(offsets, np.concatenate([x[1] for x in found])),
                ],
                names=["query_id", "vec_ids", "scores"],
            )


def _tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The distinct query ids, and the ``k`` best candidates of the tile for each, best first.

    Rows of one query id are neighbours, and all are in the same block.
    """
    small_q, scale_q, sum_q = _quantised(queries)
    small_v, scale_v, sum_v = _quantised(vectors)
    # Sums of 8-bit products are whole numbers, exact in 32-bit floats up to 1,000 dimensions.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    scales = scale_q[:, None] * scale_v
    about = scales * (small_q.astype(kind) @ small_v.astype(kind).T)
    error = scales * (0.5 * (sum_q[:, None] + sum_v) + 0.25 * queries.shape[1]) * (1 + 1e-9)
    own = query_ids[:, None] == ids
    lower = np.where(own, -np.inf, about - error)
    least = np.partition(lower, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    new = np.append(True, query_ids[1:] != query_ids[:-1])
    out = []
    for row, survive in enumerate((about + error >= least[:, None]) & ~own):
        near = np.flatnonzero(survive)
        score = (vectors[near] * queries[row]).sum(axis=1)
        if not new[row]:
            near, score = (np.concatenate(both) for both in zip(out.pop(), (near, score)))
            order = np.lexsort((-score, near))
            near, score = near[order], score[order]
            near, best = np.unique(near, return_index=True)
            score = score[best]
        order = np.lexsort((ids[near], -score))[:k]
        out.append((near[order], score[order]))
    return query_ids[new], [(ids[near], score) for near, score in out]


def _merged(lists: pa.Table, k: int) -> pa.Table:
    """Merge the tiles' sorted lists of one query."""
    parts = sorted(zip(lists["vec_ids"].to_pylist(), lists["scores"].to_pylist()))
    merged = heapq.merge(*([(-s, v) for v, s in zip(ids, scores)] for ids, scores in parts))
    best = [pair for pair, _ in zip(merged, range(k))]
    query = lists["query_id"][0].as_py()
    return pa.table(
        {
            "query_id": pa.array([query] * len(best), pa.int64()),
            "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            "vec_id": pa.array([v for _, v in best], pa.int64()),
            "score": pa.array([-s for s, _ in best], pa.float64()),
        }
    )
