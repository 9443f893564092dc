"""Prove that each document a receiver holds is the one that was sent.

A manifest is a tree of SHA-256 hashes: documents are the leaves, every eight
neighbours have one parent, each language has a tree of its own and the language
trees hang under one root.  A parent keeps a copy of its hash state before each
child.  To check one document, the state before it is resumed with the received
leaf and the children to its right only, and so on up to the root.

Documents are numbered in order, cut into blocks of ``FAN ** LEVELS`` and hashed
block by block; the blocks' tops are the nodes of the next pass.  A language of any
size spreads over all tasks, and no task sees more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.ordinal import global_ordinal
from tallyspark.workspace import reliable

FAN = 8
LEVELS = 3  # hashed in one task
BLOCK = FAN**LEVELS
MAX_BROADCAST_LANGUAGES = 10_000

LEAVES = "doc_id long, lang string, leaf string, received string"
TOPS = "tree long, pos long, size long, digest string"
PROOFS = "tree long, pos long, subroot string, proof array<string>"
VERIFIED = "doc_id long, leaf string, subroot string, proof array<string>, folded_root string"


class Parent:
    """Some neighbouring nodes and their common hash, with the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.before = children, []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def slot(self, i: int) -> Slot:
        return Slot(self.before[i], b"".join(self.children[:i]), b"".join(self.children[i + 1 :]))


@dataclass
class Slot:
    """One child's place in its parent: the state before it, and the siblings on both sides."""

    before: object
    left: bytes
    right: bytes

    def digest_with(self, child: bytes) -> bytes:
        """The parent's hash if ``child`` stood here."""
        state = self.before.copy()
        state.update(child)
        state.update(self.right)
        return state.hexdigest().encode()


def verify_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """Fold every received document up to the manifest's root.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are ignored.
    ``received_text`` is the text that the receiver holds, an expression on ``docs``.
    For each row returns ``doc_id``, its ``leaf``, its language's ``subroot``, the
    ``root``, the ``proof`` (siblings to the left and to the right, level by level from
    the leaf up), ``folded_root`` and whether it is ``verified``.  Nulls are hashed as
    such and come first, rows with one ``doc_id`` are ordered by their leaf, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    columns = docs.select("doc_id", "lang", "source", "n_chars", "text", received_text.alias("received_text"))
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "leaf", "received")]
    leaves = reliable(columns.mapInArrow(_hashed, LEAVES))  # sorting reads its input twice, and texts are large
    ranked = global_ordinal(leaves, order, "place")
    trees = ranked.groupBy("lang").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    trees = reliable(global_ordinal(trees, [F.col("lang").asc_nulls_first()], "tree"))
    languages, largest = trees.agg(F.count("*"), F.max("size")).first()
    if not languages:
        return spark.createDataFrame([], VERIFIED + ", root string, verified boolean")
    small = F.broadcast(trees) if languages <= MAX_BROADCAST_LANGUAGES else trees
    leaves = ranked.join(small.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("start")).alias("pos"), "size", F.col("leaf").alias("digest"), "doc_id", "received"
    )
    passes = _passes(leaves, largest)
    subroots = passes[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(languages).alias("size"), "digest")
    upper = _passes(subroots, languages)
    root = upper[-1].first()["digest"]

    proofs = spark.createDataFrame([(0, 0, None, [])], PROOFS)
    for nodes in reversed(upper[:-1]):
        proofs = _with_proofs(nodes, proofs, _extended, PROOFS)
    if languages == 1:
        proofs = spark.createDataFrame([(0, 0, root, [])], PROOFS)
    proofs = proofs.select((F.col("pos") + 1).alias("tree"), F.lit(0).cast("long").alias("pos"), "subroot", "proof")
    for nodes in reversed(passes[1:-1]):
        proofs = _with_proofs(nodes, proofs, _extended, PROOFS)
    folded = _with_proofs(leaves, proofs, _folded, VERIFIED)
    return folded.withColumns({"root": F.lit(root), "verified": F.col("folded_root") == root})


def verified_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """:func:`verify_documents` with each proof as one hash of all its siblings."""
    proof = F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256")
    return verify_documents(docs, received_text).select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")


# -- leaves ---------------------------------------------------------------
def _field(value) -> bytes:
    if value is None:
        return b"-"
    value = str(value).encode()
    return b"%d:%s" % (len(value), value)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaf of every document as sent and as received."""
    for batch in batches:
        leaves, received = [], []
        for doc_id, lang, source, n_chars, text, got in zip(*batch.columns):
            state = sha256(b"".join(_field(v.as_py()) for v in (doc_id, source, lang, n_chars)))
            other = state.copy()
            for at, value, out in ((state, text, leaves), (other, got, received)):
                at.update(_field(value.as_py()))
                out.append(at.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(leaves, pa.string()), pa.array(received, pa.string())], names=["doc_id", "lang", "leaf", "received"]
        )


# -- up: blocks of nodes to their tops ------------------------------------
def _passes(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the tops of each pass, until every tree has one node; ``largest`` is the size of the largest tree."""
    passes = [nodes]
    while largest > 1:
        block = (F.col("pos") / BLOCK).cast("long").alias("block")
        tops = passes[-1].select("tree", block, "pos", "size", "digest").groupBy("tree", "block").applyInArrow(_top, TOPS)
        passes.append(reliable(tops))
        largest = -(-largest // BLOCK)
    return passes


def _top(block: pa.Table) -> pa.Table:
    block = block.sort_by("pos")
    size = block["size"][0].as_py()
    top, _ = _raised(_digests(block), size)
    return pa.table({"tree": block["tree"][:1], "pos": block["block"][:1], "size": [-(-size // BLOCK)], "digest": [top.decode()]})


def _digests(block: pa.Table, name: str = "digest") -> list[bytes]:
    return [d.encode() for d in block[name].to_pylist()]


def _raised(digests: list[bytes], size: int) -> tuple[bytes, list[list[Parent]]]:
    """The top of one block of a tree of ``size`` nodes, and the parents on each level below it."""
    levels: list[list[Parent]] = []
    while len(levels) < LEVELS if size > BLOCK else len(digests) > 1:
        levels.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
        digests = [parent.digest for parent in levels[-1]]
    return digests[0], levels


# -- down: proofs from the root to the leaves -----------------------------
def _with_proofs(nodes: DataFrame, proofs: DataFrame, function, schema: str) -> DataFrame:
    """Bring each block's nodes together with the proof of its top."""
    blocks = nodes.withColumn("block", (F.col("pos") / BLOCK).cast("long")).groupBy("tree", "block")
    return blocks.cogroup(proofs.groupBy("tree", "pos")).applyInArrow(function, schema)


def _slots(digests: list[bytes], size: int) -> Iterator[list[Slot]]:
    """For each node of a block its places on the way to the block's top; neighbours share the upper ones."""
    _, levels = _raised(digests, size)
    shared = [[parent.slot(i) for parent in parents for i in range(len(parent.children))] for parents in levels]
    for i in range(len(digests)):
        yield [slots[i // FAN**level] for level, slots in enumerate(shared)]


def _siblings(slots: list[Slot]) -> list[str]:
    return [side.decode() for slot in slots for side in (slot.left, slot.right)]


def _extended(nodes: pa.Table, top: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    above, subroot = top["proof"][0].as_py(), top["subroot"][0].as_py()
    digests = _digests(nodes)
    proofs = [_siblings(slots) + above for slots in _slots(digests, nodes["size"][0].as_py())]
    subroots = nodes["digest"] if subroot is None else [subroot] * len(digests)
    return pa.table({"tree": nodes["tree"], "pos": nodes["pos"], "subroot": subroots, "proof": pa.array(proofs, pa.list_(pa.string()))})


def _folded(nodes: pa.Table, top: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    above, subroot = top["proof"][0].as_py(), top["subroot"][0].as_py()
    upper = [Slot(sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(above[::2], above[1::2])]
    digests, proofs, roots = _digests(nodes), [], []
    for slots, node in zip(_slots(digests, nodes["size"][0].as_py()), _digests(nodes, "received")):
        for slot in slots + upper:
            node = slot.digest_with(node)
        proofs.append(_siblings(slots) + above)
        roots.append(node.decode())
    return pa.table(
        {
            "doc_id": nodes["doc_id"],
            "leaf": nodes["digest"],
            "subroot": pa.array([subroot] * len(digests), pa.string()),
            "proof": pa.array(proofs, pa.list_(pa.string())),
            "folded_root": pa.array(roots, pa.string()),
        }
    )
