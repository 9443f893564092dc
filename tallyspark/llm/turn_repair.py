"""Repair conversations whose turns are damaged, at the least cost.

Blank and repeated turns go; roles must alternate (see :mod:`turn_tables`).  One
conversation is normally repaired in one piece.  One of more than ``PART_TURNS``
turns is cut into parts: each part says what it does to any vector behind it and any
state before it, those few numbers are chained along the conversation, and then
every part is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.turn_tables import BLANK, ENDING, NEXT_TURN, REPEATED, SYSTEM, USER, cheapest_edits, cost_of, passage, symbol_of
from tallyspark.operators.ordinal import global_ordinal
from tallyspark.workspace import reliable

PART_TURNS = 4096
ADJACENT = ("su", "ua", "au")

PARTS = (
    "conv_id long, part long, first_turn long, last_turn long, turns long, first_role string, last_role string, "
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
)
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """The repaired turns and the edits that led to them.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are
    taken in order of ``turn``, nulls first, then role and text; a null role or text
    counts as one space, a null ``conv_id`` as one more conversation.  A conversation
    is one row, or one row for each ``part`` if it has over ``part_turns`` turns.
    ``audit`` has the initial of each edit: Keep, Rerole, Delete, Insert.
    """
    whole, cut = _parts(turns, part_turns)
    return whole.unionByName(cut) if cut else whole


def conversation_report(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation: its faults, the edits and a hash of the repaired turns.

    The hash runs over all text of a conversation in order, so one task reads the
    repaired parts of a very long one, a part at a time.
    """
    whole, cut = _parts(turns, part_turns)
    report = whole.mapInArrow(_summed, REPORT)
    if cut:
        in_order = cut.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        report = report.unionByName(in_order.mapInArrow(_summed, REPORT))
    return report


def _parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """Conversations repaired in one piece, and the parts of longer ones if there are any."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    long = reliable(turns.groupBy("conv_id").count().where(F.col("count") > part_turns).select(F.col("conv_id").alias("of")))
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    any_long = not long.isEmpty()
    whole = turns.join(long, same, "left_anti") if any_long else turns
    whole = whole.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_whole_repaired, PARTS)
    if not any_long:
        return whole, None

    placed = global_ordinal(turns.join(long, same, "left_semi"), order, "place")
    placed = placed.withColumn("part", (F.col("place") / part_turns).cast("long"))
    marks = placed.mapInArrow(_marked, "conv_id long, part long, place long, symbol int, said binary")
    first = marks.groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    seen = F.col("first").isNull() & (F.col("symbol") != BLANK)
    symbols = marks.join(first, "place", "left").withColumn("symbol", F.when(seen, REPEATED).otherwise(F.col("symbol")))
    passages = reliable(
        symbols.select("conv_id", "part", "place", "symbol").groupBy("conv_id", "part")
        .applyInArrow(_passage, "conv_id long, part long, symbols array<int>, vectors array<int>, states array<int>")
    )
    chained = passages.drop("symbols").groupBy("conv_id").applyInArrow(_chained, "conv long, at long, last boolean, after int, state int")
    guided = passages.join(chained, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("part") == F.col("at")))
    guided = guided.select("conv_id", "part", "symbols", "last", "after", "state")
    cut = placed.groupBy("conv_id", "part").cogroup(guided.groupBy("conv_id", "part")).applyInArrow(_part_repaired, PARTS)
    return whole, cut


# -- one conversation, or one part of it ----------------------------------
def _repaired(conv_id, part: int, rows: list[tuple], symbols: list[int], state: int = 0, after: int = 0, last: bool = True) -> dict:
    """A row of ``PARTS``; ``rows`` are ``(turn, role, text)`` in order."""
    start = state
    edits, state = cheapest_edits(symbols, state, after)
    if last:
        edits += ENDING[state]
    numbered = sorted({turn for turn, _, _ in rows if turn is not None})
    initials = [role[:1] for _, role, _ in rows]
    kept, cost = _applied(edits, rows, symbols, start)
    return {
        "conv_id": conv_id,
        "part": part,
        "first_turn": numbered[0] if numbered else None,
        "last_turn": numbered[-1] if numbered else None,
        "turns": len(numbered),
        "first_role": initials[0],
        "last_role": initials[-1],
        "blank": symbols.count(BLANK),
        "duplicate": symbols.count(REPEATED),
        "truncated": sum(s < BLANK and s % 2 for s in symbols),
        "illegal": sum(a + b not in ADJACENT for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": kept,
    }


def _applied(edits: str, rows: list[tuple], symbols: list[int], state: int) -> tuple[list[dict], int]:
    """The turns that the edits leave, and what the edits cost."""
    out, cost, at = [], 0, 0
    for edit in edits:
        symbol = symbols[at] if edit != "I" else 0
        cost += cost_of(edit, symbol)
        if edit != "D":
            system = edit == "K" and symbol // 2 == 0
            state = SYSTEM if system else NEXT_TURN[state]
            role = rows[at][1] if edit == "K" else "user" if state == USER else "assistant"
            out.append({"role": role, "text": "" if edit == "I" else rows[at][2]})
        at += edit != "I"
    return out, cost


def _table(rows: list[dict]) -> pa.RecordBatch:
    numbers = "conv_id part first_turn last_turn turns blank duplicate truncated illegal cost".split()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = dict.fromkeys(numbers, pa.int64()) | {"repaired": pa.list_(turn)}
    names = [column.split()[0] for column in PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names=names)


def _whole_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations that follow one another, each of them complete."""
    done, rows, current = [], [], None
    for batch in batches:
        for conv_id, *row in zip(*[column.to_pylist() for column in batch.columns]):
            if rows and conv_id != current:
                done.append(_repaired(current, 0, rows, _symbols(rows)))
                rows = []
            current = conv_id
            rows.append(tuple(row))
        if done:
            yield _table(done)
            done = []
    if rows:
        yield _table([_repaired(current, 0, rows, _symbols(rows))])


def _symbols(rows: Iterable[tuple]) -> list[int]:
    out, seen = [], set()
    for _, role, text in rows:
        symbol = symbol_of(role, text)
        out.append(REPEATED if symbol != BLANK and (role, text) in seen else symbol)
        seen.add((role, text))
    return out


# -- long conversations ---------------------------------------------------
def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn's symbol, repeats aside, and a hash of its role and text."""
    for batch in batches:
        said = list(zip(batch["role"].to_pylist(), batch["text"].to_pylist()))
        symbols = pa.array([symbol_of(*turn) for turn in said], pa.int32())
        hashes = pa.array([md5(f"{len(role)}:{role}{text}".encode()).digest() for role, text in said], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], batch["place"], symbols, hashes], names=["conv_id", "part", "place", "symbol", "said"])


def _passage(part: pa.Table) -> pa.Table:
    symbols = part.sort_by("place")["symbol"].to_pylist()
    vectors, states = passage(symbols)
    numbers = pa.list_(pa.int32())
    lists = {name: pa.array([values], numbers) for name, values in (("symbols", symbols), ("vectors", vectors), ("states", states))}
    return pa.table({"conv_id": part["conv_id"][:1], "part": part["part"][:1], **lists})


def _chained(parts: pa.Table) -> pa.Table:
    """The vector behind each part, found from the last part back, then the state before each from the first on."""
    parts = parts.sort_by("part")
    vectors, states = parts["vectors"], parts["states"]
    behind, after = [], 0
    for i in reversed(range(len(parts))):
        behind.insert(0, after)
        after = vectors[i][after].as_py()
    before, state = [], 0
    for i, vector in enumerate(behind):
        before.append(state)
        state = states[i][4 * vector + state].as_py()
    last = [i == len(parts) - 1 for i in range(len(parts))]
    return pa.table({"conv": parts["conv_id"], "at": parts["part"], "last": last, "after": pa.array(behind, pa.int32()), "state": pa.array(before, pa.int32())})


def _part_repaired(turns: pa.Table, guide: pa.Table) -> pa.Table:
    turns = turns.sort_by("place")
    rows = list(zip(*[turns[name].to_pylist() for name in ("turn", "role", "text")]))
    g = guide.to_pylist()[0]
    return pa.Table.from_batches([_table([_repaired(g["conv_id"], g["part"], rows, g["symbols"], g["state"], g["after"], g["last"])])])


# -- report ---------------------------------------------------------------
class _Sum:
    """Adds up the parts of one conversation."""

    COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self, conv_id):
        self.conv_id, self.counts = conv_id, dict.fromkeys(self.COUNTS, 0)
        self.first = self.last = self.role = None
        self.turns, self.audit, self.hash, self.join = 0, [], sha256(), ""

    def add(self, part: dict) -> None:
        for name in self.COUNTS:
            self.counts[name] += part[name]
        if self.role is not None:
            self.counts["illegal"] += self.role + part["first_role"] not in ADJACENT
        self.role = part["last_role"]
        if part["turns"]:
            self.turns += part["turns"] - (self.last == part["first_turn"])
            self.first = part["first_turn"] if self.first is None else self.first
            self.last = part["last_turn"]
        self.audit.append(part["audit"])
        for turn in part["repaired"]:
            self.hash.update(f"{self.join}{turn['role']}:{turn['text']}".encode())
            self.join = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.counts.values(), "".join(self.audit), self.hash.hexdigest())


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPORT.split(", ")]

    def table(rows):
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    current, done = None, []
    for batch in batches:
        for i in range(batch.num_rows):  # one part at a time: they may be large
            part = batch.slice(i, 1).to_pylist()[0]
            if current and part["conv_id"] != current.conv_id:
                done.append(current.row())
                current = None
            current = current or _Sum(part["conv_id"])
            current.add(part)
        if done:
            yield table(done)
            done = []
    if current:
        yield table([current.row()])
