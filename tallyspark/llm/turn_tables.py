"""Cheapest repairs of a turn sequence, looked up in blocks of turns.

A repaired conversation may open with a system turn; then user and assistant
alternate, and the assistant speaks last.  Turns are kept, given another role or
deleted, and empty ones are inserted.  What the rest of a conversation costs from
each state is a vector of four numbers.  Less its minimum, only a few vectors ever
occur, so for every vector and every block of ``BLOCK`` symbols the vector before
the block is computed once (the method of the Four Russians).  A conversation is
read from its end, one lookup a block; then each block is opened again from its end
to find, for each state, the first of the cheapest edits in the order D, I, K, R.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Symbols of turns: role (system, user, assistant, other) * 2, plus 1 if the text breaks off.
OTHER, BLANK, REPEATED, NOTHING = 3, 8, 9, 10
SYMBOLS = 11
BLOCK = 4

# States, by the turn before.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_TURN = (USER, USER, ASSISTANT, USER)  # what an inserted turn leads to
ENDING = ("", "II", "I", "")  # inserts that end a conversation
DELETE, INSERT, REROLE, BROKEN = 4, 3, 3, 3  # costs

WHITE = " \t\n\v\f\r"


def symbol_of(role: str, text: str) -> int:
    said = text.rstrip(WHITE)
    if not said:
        return BLANK
    return ("sua".find(role[0]) % 4 if role else OTHER) * 2 + (said[-1] not in ".!?")


def cost_of(edit: str, symbol: int) -> int:
    """What one edit costs; ``symbol`` is that of the turn it is applied to."""
    if edit == "D":
        return DELETE
    return INSERT if edit == "I" else REROLE * (edit == "R") + BROKEN * (symbol % 2)


def after_keeping(symbol: int, state: int) -> int | None:
    """The state after a turn that keeps its role; None if it may not stand there."""
    role = symbol // 2
    if role == 0:
        return SYSTEM if state == START else None
    return NEXT_TURN[state] if role + 1 == NEXT_TURN[state] else None


def _choices(symbol: int, state: int, after: tuple) -> list[tuple[str, int, int]]:
    """``(edit, cost of the rest, next state)`` of the edits that use up a turn."""
    out = [("D", DELETE + after[state], state)]
    if symbol < BLANK:
        kept = after_keeping(symbol, state)
        if kept is not None:
            out.append(("K", cost_of("K", symbol) + after[kept], kept))
        out.append(("R", cost_of("R", symbol) + after[NEXT_TURN[state]], NEXT_TURN[state]))
    return out


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT_TURN[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _before(symbol: int, after: tuple) -> tuple[int, ...]:
    if symbol == NOTHING:
        return after
    return _with_inserts([min(c for _, c, _ in _choices(symbol, state, after)) for state in range(4)])


def _reduced(costs: tuple) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(1)
def tables() -> tuple[list[tuple], np.ndarray]:
    """All reduced vectors, that of the end first, and the one before each vector and block."""
    vectors = [_reduced(tuple(INSERT * len(e) for e in ENDING))]
    steps: list[list[int]] = []
    while len(steps) < len(vectors):
        row = []
        for symbol in range(SYMBOLS):
            found = _reduced(_before(symbol, vectors[len(steps)]))
            if found not in vectors:
                vectors.append(found)
            row.append(vectors.index(found))
        steps.append(row)
    one = np.array(steps, dtype=np.int32)
    blocks = one
    for _ in range(BLOCK - 1):  # one more symbol in front of what is known
        blocks = one[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, blocks


def block_codes(symbols: list[int]) -> list[int]:
    """The blocks of a sequence; the last is filled up with ``NOTHING``."""
    filled = np.full(-(-len(symbols) // BLOCK) * BLOCK, NOTHING)
    filled[: len(symbols)] = symbols
    return (filled.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()


@lru_cache(1 << 16)
def opened(block: int, after: int) -> tuple[tuple[str, int], ...]:
    """For each state before the block, its edits and the state after it; ``after`` is the vector behind it."""
    symbols = [block // SYMBOLS**i % SYMBOLS for i in range(BLOCK - 1, -1, -1)]
    costs = [tables()[0][after]]
    for symbol in reversed(symbols):
        costs.insert(0, _before(symbol, costs[0]))
    out = []
    for state in range(4):
        edits = ""
        for i, symbol in enumerate(symbols):
            while symbol != NOTHING:
                insert = ("I", INSERT + costs[i][NEXT_TURN[state]], NEXT_TURN[state])
                choices = sorted([*_choices(symbol, state, costs[i + 1]), insert])
                edit, state = next((e, s) for e, c, s in choices if c == costs[i][state])
                edits += edit
                if edit != "I":
                    break
        out.append((edits, state))
    return tuple(out)


def cheapest_edits(symbols: list[int], state: int = START, after: int = 0) -> tuple[str, int]:
    """The edits of some turns and the state after them; ``after`` is the vector behind them, 0 at the end."""
    codes, step = block_codes(symbols), tables()[1]
    behind = []
    for code in reversed(codes):
        behind.append(after)
        after = int(step[after, code])
    edits = []
    for code, vector in zip(codes, reversed(behind)):
        part, state = opened(code, vector)[state]
        edits.append(part)
    return "".join(edits), state


def passage(symbols: list[int]) -> tuple[list[int], list[int]]:
    """What some turns do, whatever surrounds them.

    For each vector behind them the vector before them; and for each vector behind
    and each state before them, in turn, the state after them.
    """
    codes, step = block_codes(symbols), tables()[1]
    vectors = np.arange(len(step))
    behind = []
    for code in reversed(codes):
        behind.append(vectors)
        vectors = step[vectors, code]
    ends = []
    for i in range(len(step)):
        states = list(range(4))
        for code, at in zip(codes, reversed(behind)):
            ways = opened(code, int(at[i]))
            states = [ways[state][1] for state in states]
        ends += states
    return vectors.tolist(), ends
