"""All conversations below are made up for the tests."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from tallyspark.llm.turn_repair import conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, cost int"
WHITE = " \t\n\v\f\r"


def cheapest(turns):
    """Least cost and first edits by trying them all; ``turns`` are (role initial, must go, breaks off)."""

    @lru_cache(None)
    def best(i, last, inserts):
        out = [(0, "")] if i == len(turns) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        options = [("I", 3, i, due)] if inserts < 3 else []
        if i < len(turns):
            role, must_go, broken = turns[i]
            options.append(("D", 4, i + 1, last))
            if not must_go:
                options.append(("R", 3 + 3 * broken, i + 1, due))
                if role == due or role == "s" and last == "":
                    options.append(("K", 3 * broken, i + 1, role))
        for edit, cost, at, now in options:
            rest = best(at, now, inserts + 1 if edit == "I" else 0)
            if rest:
                out.append((cost + rest[0], edit + rest[1]))
        return min(out, default=None)

    return best(0, "", 0)


def brute_force(rows):
    by_conversation = {}
    for conv_id, turn, role, text, *_ in rows:
        by_conversation.setdefault(conv_id, []).append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    out = []
    for conv_id, turns in by_conversation.items():
        turns.sort()
        faults, seen = [], set()
        for _, _, role, text in turns:
            said = text.strip(WHITE)
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
        cost, audit = cheapest(tuple((t[2][0], f in ("blank", "duplicate"), f == "truncated") for t, f in zip(turns, faults)))
        repaired, at = [], 0
        for edit in audit:
            due = "assistant" if repaired and repaired[-1][0] == "u" else "user"
            if edit != "D":
                repaired.append(f"{turns[at][2] if edit == 'K' else due}:{turns[at][3] if edit != 'I' else ''}")
            at += edit != "I"
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][0] + b[2][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        out.append((conv_id, gaps, *counts, illegal, cost, audit, sha256("\n".join(repaired).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why", "", None, " \t", "é?", "line\nline. "]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) or None, "x", 1) for c in range(60) for _ in range(rng.randint(1, 9))]
    tidy = ["user", "assistant"] * 30
    rows += [(100, i, role, f"Turn {i}.", "x", 1) for i, role in enumerate(tidy) if i % 7]
    rows += [(None, i, rng.choice(roles), rng.choice(texts), "x", 1) for i in range(40)]
    return rows + rows[:5]


@pytest.mark.parametrize("part_turns", [4096, 7])
def test_matches_brute_force(spark, part_turns):
    rows = made_up_turns(part_turns)
    got = conversation_report(spark.createDataFrame(rows, SCHEMA), part_turns).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "tool", "Result."), (1, 3, "user", "Thanks.")]
    row = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [(t["role"], t["text"]) for t in row["repaired"]] == [("system", "Be kind."), ("user", ""), ("assistant", "Hello."), ("user", "Result."), ("assistant", "Thanks.")]
    assert (row["audit"], row["cost"]) == ("KIKRR", 9)


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
