"""Conversation repair against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lineforge.llm.conversations import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
FULL = {"u": "user", "a": "assistant"}


def brute_force(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Least (cost, audit) and its lines over all repairs of turns given by role, text and fault."""
    best = {"": (0, "", [])}

    def better(states: dict, state: str, way: tuple) -> None:
        if state not in states or way[:2] < states[state][:2]:
            states[state] = way

    def insertions(states: dict) -> dict:
        for _ in range(4):
            for state, (cost, audit, lines) in list(states.items()):
                for role in "ua":
                    if (state, role) in NEXT:
                        better(states, NEXT[state, role], (cost + 2, audit + "I", [*lines, f"{FULL[role]}:"]))
        return states

    for role, text, fault in turns:
        after: dict = {}
        for state, (cost, audit, lines) in insertions(best).items():
            better(after, state, (cost + 3, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if (state, role[:1]) in NEXT:
                better(after, NEXT[state, role[:1]], (cost, audit + "K", [*lines, f"{role}:{text}"]))
            for short in "ua":
                if (state, short) in NEXT:
                    better(after, NEXT[state, short], (cost + 2, audit + "R", [*lines, f"{FULL[short]}:{text}"]))
        best = after
    return min((way for state, way in insertions(best).items() if state in ("", "a")), key=lambda way: way[:2])


def audit_of(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    cost, steps = cheapest_edits(turns)
    return cost, "".join(s.sign for s in steps).translate(str.maketrans("uaUA", "IIRR"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("uuaas?"), st.sampled_from([None, None, "truncated", "blank", "duplicate"])), max_size=60))
def test_cheapest_edits(turns):
    assert audit_of(turns) == brute_force([(initial, "", fault) for initial, fault in turns])[:2]


def test_a_very_long_conversation():
    choose = random.Random(1)
    turns = [(choose.choice("uas?"), choose.choice([None, "truncated", "blank"])) for _ in range(20_000)]
    cost, steps = cheapest_edits(turns)
    assert cost == sum(s.cost for s in steps)
    assert sum(s.turns for s in steps) == len(turns)


def rows_of(conversation: list[tuple]) -> list[tuple[str, str, str | None]]:
    ordered = sorted(conversation, key=lambda r: (r[1] is not None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()))
    seen, out = set(), []
    for _, _, role, text in ordered:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    choose = random.Random(2)
    texts = ["Good day.", "And so on", " \t", "", None, "Really?\n", "No!", "é\xa0.", "x" * 5000 + "."]
    rows = [
        (choose.choice([None, *range(60)]), choose.choice([None, 0, 1, 2, 3, 5, -4]), choose.choice(["user", "assistant", "system", "tool", "", None]), choose.choice(texts))
        for _ in range(500)
    ]
    return [*rows, *rows[:40], *[(99, i, "user", f"Turn {i}.") for i in range(700)]]


def test_report_and_turns(spark, conversations):
    grouped = defaultdict(list)
    for row in conversations:
        grouped[row[0]].append(row)
    frame = spark.createDataFrame([(*r, "more") for r in conversations], SCHEMA + ", place string")
    report = {r.conv_id: r for r in repair_report(frame).collect()}
    assert report.keys() == grouped.keys()
    for key, rows in grouped.items():
        turns, found = rows_of(rows), report[key]
        cost, audit, lines = brute_force(turns)
        assert (found.cost, found.audit) == (cost, audit)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [found.blank, found.duplicate, found.truncated] == [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        assert found.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        numbers = {r[1] for r in rows if r[1] is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_turns_in_order(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?")]
    turns = repair_conversations(spark.createDataFrame(rows, SCHEMA)).turns.orderBy("place", "part")
    assert [(r.role, r.text) for r in turns.collect()] == [("user", ""), ("assistant", "Hello."), ("user", "Why?"), ("assistant", "")]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
