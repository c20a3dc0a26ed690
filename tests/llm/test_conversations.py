"""Conversation repair against trying out all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

from ledgerflow.llm import conversation_repair as repair
from ledgerflow.llm.conversation_repair import repair_conversations, repair_reports
from tests.conftest import spark

TURNS = "conv_id long, turn long, role string, text string, at string, edit int"


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best repair of (initial, fault) turns, by following every way there is."""
    best: dict[str, tuple[int, str]] = {"": (0, "")}

    def inserted(ways):
        for _ in range(3):
            for seen, (cost, letters) in list(ways.items()):
                for initial in "ua":
                    if _open(seen + initial):
                        way = (cost + 3, letters + "I")
                        ways[_short(seen + initial)] = min(way, ways.get(_short(seen + initial), way))
        return ways

    for initial, fault in turns:
        after: dict[str, tuple[int, str]] = {}
        for seen, (cost, letters) in inserted(best).items():
            options = [(seen, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(_short(seen + initial), extra, "K")] * _open(seen + initial)
                options += [(_short(seen + new), 3 + extra, "R") for new in "ua" if _open(seen + new)]
            for then, more, letter in options:
                way = (cost + more, letters + letter)
                after[then] = min(way, after.get(then, way))
        best = after
    return min(way for seen, way in inserted(best).items() if seen == "" or seen.endswith("a"))


def _open(initials: str) -> bool:
    """Whether a sound conversation can begin like this."""
    rest = initials.removeprefix("s")
    return rest == ("ua" * len(rest))[: len(rest)]


def _short(initials: str) -> str:
    # what may follow depends on the last turn only
    return "ua" if initials.endswith("a") else "u" if initials.endswith("u") else initials


def test_edits_are_the_cheapest_and_first_ones():
    codes = {None: 0, "truncated": repair.CUT_OFF, "blank": repair.MUST_GO}
    kinds = {"s": 1, "u": 2, "a": 3, "x": 0}
    pick = random.Random(4)
    every = [*itertools.product("suax", repeat=4)] + [pick.choices("suax", k=pick.randint(1, 12)) for _ in range(600)]
    for initials in every:
        turns = [(initial, pick.choice([None, None, "truncated", "blank"])) for initial in initials]
        code = bytes(kinds[initial] + codes[fault] for initial, fault in turns)
        for size in (3, 100):
            parts = [code[at : at + size] for at in range(0, len(code), size)]
            states = repair.crossings([[repair._forwards(part, start) for start in range(4)] for part in parts])
            letters = "".join("".join(repair.cheapest_edits(part, *ends)) for part, ends in zip(parts, itertools.pairwise(states)))
            letters += "I" * repair.ENDING[states[-1]]
            assert letters == _cheapest(turns)[1], turns


# Made-up chats: sound, with every fault, with nulls and ties, and one that spans segments.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", " \t"), (1, "user", "No end"), (1, "user", "No end"), (5, None, "Odd?"), (7, "assistant", None)],
    3: [(None, "assistant", "First."), (None, "assistant", "First."), (3, "tool", "Data.")],
    4: [(n, pick, f"Turn {n}.") for n, pick in enumerate(random.Random(2).choices(["user", "assistant", "system"], k=50))],
    5: [(0, "user", "")],
}


def _expected(rows) -> tuple:
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(repair.SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit = _cheapest([(role[:1] or "x", fault) for (_, role, _), fault in zip(rows, faults)])
    lines, last, left = [], "", iter(rows)
    for letter in audit:
        if letter == "I":
            role, text = ("assistant" if last == "u" else "user"), ""
        else:
            _, role, text = next(left)
            role = ("assistant" if last == "u" else "user") if letter == "R" else role
        if letter != "D":
            lines.append(f"{role}:{text}")
            last = role[:1]
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_of_conversations(spark):
    rows = [(conv, *turn, "other", 0) for conv, turns in CHATS.items() for turn in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    for segment in (7, repair.SEGMENT):
        found = {row[0]: tuple(row[1:]) for row in repair_reports(repair_conversations(turns, segment)).collect()}
        assert found == {conv: _expected(turns) for conv, turns in CHATS.items()}


def test_no_turns_and_no_conversation(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).isEmpty()
    lone = spark.createDataFrame([(None, 1, "user", "Hi.", "", 0)], TURNS)
    assert [row.edit for row in repair_conversations(lone).orderBy("at", "step").collect()] == ["K", "I"]


__all__ = ["spark"]
