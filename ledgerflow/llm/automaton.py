"""One deterministic automaton for many search rules, scanned in a single pass over bytes.

A rule is a regular expression. It is read as sequences of byte classes with repeat counts,
whose positions form a small nondeterministic automaton; subset construction over all rules
together, followed by minimisation, gives one table of transitions. A scan costs one table step a byte,
however many rules there are.

Matches are leftmost, as long as possible and do not overlap within a rule. A match that
is shorter than the rule's least length still takes its place and is then dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np

FOREVER = 1 << 30


@dataclass(frozen=True)
class Step:
    """``least`` to ``most`` bytes of one class."""

    bytes: frozenset[int]
    least: int = 1
    most: int = 1


@dataclass(frozen=True)
class Rule:
    """A named choice of step sequences. Each must end in an unbounded step, the value.

    A match is reported if its value has ``least`` bytes and the whole of it has a length within ``size``.
    The automaton counts up to ``least``, which pays for rules whose values are ordinary text most of the
    time. Rules with a telling beginning better use ``size``; equal bounds ask for one length.
    """

    name: str
    choices: tuple[tuple[Step, ...], ...]
    least: int
    size: tuple[int, int] = (0, FOREVER)


def compile_rule(name: str, pattern: str, least: int = 1, size: tuple[int, int] = (0, FOREVER)) -> Rule:
    """The rule for a regular expression of ASCII characters.

    It may use classes such as ``[a-z_]``, groups with alternatives (``(?i:...)`` for any case), ``\\x20``
    and other escaped characters, and after single characters and classes the repeats ?, *, + and {n}.
    """
    choices, end = _alternatives(pattern, 0, False)
    if end < len(pattern):
        raise ValueError(f"{name}: unexpected ) at {end}")
    return Rule(name, tuple(tuple(choice) for choice in choices), least, size)


def _alternatives(pattern: str, at: int, any_case: bool) -> tuple[list[list[Step]], int]:
    """The step sequences of a group's inside from ``at`` on, and where its closing bracket is."""
    done: list[list[Step]] = []
    open_: list[list[Step]] = [[]]
    while at < len(pattern) and pattern[at] != ")":
        if pattern[at] == "|":
            done, open_, at = done + open_, [[]], at + 1
        elif pattern[at] == "(":
            kind = next((k for k in ("(?i:", "(?:") if pattern.startswith(k, at)), "(")
            inner, at = _alternatives(pattern, at + len(kind), any_case or kind == "(?i:")
            open_, at = [before + after for before in open_ for after in inner], at + 1
        else:
            characters, at = _class(pattern, at) if pattern[at] == "[" else _character(pattern, at)
            if any_case:
                characters = characters.lower() + characters.upper()
            repeat = _REPEAT.match(pattern, at)
            least, most = _REPEATS.get(repeat[0]) or (int(repeat[1]), int(repeat[1]))
            step, at = Step(frozenset(characters.encode()), least, most), repeat.end()
            open_ = [before + [step] for before in open_]
    return done + open_, at


_REPEAT = re.compile(r"[?*+]|\{(\d+)\}|")
_REPEATS = {"": (1, 1), "?": (0, 1), "*": (0, FOREVER), "+": (1, FOREVER)}


def _character(pattern: str, at: int) -> tuple[str, int]:
    if pattern.startswith("\\x", at):
        return chr(int(pattern[at + 2 : at + 4], 16)), at + 4
    return (pattern[at + 1], at + 2) if pattern[at] == "\\" else (pattern[at], at + 1)


def _class(pattern: str, at: int) -> tuple[str, int]:
    characters, at = "", at + 1
    while pattern[at] != "]":
        first, at = _character(pattern, at)
        last = first
        if pattern[at] == "-" and pattern[at + 1] != "]":
            last, at = _character(pattern, at + 1)
        characters += "".join(map(chr, range(ord(first), ord(last) + 1)))
    return characters, at + 1


class _Positions:
    """The rule as an automaton over positions: which bytes each takes and which may follow it."""

    def __init__(self, rule: Rule):
        self.takes: list[frozenset[int]] = []
        self.after: list[list[int]] = []
        self.first: list[int] = []
        # how many value bytes a position stands for: 0 before the value
        self.value: list[int] = []
        for steps in rule.choices:
            if steps[-1].most != FOREVER or steps[-1].least != 1 or any(s.most == FOREVER and s.least for s in steps[:-1]):
                raise ValueError(f"{rule.name}: the last step must be one or more bytes, and other open steps may be empty")
            self._add(steps, rule.least)

    def _add(self, steps: tuple[Step, ...], least: int) -> None:
        ends, skipped = [], True  # positions that the next one may follow; whether a match may start at the next one
        for step in steps[:-1]:
            copies = 1 if step.most == FOREVER else step.most
            for copy in range(copies):
                at = self._position(step, 0, ends, skipped)
                if step.most == FOREVER:
                    self.after[at].append(at)
                optional = copy >= step.least
                ends, skipped = (ends + [at], skipped) if optional else ([at], False)
        for count in range(1, least + 1):
            at = self._position(steps[-1], count, ends, skipped)
            ends, skipped = [at], False
        self.after[at].append(at)

    def _position(self, step: Step, value: int, before: list[int], starts: bool) -> int:
        at = len(self.takes)
        self.takes.append(step.bytes)
        self.after.append([])
        self.value.append(value)
        for position in before:
            self.after[position].append(at)
        if starts:
            self.first.append(at)
        return at


def _follow(positions: _Positions, threads: tuple[int, ...], byte: int) -> tuple[int, ...]:
    """The rule's threads after ``byte``, oldest first.

    A new thread starts at every byte. Once a thread is in its value it has matched, and
    younger threads, which start inside the match, are dropped.
    """
    out: list[int] = []
    for group in [positions.after[thread] for thread in threads] + [positions.first]:
        for at in group:
            if byte in positions.takes[at] and at not in out:
                out.append(at)
                if positions.value[at]:
                    if len(out) > 1:
                        raise ValueError("a rule may not match while an earlier start of it is undecided")
                    return tuple(out)
    return tuple(out)


def _rows_after(positions: _Positions, classes: list[int], threads: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [_follow(positions, threads, byte) for byte in classes]


class Automaton:
    """The minimal combined automaton of ``rules``.

    ``rows[s][b]`` is the state after byte ``b`` in state ``s``; ``ripe[s]`` has a bit for each
    rule that is inside a value of sufficient length. States with no such bit come first.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.forward = [_Positions(rule) for rule in rules]
        classes, kind_of = self._byte_kinds()
        table, ripe = _minimised(*self._subsets(classes))
        order = np.argsort(ripe > 0, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.start = int(place[0])
        self.plain = int((ripe == 0).sum())
        self.ripe = ripe[order].tolist()
        self.table = place[table[order]][:, kind_of]
        self.rows = [row.tolist() for row in self.table]

    def _subsets(self, classes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The state after a byte of each kind in every state that the rules' threads can be in, and what is ripe there."""
        start = tuple(() for _ in self.rules)
        known, todo, rows, ripe = {start: 0}, [start], [], []
        # a rule has few sets of threads; what follows them is worked out once, not for every combination of rules
        follow = [lru_cache(maxsize=None)(partial(_rows_after, p, classes)) for p in self.forward]
        for state in todo:
            row = []
            for to in zip(*(after(threads) for after, threads in zip(follow, state))):
                if to not in known:
                    known[to] = len(todo)
                    todo.append(to)
                row.append(known[to])
            rows.append(row)
            full = [any(p.value[t] == rule.least for t in threads) for rule, p, threads in zip(self.rules, self.forward, state)]
            ripe.append(sum(bit << at for at, bit in enumerate(full)))
        return np.array(rows), np.array(ripe)

    def _byte_kinds(self) -> tuple[list[int], list[int]]:
        """One byte of each kind that the rules tell apart, and every byte's kind."""
        kinds: dict[tuple, int] = {}
        classes = sorted({takes for p in self.forward for takes in p.takes}, key=sorted)
        kind_of = [kinds.setdefault(tuple(byte in c for c in classes), len(kinds)) for byte in range(256)]
        return [kind_of.index(kind) for kind in range(len(kinds))], kind_of

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Reported matches as (start, rule number, end) in bytes, by start and then rule."""
        rows, plain, ripe = self.rows, self.plain, self.ripe
        found: list[tuple[int, int, int]] = []
        row, active = rows[self.start], 0
        ends = [0] * len(self.rules)
        for at, byte in enumerate(data):
            state = row[byte]
            row = rows[state]
            if state >= plain or active:
                now = ripe[state]
                if active & ~now:
                    self._close(data, active & ~now, at, ends, found)
                active = now
        if active:
            self._close(data, active, len(data), ends, found)
        return sorted(found)

    def _close(self, data: bytes, closed: int, end: int, ends: list[int], found: list[tuple[int, int, int]]) -> None:
        for rule in range(len(self.rules)):
            if closed >> rule & 1:
                start = self._start_of(data, rule, ends[rule], end)
                least, most = self.rules[rule].size
                if least <= end - start <= most:
                    found.append((start, rule, end))
                ends[rule] = end

    def _start_of(self, data: bytes, rule: int, least: int, end: int) -> int:
        """Where the match of ``rule`` that ends at ``end`` starts: its positions are walked backwards.

        Of all starts from ``least`` on, the leftmost is the match's.
        """
        positions = self.forward[rule]
        before: list[list[int]] = [[] for _ in positions.takes]
        for at, after in enumerate(positions.after):
            for to in after:
                before[to].append(at)
        threads = {at for at, value in enumerate(positions.value) if value == self.rules[rule].least}
        start, at = end, end - 1
        while at >= least and threads:
            threads = {t for t in threads if data[at] in positions.takes[t]}
            if threads & set(positions.first):
                start = at
            threads = {b for t in threads for b in before[t]}
            at -= 1
        return start


def _minimised(table: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart. State 0 stays the first."""
    _, block = np.unique(marks, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    _, first, block = np.unique(block, return_index=True, return_inverse=True)
    order = np.argsort(first)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return place[block[table[first[order]]]], marks[first[order]]
