"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or starts with at most one system turn and then alternates
between user and assistant, the assistant last. Turns are kept, deleted or given another
role, and empty turns are inserted.

Where a conversation stands is one of four states: nothing yet, or after a system, a user or
an assistant turn. The cheapest edits are found by divide and conquer: costs of the first half
forwards and of the second half backwards, for each state, meet in the middle; the best state
to cross there is fixed, and both halves are solved alone. So no table of all turns and states
is kept. Of equally cheap ways the one whose letters (D, I, K, R) come first in the alphabet is
taken. Every turn ends in a letter other than I, so the ways to two different states differ
before either ends, and a rank for each state is enough to compare them.

A long conversation is cut into segments of bounded length that lie in different tasks. What a
segment costs from each state to each other settles where the whole crosses from one to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ship_code, work_dir

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
SEGMENT = 50_000

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# A turn as a number: the state that its role leads to (0 for any other role), plus these.
MUST_GO, CUT_OFF = 4, 8

# Which insertions lead from one state to another, and which end a conversation. More never pay.
_FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INSERTED = {(s, s): 0 for s in range(4)} | {(s, _FOLLOWS[s]): 1 for s in range(4)} | {(s, ASSISTANT): 2 for s in (NOTHING, SYSTEM)}
ENDING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
_NEVER = 1 << 40

# White space of a text, as far as blank and cut-off turns are concerned.
SPACES = " \t\n\x0b\f\r"

Vector = tuple[tuple[int, ...], tuple[int, ...]]


@lru_cache(maxsize=None)
def ways(turn: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest way past ``turn`` between every two states: its cost and its letters."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for (start, middle), inserted in _INSERTED.items():
        options = [(middle, DELETE, "D")]
        if not turn & MUST_GO:
            extra = TRUNCATED if turn & CUT_OFF else 0
            options.append((_FOLLOWS[middle], REROLE + extra, "R"))
            own = turn & 3
            if own == _FOLLOWS[middle] or own == SYSTEM and middle == NOTHING:
                options.append((own, KEEP + extra, "K"))
        for end, cost, letter in options:
            way = (cost + INSERT * inserted, "I" * inserted + letter)
            best[start, end] = min(way, best.get((start, end), way))
    return best


def _forwards(turns: bytes, start: int) -> Vector:
    """Costs of the cheapest ways from ``start`` past ``turns`` to every state, and the ranks of their letters."""
    vector, paid = ((*(0 if s == start else _NEVER for s in range(4)),), (0, 1, 2, 3)), 0
    for turn in turns:
        vector, least = _one_forwards(vector, turn)
        paid += least
    return tuple(min(cost + paid, _NEVER) for cost in vector[0]), vector[1]


# Costs are kept relative to the least one, so that few different vectors occur and each is worked out once.
@lru_cache(maxsize=100_000)
def _one_forwards(vector: Vector, turn: int) -> tuple[Vector, int]:
    costs, ranks = vector
    found = {}
    for (start, end), (cost, letters) in ways(turn).items():
        way = (min(costs[start] + cost, _NEVER), ranks[start], letters)
        found[end] = min(way, found.get(end, way))
    order = sorted(range(4), key=lambda end: found[end][1:] if end in found else (9, ""))
    least = min(cost for cost, _, _ in found.values())
    costs = tuple(found[end][0] - least if end in found and found[end][0] < _NEVER else _NEVER for end in range(4))
    return (costs, tuple(order.index(end) for end in range(4))), least


def _backwards(turns: bytes, end: int) -> tuple[int, ...]:
    """Relative costs of the cheapest ways from every state past ``turns`` to ``end``."""
    costs = tuple(0 if s == end else _NEVER for s in range(4))
    for turn in reversed(turns):
        costs = _one_backwards(costs, turn)
    return costs


@lru_cache(maxsize=100_000)
def _one_backwards(costs: tuple[int, ...], turn: int) -> tuple[int, ...]:
    found = [_NEVER] * 4
    for (start, end), (cost, _) in ways(turn).items():
        found[start] = min(found[start], costs[end] + cost)
    least = min(found)
    return tuple(cost - least if cost < _NEVER else _NEVER for cost in found)


def cheapest_edits(turns: bytes, start: int, end: int) -> list[str]:
    """The letters of the best way from ``start`` to ``end``, turn by turn."""
    if len(turns) == 1:
        return [ways(turns[0])[start, end][1]]
    middle = len(turns) // 2
    costs, ranks = _forwards(turns[:middle], start)
    rest = _backwards(turns[middle:], end)
    cross = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return cheapest_edits(turns[:middle], start, cross) + cheapest_edits(turns[middle:], cross, end)


def crossings(segments: list[list[Vector]]) -> list[int]:
    """The states between the segments of a conversation, first and last included.

    Each segment is given by its :func:`_forwards` vectors from the four states.
    """
    costs, ranks = (0, _NEVER, _NEVER, _NEVER), (0, 1, 2, 3)
    came_from = []
    for segment in segments:
        best = [min((min(costs[s] + segment[s][0][end], _NEVER), ranks[s], segment[s][1][end], s) for s in range(4)) for end in range(4)]
        order = sorted(range(4), key=lambda end: (best[end][0] == _NEVER, best[end][1:3]))
        costs, ranks = tuple(way[0] for way in best), tuple(order.index(end) for end in range(4))
        came_from.append([way[3] for way in best])
    states = [min(range(4), key=lambda s: (costs[s] + INSERT * ENDING[s], ranks[s]))]
    for sources in reversed(came_from):
        states.append(sources[states[-1]])
    return states[::-1]


def _cut_segments(size: int):
    """Segments of at most ``size`` turns from rows in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, at, code = None, [], []

        def segment() -> pa.RecordBatch:
            turns = np.concatenate(code).astype(np.uint8).tobytes()
            vectors = [part for start in range(4) for part in (*_forwards(turns, start)[0], *_forwards(turns, start)[1])]
            places = np.concatenate(at)
            columns = {"conv_id": pa.array([conv], pa.int64()), "segment": places[:1], "places": [places], "turns": [turns], "vectors": [vectors]}
            return pa.record_batch(columns)

        for batch in batches:
            ids = batch["conv_id"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(ids[1:] != ids[:-1]) + 1
            for first, last in zip([0, *edges], [*edges, len(ids)]):
                while first < last:
                    held = sum(map(len, at))
                    if held and (ids[first] != conv or held >= size):
                        yield segment()
                        at, code, held = [], [], 0
                    conv, to = int(ids[first]), min(last, first + size - held)
                    at.append(batch["at"].to_numpy()[first:to])
                    code.append(batch["code"].to_numpy()[first:to])
                    first = to
        if at:
            yield segment()

    return cut


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and end state of every segment, from rows ordered by conversation and segment."""

    def states(held: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, bool]]:
        vectors = [[(tuple(v[8 * s : 8 * s + 4]), tuple(v[8 * s + 4 : 8 * s + 8])) for s in range(4)] for _, v in held]
        crossed = crossings(vectors)
        for n, (segment, _) in enumerate(held):
            yield segment, crossed[n], crossed[n + 1], n == len(held) - 1

    conv, held = None, []
    for batch in batches:
        found = []
        for conv_id, segment, vectors in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "vectors"))):
            if held and conv_id != conv:
                found += states(held)
                held = []
            conv = conv_id
            held.append((segment, vectors))
        yield _rows(found)
    if held:
        yield _rows([*states(held)])


def _rows(found: list[tuple[int, int, int, bool]]) -> pa.RecordBatch:
    segment, start, end, last = zip(*found) if found else ((),) * 4
    return pa.record_batch({"segment": pa.array(segment, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()), "last": pa.array(last, pa.bool_())})


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit: place of its turn, its number there, its letter and the role that it gives."""
    for batch in batches:
        for places, turns, start, end, last in zip(*(batch[c].to_pylist() for c in ("places", "turns", "start", "end", "last"))):
            edits = cheapest_edits(turns, start, end)
            if last:
                edits[-1] += "I" * ENDING[end]
            at, step, letter, role, state = [], [], [], [], start
            for place, turn, letters in zip(places, turns, edits):
                for number, edit in enumerate(letters):
                    if edit == "K":
                        state = turn & 3
                    elif edit != "D":
                        state = _FOLLOWS[state]
                    at.append(place)
                    step.append(number)
                    letter.append(edit)
                    role.append(NAMES[state] if edit in "IR" else None)
            yield pa.record_batch(
                {"at": pa.array(at, pa.int64()), "step": pa.array(step, pa.int32()), "edit": pa.array(letter, pa.string()), "new_role": pa.array(role, pa.string())}
            )


def repair_conversations(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken by ``turn``, nulls
    first, equal ones by role and text. The first fault of a turn counts: blank (white space only),
    duplicate (role and text were seen earlier) or truncated (its last character is no full stop,
    exclamation or question mark). Blank and duplicate turns have to go; a truncated one that stays
    costs 3 more. Giving a turn another role costs 3, deleting it 4, inserting one 3. A role counts
    by its first letter: s, u or a.

    Returns one row per edit: conv_id, at and step (their order gives the order of the edits), edit
    (K keep, R new role, D delete, I insert), role and text after it, and the turn's own turn,
    own_role and fault, which are null for inserted turns. Null roles and texts count as empty. Rows
    without a conv_id form one conversation. Other columns are ignored; no turns give no edits.
    """
    spark = turns.sparkSession
    ship_code(spark)

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    own = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # places grow with the order of turns, over all partitions
    ordered = own.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    rows = stored("turns", ordered.withColumn("at", F.monotonically_increasing_id()))
    # one place per different turn: a frequent one is reduced before it is shuffled
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    trimmed = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    judged = rows.select(
        "conv_id",
        "at",
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).alias("kind"),
        (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    ).join(first, "at", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    judged = stored("judged_turns", judged.select("conv_id", "at", "kind", fault.alias("fault")))
    bits = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    coded = judged.select(F.coalesce("conv_id", F.lit(-(1 << 63))).alias("conv_id"), "at", (F.col("kind") + bits).alias("code"))
    segments = stored(
        "segments",
        coded.repartitionByRange("at")
        .sortWithinPartitions("at")
        .mapInArrow(_cut_segments(segment), "conv_id long, segment long, places array<long>, turns binary, vectors array<long>"),
    )
    ends = segments.select("conv_id", "segment", "vectors").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    ends = ends.mapInArrow(_cross, "segment long, start int, end int, last boolean")
    edits = segments.drop("vectors").join(ends, "segment").select("places", "turns", "start", "end", "last")
    edits = edits.mapInArrow(_edit, "at long, step int, edit string, new_role string")
    inserted = F.col("edit") == "I"
    return (
        edits.join(rows, "at")
        .join(judged.where("fault is not null").select("at", "fault"), "at", "left")
        .select(
            "conv_id",
            "at",
            "step",
            "edit",
            F.coalesce("new_role", "role").alias("role"),
            F.when(inserted, "").otherwise(F.col("text")).alias("text"),
            F.when(~inserted, F.col("turn")).alias("turn"),
            F.when(~inserted, F.col("role")).alias("own_role"),
            F.when(~inserted, F.col("fault")).alias("fault"),
        )
    )


class _Report:
    """What one conversation held and what its repair did, gathered edit by edit."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.distinct = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.lines = 0

    def add(self, edit: str, role: str, text: str, turn: int | None, own_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1
            self.cost += TRUNCATED if fault == "truncated" else 0
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and (self.before + own_role[:1]) not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = own_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    names = ("edit", "role", "text", "turn", "own_role", "fault")

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done), kinds)], [field.split()[0] for field in REPORT.split(", ")])

    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", *names))):
            if report is None or conv_id != report.conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        if done:
            yield rows(done)
    if report:
        yield rows([report.row()])


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    gaps counts the turn numbers missing between the first and the last, blank, duplicate and truncated
    the faults, illegal the neighbouring turns whose roles may not follow each other. cost and audit
    (all letters) tell of the edits, and repaired_sha256 is the digest of the repaired ``role:text`` lines.

    A digest has to read a conversation in order, so the edits of one stream through one task; only a
    letter per edit is held there.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    return ordered.select("conv_id", "edit", "role", "text", "turn", "own_role", "fault").mapInArrow(_report, REPORT)
