"""Repair the structure of chat conversations with as few edits as possible.

A whole conversation may open with a system turn; user and assistant then take
turns and the assistant speaks last. Where a conversation breaks these rules,
turns are kept, deleted, given another role or inserted, at the least cost.

Only four states matter between two turns: nothing yet, or who spoke last. So
Hirschberg's method applies: costs up to the middle of a conversation, found
forwards, and costs from there on, found backwards, meet in four numbers each.
They tell the state in which the best repair passes the middle, and both halves
are then solved alike. This keeps two vectors in memory instead of a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Costs of edits. Keeping a turn is free, but a turn that breaks off costs extra unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: States: nothing yet, system, user or assistant spoke last. Who speaks next, and the state after that.
EXPECTED = "uuau"
AFTER_EXPECTED = (2, 2, 3, 2)
#: Turns to insert at the end, by state, for a whole conversation.
MISSING = (0, 2, 1, 0)

IMPOSSIBLE = 1 << 40
CONVERSATIONS_AT_A_TIME = 500

Step = dict[tuple[int, int], tuple[int, str]]


def _step(initial: str, must_go: bool, broken_off: bool) -> Step:
    """Cheapest edits that take one turn from state to state, with the turns inserted before it."""
    best: Step = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            edits = [("D", DELETE, state)]
            if not must_go:
                extra = BROKEN_OFF if broken_off else 0
                edits.append(("R", REROLE + extra, AFTER_EXPECTED[state]))
                if initial == EXPECTED[state]:
                    edits.append(("K", extra, AFTER_EXPECTED[state]))
                if initial == "s" and state == 0:
                    edits.append(("K", extra, 1))
            for letter, cost, end in edits:
                found = (inserted * INSERT + cost, "I" * inserted + letter)
                best[start, end] = min(found, best.get((start, end), (IMPOSSIBLE, "")))
            state = AFTER_EXPECTED[state]
    return best


STEPS = {(i, gone, broken): _step(i, gone, broken) for i in ("s", "u", "a", "") for gone in (False, True) for broken in (False, True)}


def _forwards(steps: Sequence[Step], start: int) -> list[tuple[int, int]]:
    """For each state after the steps: least cost, and the rank of its edits among those of all states.

    Of equally cheap edits the first in alphabetical order count. Those that
    lead to different states differ before either ends, so ranks are enough.
    """
    vector = [(0 if state == start else IMPOSSIBLE, 0) for state in range(4)]
    for step in steps:
        ways = [(IMPOSSIBLE, 4, "")] * 4
        for (a, b), (cost, letters) in step.items():
            ways[b] = min(ways[b], (vector[a][0] + cost, vector[a][1], letters))
        order = sorted(range(4), key=lambda state: ways[state][1:])
        vector = [(min(way[0], IMPOSSIBLE), order.index(state)) for state, way in enumerate(ways)]
    return vector


def _backwards(steps: Sequence[Step], ends: Sequence[int]) -> Sequence[int]:
    """Least cost from each state to the end, through the steps."""
    for step in reversed(steps):
        costs = [IMPOSSIBLE] * 4
        for (a, b), (cost, _) in step.items():
            costs[a] = min(costs[a], cost + ends[b])
        ends = costs
    return ends


def _edits(steps: Sequence[Step], start: int, ends: Sequence[int]) -> tuple[int, str, int]:
    """Cost, letters and last state of the cheapest edits."""
    if len(steps) == 1:
        ways = [(cost + ends[b], letters, b) for (a, b), (cost, letters) in steps[0].items() if a == start]
        cost, letters, state = min(ways)
        return cost, letters, state
    half = len(steps) // 2
    before, after = _forwards(steps[:half], start), _backwards(steps[half:], ends)
    cost, _, middle = min((before[state][0] + after[state], before[state][1], state) for state in range(4))
    only_middle = [0 if state == middle else IMPOSSIBLE for state in range(4)]
    left, (_, right, last) = _edits(steps[:half], start, only_middle), _edits(steps[half:], middle, ends)
    return cost, left[1] + right, last


def cheapest_edits(turns: Sequence[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the edits (Keep, Rerole, Delete, Insert) that make a conversation whole.

    A turn is its role's initial, whether it has to be deleted, and whether it
    breaks off. Of equally cheap edits, the first in alphabetical order are taken.
    """
    if not turns:
        return 0, ""
    steps = [STEPS[initial if initial in ROLES else "", gone, broken] for initial, gone, broken in turns]
    cost, letters, state = _edits(steps, 0, [missing * INSERT for missing in MISSING])
    return cost, letters + "I" * MISSING[state]


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """``role, text`` of the turns after the edits."""
    state, left, repaired = 0, iter(turns), []
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        opens = edit == "K" and state == 0 and role[:1] == "s"
        repaired.append((role if edit == "K" else ROLES[EXPECTED[state]], text))
        state = 1 if opens else AFTER_EXPECTED[state]
    return repaired


def repair(turns: Sequence[tuple[str, str]]) -> dict:
    """Faults of a conversation and its repair; ``turns`` are ``role, text`` in order."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    judged = []
    for role, text in turns:
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        judged.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(judged)
    illegal = sum(a[0] + b[0] not in LEGAL_PAIRS for a, b in pairwise(judged))
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]}


_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        for at in range(0, batch.num_rows, CONVERSATIONS_AT_A_TIME):
            part = batch.slice(at, CONVERSATIONS_AT_A_TIME)
            found = [repair([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
            columns = [pa.array([row[name] for row in found], pa.int64()) for name in _COUNTS]
            columns += [pa.array([row["audit"] for row in found], pa.string()), pa.array([row["repaired"] for row in found], pa.list_(turn))]
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("gaps"), *columns], ["conv_id", "gaps", *_COUNTS, "audit", "repaired"])


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Turns are
    ordered by ``turn`` (nulls first), then role and text. A null role or text
    is an empty one; turns with a null ``conv_id`` form one conversation. A
    turn is blank (nothing but white space), else duplicate (same role and text
    as an earlier one), else truncated (it doesn't end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns are deleted.

    Returns ``conv_id``; ``gaps`` (numbers missing between the first and last
    ``turn``); ``blank``, ``duplicate``, ``truncated``; ``illegal`` (neighbours
    that may not follow each other); ``cost``; ``audit``, the edits in order as
    Keep, Rerole, Delete and Insert; and ``repaired``, an array of role and text.
    A conversation is one training example and one row, so one task holds it.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    ordered = whole.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    schema = T.StructType(
        [
            *ordered.schema.fields[:2],
            *[T.StructField(name, T.LongType()) for name in _COUNTS],
            T.StructField("audit", T.StringType()),
            T.StructField("repaired", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
        ]
    )
    return ordered.mapInArrow(_repair, schema)
