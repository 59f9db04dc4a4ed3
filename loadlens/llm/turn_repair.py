"""Repairs the turn structure of conversations with the cheapest edits.

A well-formed conversation may begin with a system turn and then alternates between user and
assistant, the assistant last. Blank and repeated turns are deleted. Other turns may be kept, given
another role or deleted, and empty turns may be inserted. Each edit has a price, and turns that break off
cost extra unless they are deleted.

What the rest of a conversation still costs depends on the role that stands last: a vector of four
costs. Less its least entry it is one of a few dozen vectors, so the step over every block of BLOCK
turns is worked out beforehand for each of them (the method of the Four Russians). Conversations are read
from their end, a block per lookup, which leaves the vector at each block's border. Then they are read from
their start. Each block is expanded backward from its border, and of equally cheap edits the first in
the alphabet is taken, which gives the first of all cheapest edit lists.

Both readings go through sorted rows and hold a block at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Turns that one lookup steps over.
BLOCK = 3
RETITLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

#: What stands last: nothing, a system, a user or an assistant turn. The role that may follow it and is made up, and what it leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MADE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs after the last turn, by what stands last.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Turns as the tables see them: 0 must be deleted; then by role (system, user, assistant, other), whole or broken off.
KINDS = 9

NOT_BLANK = r"[^\x20\x09-\x0D]"
BROKEN = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

EDITS = "conv_id bigint, place bigint, edit string, turn bigint, role string, text string"
SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def kept(last: int, kind: int) -> int | None:
    """What stands last after a turn of this kind is kept, or None if it may not stand there."""
    role = (kind + 1) // 2
    return role if (role == SYSTEM and last == NOTHING) or MADE[last] == role else None


def step(after: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a turn, from those after it, and for each last role the edits up to this turn and the role they leave."""
    extra = BROKEN_OFF if kind and kind % 2 == 0 else 0

    def options(last: int) -> Iterator[tuple[str, int, int]]:
        yield "D", DELETE + after[last], last
        if kind:
            if (role := kept(last, kind)) is not None:
                yield "K", extra + after[role], role
            yield "R", RETITLE + extra + after[MADE[last]], MADE[last]

    costs = [min(cost for _, cost, _ in options(last)) for last in range(4)]
    for _ in range(2):
        costs = [min(costs[last], INSERT + costs[MADE[last]]) for last in range(4)]
    moves = []
    for last in range(4):
        edits = ""
        while True:
            ways = [(edit, role) for edit, cost, role in options(last) if cost == costs[last]]
            if INSERT + costs[MADE[last]] == costs[last]:
                ways.append(("I", MADE[last]))
            edit, last = min(ways)
            edits += edit
            if edit != "I":
                break
        moves.append((edits, last))
    return tuple(costs), moves


class Tables(NamedTuple):
    """By number of a cost vector: the vector before each kind of turn, the edits there, and the vector before each block."""

    before: list[list[int]]
    moves: list[list[list[tuple[str, int]]]]
    jump: list[list[int]]


@lru_cache(maxsize=1)
def tables() -> Tables:
    number, vectors, before, moves = {AT_END: 0}, [AT_END], [], []
    for vector in vectors:  # grows until every step leads to a known vector
        steps = [step(vector, kind) for kind in range(KINDS)]
        lower = [tuple(c - min(costs) for c in costs) for costs, _ in steps]
        for found in lower:
            if found not in number:
                number[found] = len(vectors)
                vectors.append(found)
        before.append([number[found] for found in lower])
        moves.append([own for _, own in steps])
    jump = []
    for start in range(len(vectors)):
        jump.append([])
        for block in product(range(KINDS), repeat=BLOCK):
            at = start
            for kind in reversed(block):
                at = before[at][kind]
            jump[start].append(at)
    return Tables(before, moves, jump)


def look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number turns from the end of their conversation and give each the cost vector behind its block. Rows come last turn first."""
    jump, begun, conversation, left, border, block = tables().jump, False, None, 0, 0, 0
    for batch in batches:
        lefts, borders = [], []
        for conv_id, kind in zip(batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist(), strict=True):
            if not begun or conv_id != conversation:
                begun, conversation, left, border, block = True, conv_id, 0, 0, 0
            lefts.append(left)
            borders.append(border)
            block += kind * KINDS ** (left % BLOCK)
            left += 1
            if left % BLOCK == 0:
                border, block = jump[border][block], 0
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lefts, pa.int64()), pa.array(borders, pa.int32())],
                                         [*batch.schema.names, "left", "border"])


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None
    kind: int
    left: int
    border: int


class Edit(NamedTuple):
    """An edit with the role and text that it leaves, and the turn that it was made to (None if inserted)."""

    letter: str
    role: str
    text: str
    turn: Turn | None


def edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits of one conversation, whose turns come in order."""
    before, moves, _ = tables()
    last, turns = NOTHING, iter(turns)
    for first in turns:
        block = [first, *islice(turns, first.left % BLOCK)]
        after = [first.border]
        for turn in block[:0:-1]:
            after.append(before[after[-1]][turn.kind])
        for turn, costs in zip(block, reversed(after), strict=True):
            letters, then = moves[costs][turn.kind][last]
            for letter in letters:
                last = MADE[last] if letter in "IR" else last
                if letter == "I":
                    yield Edit("I", ROLES[last], "", None)
                else:
                    yield Edit(letter, ROLES[last] if letter == "R" else turn.role, turn.text, turn)
            last = then
    while AT_END[last]:
        last = MADE[last]
        yield Edit("I", ROLES[last], "", None)


def edit_rows(conv_id: int | None, made: Iterator[Edit]) -> Iterator[tuple]:
    for place, e in enumerate(made, 1):
        yield conv_id, place, e.letter, e.turn.turn if e.turn else None, e.role, e.text


def summary_row(conv_id: int | None, made: Iterator[Edit]) -> Iterator[tuple]:
    price = {"K": 0, "R": RETITLE, "D": DELETE, "I": INSERT}
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    letters, digest, seen = bytearray(), hashlib.sha256(), 0
    illegal = cost = n_turns = 0
    first = latest = before = None
    for e in made:
        letters += e.letter.encode()
        cost += price[e.letter]
        if e.letter != "D":
            digest.update(f"{chr(10) if seen else ''}{e.role}:{e.text}".encode())
            seen += 1
        if (t := e.turn) is not None:
            if t.fault:
                faults[t.fault] += 1
            cost += BROKEN_OFF if t.fault == "truncated" and e.letter != "D" else 0
            illegal += before is not None and before[:1] + t.role[:1] not in ("su", "ua", "au")
            before = t.role
            if t.turn is not None:
                first = t.turn if first is None else first
                n_turns += t.turn != latest
                latest = t.turn
    gaps = 0 if first is None else latest - first + 1 - n_turns
    yield conv_id, gaps, *faults.values(), illegal, cost, letters.decode(), digest.hexdigest()


def edited(conversations: DataFrame, report: Callable[[int | None, Iterator[Edit]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``report`` makes of each conversation's edits."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text)
    # One shuffle: copies are numbered and both orders are sorted where the conversation already is.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), "blank").when(F.col("again"), "duplicate")
             .when(F.col("text").rlike(BROKEN), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        F.when(initial == "s", 1).when(initial == "u", 3).when(initial == "a", 5).otherwise(7) + F.col("fault").isNotNull().cast("int"))
    marked = rows.repartition("conv_id").withColumn("again", again).withColumn("fault", fault).withColumn("kind", kind)
    keys = ["turn", "role", "text", "again"]
    marked = marked.sortWithinPartitions("conv_id", *[F.desc(k) for k in keys])
    ahead = marked.mapInArrow(look_ahead, "conv_id bigint, turn bigint, role string, text string, again boolean, fault string, kind int, left bigint, border int")
    ordered = ahead.sortWithinPartitions("conv_id", *[F.asc(k) for k in keys]).drop("again")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (Turn(*row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made = (row for conv_id, own in groupby(turns, lambda t: t.conv_id) for row in report(conv_id, edits(own)))
        fields = [field.split() for field in schema.split(", ")]
        kinds = {"bigint": pa.int64(), "string": pa.string()}
        while rows := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)],
                                             [name for name, _ in fields])

    return ordered.mapInArrow(write, schema)


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that make every conversation well-formed, in order: conv_id, place, edit, turn, role and text.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, without turn and text). The
    repaired conversation is all rows but the deleted ones. Turns are taken by number, those without one
    first, and of one number by role and text. A null role or text counts as empty. Repeated rows are
    repeated turns, null ids form one conversation, an empty table gives no rows, and other columns are
    ignored.
    """
    return edited(conversations, edit_rows, EDITS)


def summarize_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of what they leave.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, and ``illegal`` counts neighbours that may not follow each other. The digest is of the lines
    ``role:text``. Rows are read as by repair.
    """
    return edited(conversations, summary_row, SUMMARY)
