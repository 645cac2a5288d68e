"""Finding faults in conversations and mending their order of turns at the least cost.

A conversation is well formed if its roles read: perhaps one ``system`` turn, then
``user`` and ``assistant`` in turn, ending with ``assistant``. Only a role's first letter counts. Each turn
is kept, given another role or deleted, and empty turns may be inserted between them. Blank
and repeated turns are always deleted. Of equally cheap repairs the one whose list of edits
comes first in the alphabet is taken.

Turns are dealt out by conversation and sorted, and one pass over them carries the cheapest
repair that ends in each state of the order, with its text hashed so far. A conversation may
span any number of batches; only a byte per state and turn is kept to recover the edits, in
a file once there are many. That file is part of the running task and is made anew if the task is.

Null roles and texts count as one space. Turns without a number come first; turns with equal
numbers are ordered by role and text. Rows with a null conversation id form one
conversation. An empty table gives no rows, and other columns are not read.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: States of the order of turns: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn with a given first letter leads to, for the states where it may stand.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that may follow each state and that a turn can be given, and the state after it.
EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: What happens at a turn: edits of one turn, the last one with or without an insertion before it.
EDITS = ("D", "IK", "IR", "K", "R")
#: Backpointers held in memory, in bytes, before they go to a file.
HELD = 1 << 24

COLUMNS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Repair:
    """One conversation's cheapest repairs so far, by the state they end in."""

    def __init__(self) -> None:
        # Cost, rank among the lists of edits in alphabetical order, and hash of the repaired turns.
        self.best: dict[int, tuple[int, int, object]] = {START: (0, 0, hashlib.sha256())}
        self.steps = tempfile.SpooledTemporaryFile(max_size=HELD)
        self.turns: set[int] = set()
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int, numbered: bool, role: str, text: str, repeated: bool) -> None:
        if numbered and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        end = text.rstrip(SPACES)[-1:]
        blank, cut = not end, end not in (".", "!", "?")
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += cut and not blank and not repeated
        self._step(role, text, blank or repeated, TRUNCATED if cut else 0)

    def _step(self, role: str, text: str, deleted: bool, extra: int) -> None:
        """Try every edit of one turn from every state, and keep the best way into each."""
        ways: dict[int, tuple[int, int, int, int, tuple[str, ...]]] = {}

        def offer(into: int, cost: int, edit: str, state: int, roles: tuple[str, ...]) -> None:
            way = (cost, self.best[state][1], EDITS.index(edit), state, roles)
            if into not in ways or way < ways[into]:
                ways[into] = way

        keeps = NEXT.get(role[:1], {})
        for state, (cost, _, _) in self.best.items():
            offer(state, cost + DELETE, "D", state, ())
            if deleted:
                continue
            added, then = EXPECTED[state]
            for at, cost, sign, before in ((state, cost, "", ()), (then, cost + INSERT, "I", (added,))):
                if at in keeps:
                    offer(keeps[at], cost + extra, sign + "K", state, (*before, role))
                other, into = EXPECTED[at]
                offer(into, cost + REROLE + extra, sign + "R", state, (*before, other))
        order = sorted(ways, key=lambda into: ways[into][1:3])
        step, best = bytearray(4), {}
        for rank, into in enumerate(order):
            cost, _, edit, state, roles = ways[into]
            step[into] = edit * 4 + state
            best[into] = (cost, rank, self._written(state, roles, text))
        self.best = best
        self.steps.write(step)

    def _written(self, state: int, roles: tuple[str, ...], text: str):
        """The hash of the repaired turns with more of them: empty ones, and last the one with the text."""
        hashed = self.best[state][2]
        if roles:
            lines = [f"{r}:" for r in roles[:-1]] + [f"{roles[-1]}:{text}"]
            hashed = hashed.copy()
            hashed.update((("" if state == START else "\n") + "\n".join(lines)).encode())
        return hashed

    def result(self) -> tuple:
        ends = []
        for state, (cost, rank, _) in self.best.items():
            roles: tuple[str, ...] = ()
            at = state
            while at not in (START, ASSISTANT):
                role, at = EXPECTED[at]
                roles += (role,)
            ends.append((cost + INSERT * len(roles), rank, state, roles))
        cost, _, state, roles = min(ends)
        hashed = self._written(state, roles, "").hexdigest()
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, self._edits(state) + "I" * len(roles), hashed

    def _edits(self, state: int) -> str:
        """The edits that led to a state, read from the last turn back to the first."""
        parts = []
        end = self.steps.tell()
        while end:
            begin = max(0, end - (1 << 20))
            self.steps.seek(begin)
            steps = self.steps.read(end - begin)
            found = []
            for at in range(len(steps) - 4, -1, -4):
                edit, state = divmod(steps[at + state], 4)
                found.append(EDITS[edit])
            parts.append("".join(reversed(found)))
            end = begin
        self.steps.close()
        return "".join(reversed(parts))


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its turns in order; the repair under way is carried from batch to batch."""
    current: object = object()
    repair: _Repair | None = None
    done: list[tuple] = []
    for batch in batches:
        for conv, present, *turn in zip(*(batch[c] for c in ("conv_id", "present", "turn", "numbered", "role", "text", "repeated"))):
            if repair is None or conv != current:
                if repair:
                    done.append((current, *repair.result()))
                current, repair = conv, _Repair()
            if present:
                repair.add(*turn)
        yield pd.DataFrame(done, columns=COLUMNS)
        done = []
    if repair:
        yield pd.DataFrame([(current, *repair.result())], columns=COLUMNS)


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the hash of the repaired turns of every conversation.

    ``conv_ids`` may name conversations that should be reported even if no turn of theirs is
    left. Returns ``conv_id`` and the columns of ``SCHEMA``: missing turn numbers, blank,
    repeated and truncated turns (each turn counts for its first fault), neighbours out of
    order, the cost, the edits' first letters (Keep, Rerole, Delete, Insert) and the hash.
    """
    space, turn = F.lit(" "), F.col("turn").cast("long")
    # Ids travel as text and missing numbers as 0, since pandas would turn columns with nulls into floats.
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"),
        F.coalesce(turn, F.lit(0)).alias("turn"),
        turn.isNotNull().alias("numbered"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    )
    # Equal turns are found by their own shuffle, so that no task has to remember a conversation's texts.
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("numbered", "turn")
    rows = rows.withColumn("repeated", F.row_number().over(equal) > 1).withColumn("present", F.lit(True))
    if conv_ids is not None:
        absent = {"turn": F.lit(0).cast("long"), "numbered": F.lit(False), "role": F.lit(""), "text": F.lit(""), "repeated": F.lit(False), "present": F.lit(False)}
        named = conv_ids.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumns(absent))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "numbered", "turn", "role", "text", "repeated")
    repaired = ordered.mapInPandas(_repaired, f"conv_id string, {SCHEMA}")
    conv_id = F.when(F.col("conv_id") != "", F.col("conv_id")).cast(turns.schema["conv_id"].dataType)
    return repaired.withColumn("conv_id", conv_id)
