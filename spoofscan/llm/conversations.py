"""Least-cost repair of conversations whose turns were lost, repeated or mislabelled.

A repaired conversation has an optional system turn and then pairs of user and assistant turns.
The cheapest edits follow from the cost of the rest of a conversation after each turn and role.  Those
costs are worked out from the end, but kept only at checkpoints whose distance grows by a turn each
time, so that n turns have about the square root of 2n checkpoints.  Walking forward, the costs
between two checkpoints are worked out again while the edits are chosen, so that a task
holds one such block of turns at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.llm.tables import stored

DELETE, INSERT, RELABEL, TRUNCATED = 2, 5, 1, 5
FIRST_BLOCK = 64
# States are the last role so far: none, system, user, assistant.  Each is followed by this role.
INITIALS, NAMES, FOLLOWED_BY = ["", "s", "u", "a"], ["", "system", "user", "assistant"], [2, 2, 3, 2]
_NEVER = 1 << 50
SPACE = " \t\n\v\f\r"
LEGAL_STEPS = {"su", "ua", "au"}


def _with_inserts(cost: list[int]) -> list[int]:
    """Costs by state if a missing turn may be inserted first."""
    start, system, user, assistant = cost
    user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
    return [min(start, user + INSERT), min(system, user + INSERT), user, assistant]


AT_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _kept(initial: str, state: int) -> int | None:
    """State after a turn is kept as it is, if it may follow."""
    if initial == INITIALS[FOLLOWED_BY[state]]:
        return FOLLOWED_BY[state]
    return 1 if initial == "s" and state == 0 else None


def cost_before(initial: str, fault: str, after: list[int]) -> list[int]:
    """Cheapest repair of a turn and all that follow, by the state before it."""
    cost = [c + DELETE for c in after]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        for state in range(4):
            cost[state] = min(cost[state], after[FOLLOWED_BY[state]] + RELABEL + extra)
            if (kept := _kept(initial, state)) is not None:
                cost[state] = min(cost[state], after[kept] + extra)
    return _with_inserts(cost)


@dataclass
class Repair:
    """The walk over one conversation: its edits and what they leave."""

    state: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    last: str | None = None
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None

    def _add(self, edit: str, cost: int, role: str = "", text: str = "") -> None:
        if edit != "D":
            self.digest.update((b"\n" if self.state else b"") + f"{role}:{text}".encode())
        self.audit.append(edit)
        self.cost += cost

    def _insert(self) -> None:
        role = FOLLOWED_BY[self.state]
        self._add("I", INSERT, NAMES[role])
        self.state = role

    def _count(self, turn: int | None, initial: str, fault: str) -> None:
        if fault:
            self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in LEGAL_STEPS
        self.last = initial
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn

    def walk(self, block: list[tuple], after: list[int]) -> None:
        """Edit a block of ``(turn, role, text, fault)``; of equally cheap edits the first in ASCII order."""
        costs = [after]
        for _, role, _, fault in reversed(block):
            costs.append(cost_before(role[:1], fault, costs[-1]))
        for turn, role, text, fault in block:
            here, then = costs.pop(), costs[-1]
            self._count(turn, role[:1], fault)
            while here[self.state] != then[self.state] + DELETE and here[self.state] == here[FOLLOWED_BY[self.state]] + INSERT:
                self._insert()
            if here[self.state] == then[self.state] + DELETE:
                self._add("D", DELETE)
                continue
            extra, kept = TRUNCATED if fault else 0, _kept(role[:1], self.state)
            if kept is not None and here[self.state] == then[kept] + extra:
                self._add("K", extra, role, text)
                self.state = kept
            else:
                role = FOLLOWED_BY[self.state]
                self._add("R", RELABEL + extra, NAMES[role], text)
                self.state = role

    def end(self, conv_id) -> tuple:
        while self.state in (1, 2):
            self._insert()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_NOTHING = object()


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch[c].astype(object).where(batch[c].notna(), None) if c in ("conv_id", "turn") else batch[c] for c in batch.columns])


def _in_tables(rows: Iterator[tuple], columns: list[str], whole: list[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    """Rows as tables of bounded size; the columns ``whole`` hold integers or nulls."""
    done = False
    while not done:
        part = [row for _, row in zip(range(size), rows)]
        done = len(part) < size
        yield pd.DataFrame(part, columns=columns).astype({c: "Int64" for c in whole})


def _flagged(turns: DataFrame) -> DataFrame:
    """Turns with their first fault and an order without ties."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("mark", F.sha1("text")).withColumn("id", F.monotonically_increasing_id())
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy("turn", "id")) > 1
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("seen"), "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    return rows.withColumn("seen", seen).select("conv_id", "turn", "role", "mark", "id", fault.alias("fault"), "text")


def _checkpoints(rows: DataFrame) -> DataFrame:
    """Costs by state before some of the turns, from the end of each conversation."""

    def backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def kept() -> Iterator[tuple]:
            current, cost, left, size = _NOTHING, AT_END, FIRST_BLOCK, FIRST_BLOCK
            for conv_id, turn, role, mark, number, fault in _rows(batches):
                if conv_id != current:
                    current, cost, left, size = conv_id, AT_END, FIRST_BLOCK, FIRST_BLOCK
                cost, left = cost_before(role[:1], fault, cost), left - 1
                if not left:
                    yield conv_id, turn, role, mark, number, cost
                    size += 1
                    left = size

        yield from _in_tables(kept(), ["conv_id", "turn", "role", "mark", "id", "cost"], ["turn"])

    order = [F.col(c).desc() for c in ("conv_id", "turn", "role", "mark", "id")]
    back = rows.select("conv_id", "turn", "role", "mark", "id", "fault").repartition("conv_id").sortWithinPartitions(*order)
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return back.mapInPandas(backwards, f"conv_id {id_type}, turn long, role string, mark string, id long, cost array<long>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Report the cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by number (nulls first; ties by role and a digest of the text).  Each may be kept (K, free), given the role user or
    assistant (R, 1) or deleted (D, 2), and turns without text may be inserted (I, 5).  Blank turns and
    copies of earlier ones must go; an undeleted turn that breaks off costs 5 more.

    Returns ``conv_id``, ``gaps`` in the numbers, the turns that are ``blank``, ``duplicate`` or ``truncated`` (first
    fault only), ``illegal`` steps between roles, the ``cost``, the edits as ``audit`` (of equally cheap ones the first in ASCII
    order) and ``repaired_sha256`` of the repaired ``role:text`` lines.  Null roles and texts count as one
    space, texts of any length are read whole, and an empty table gives no rows.
    """
    rows = stored(_flagged(turns), "conversation-turns")
    columns = ["conv_id", "turn", "role", "mark", "id"]
    marked = _checkpoints(rows).select(*columns, F.lit("").alias("fault"), F.lit("").alias("text"), "cost")
    stream = rows.withColumn("cost", F.lit(None).cast("array<long>")).unionByName(marked)
    # A checkpoint comes right before its turn.
    order = [F.col(c).asc() for c in columns] + [F.col("cost").isNull()]
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def forwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def reports() -> Iterator[tuple]:
            current, repair, block = _NOTHING, Repair(), []
            for conv_id, turn, role, text, fault, cost in _rows(batches):
                if conv_id != current:
                    if current is not _NOTHING:
                        repair.walk(block, AT_END)
                        yield repair.end(current)
                    current, repair, block = conv_id, Repair(), []
                if cost is None:
                    block.append((turn, role, text, fault))
                else:
                    repair.walk(block, [int(c) for c in cost])
                    block = []
            if current is not _NOTHING:
                repair.walk(block, AT_END)
                yield repair.end(current)

        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        yield from _in_tables(reports(), names, [])

    result = f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return stream.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault", "cost").mapInPandas(forwards, result)
