"""Repair the structure of conversations with the cheapest edits.

A conversation should have an optional system turn and then pairs of a user's
and an assistant's turn. Its turns and the states of that pattern span a lattice
whose steps keep, rerole, delete or insert a turn at a whole cost. The auction
algorithm finds the cheapest way through: a path grows to the neighbour with the
best price and shrinks where a price has to rise. The prices it ends with show
which steps lie on a cheapest way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lineforge.operators.scratch import materialize

#: Cost of each edit, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns whose lattice is searched at once; prices at its end stand for the turns behind it.
STRETCH = 16

_WHITE = " \t\n\x0b\f\r"
_FAULTS = ("blank", "duplicate", "truncated")
# States: nothing yet, after a system, user or assistant turn. A conversation may end in the first and the last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {("s", _START): _SYSTEM, ("u", _START): _USER, ("u", _SYSTEM): _USER, ("a", _USER): _ASSISTANT, ("u", _ASSISTANT): _USER}
_NEVER = 1 << 40


class Step(NamedTuple):
    """An edit's sign, whether it uses up a turn, the state after it, and its cost.

    Signs are D and K for delete and keep, U and A for a turn that becomes a
    user's or assistant's, and u and a for an inserted one.
    """

    sign: str
    turns: int
    state: int
    cost: int


def _steps(initial: str, fault: str | None, state: int) -> list[Step]:
    """Steps from ``state`` at a turn: delete, insert, keep, rerole; behind the last turn (no initial) only insertions."""
    role = "a" if state == _USER else "u"
    steps = [Step(role, 0, _AFTER[role, state], INSERT)]
    if initial:
        steps.insert(0, Step("D", 1, state, DELETE))
        extra = TRUNCATED if fault == "truncated" else 0
        if fault in (None, "truncated"):
            if (initial, state) in _AFTER:
                steps.append(Step("K", 1, _AFTER[initial, state], KEEP + extra))
            steps.append(Step(role.upper(), 1, _AFTER[role, state], REROLE + extra))
    return steps


_ALL_STEPS = {(i, f): [_steps(i, f, s) for s in range(4)] for i in ("u", "a", "s", "?", "") for f in (None, *_FAULTS)}


class Lattice:
    """A stretch of turns with the cost of the way on from each state at its end."""

    def __init__(self, turns: list[tuple[str, str | None]], onward: list[int], last: bool) -> None:
        self.end = len(turns)
        self.steps = [_ALL_STEPS[turn] for turn in turns] + [_ALL_STEPS["", None] if last else [[]] * 4]
        self.onward = onward
        self.prices = [[0] * 4 for _ in self.steps]

    def best(self, at: int, state: int) -> tuple[int, Step | None]:
        """The least cost and price of a step, or of the way on (no step)."""
        least, chosen = (self.onward[state], None) if at == self.end else (_NEVER, None)
        for step in self.steps[at][state]:
            price = step.cost + self.prices[at + step.turns][step.state]
            if price < least:
                least, chosen = price, step
        return least, chosen

    def settle(self, at: int, state: int) -> int:
        """Auction from one node; its price is then the cost of the cheapest way."""
        path = [(at, state)]
        while True:
            at, state = path[-1]
            price, step = self.best(at, state)
            if self.prices[at][state] < price:
                self.prices[at][state] = price
                if len(path) > 1:
                    path.pop()
            elif step is None:
                return self.prices[path[0][0]][path[0][1]]
            else:
                path.append((at + step.turns, step.state))

    def trace(self, state: int) -> tuple[list[Step], int]:
        """The cheapest way from the stretch's begin whose edits come first in the alphabet, and the state it ends in."""
        at, taken = 0, []
        self.settle(at, state)
        while True:
            price = self.prices[at][state]
            for step in self.steps[at][state]:
                if price == step.cost + self.prices[at + step.turns][step.state] == step.cost + self.settle(at + step.turns, step.state):
                    break
            else:
                return taken, state
            taken.append(step)
            at, state = at + step.turns, step.state


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[Step]]:
    """Cost and steps of the cheapest repair of turns, each given by its role's initial and its fault."""
    cuts = range(0, max(len(turns), 1), STRETCH)
    onward, ways = [0, _NEVER, _NEVER, 0], []
    for cut in reversed(cuts):
        ways.append((cut, onward))
        if cut:
            lattice = Lattice(turns[cut : cut + STRETCH], onward, cut == cuts[-1])
            costs = [lattice.settle(0, state) for state in range(4)]
            # Prices begin at zero, so only what the states cost more than the cheapest one is passed on.
            onward = [c - min(costs) for c in costs]
    state, edits = _START, []
    for cut, onward in reversed(ways):
        steps, state = Lattice(turns[cut : cut + STRETCH], onward, cut == cuts[-1]).trace(state)
        edits += steps
    return sum(step.cost for step in edits), edits


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns follow each other in order."""
    names = ["conversation", "gaps", *_FAULTS, "illegal", "cost", "steps"]
    types = [pa.int64()] * 6 + [pa.string()]

    def report(key: object, numbers: list, codes: list[tuple[str, str | None]]) -> tuple:
        known = [n for n in numbers if n is not None]
        gaps = known[-1] - known[0] + 1 - len(set(known)) if known else 0
        faults = [sum(fault == name for _, fault in codes) for name in _FAULTS]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:], strict=False))
        cost, steps = cheapest_edits(codes)
        return key, gaps, *faults, illegal, cost, "".join(s.sign for s in steps)

    current, numbers, codes = None, [], []
    for batch in batches:
        done = []
        kind = batch.schema.field("conversation").type
        for key, *row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "initial", "fault")), strict=True):
            if codes and key != current:
                done.append(report(current, numbers, codes))
                numbers, codes = [], []
            current = key
            numbers.append(row[0])
            codes.append((row[1], row[2]))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), [kind, *types], strict=True)], names)
    if codes:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(report(current, numbers, codes), [kind, *types], strict=True)], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which follow each other in order; one line is held at a time."""
    current, digest = None, None
    for batch in batches:
        done, kind = [], batch.schema.field("conversation").type
        for key, line in zip(batch.column("conversation").to_pylist(), batch.column("line"), strict=True):
            if digest is not None and key == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256()
            digest.update(line.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["conversation", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conversation", "sha256"])


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``turns`` its repaired turns, ordered by ``place`` and ``part``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repaired:
    """Give every conversation the role pattern ``(system? (user assistant)+)?`` with the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    ``turn`` (missing ones first), then role and text. A turn is blank, a
    duplicate (role and text came before), truncated (does not end with ``.``,
    ``!`` or ``?``) or in order. Blank turns and duplicates are always deleted; of
    equally cheap repairs the one whose edits (Delete, Insert, Keep, Rerole) come
    first in the alphabet is taken. Null roles and texts are empty, null ids are
    one conversation, and other columns are left out.

    A conversation is searched as a whole, but without its texts. Returns the
    report (``conv_id``, missing turn numbers as ``gaps``, a count for each fault,
    neighbours with ``illegal`` roles, ``cost`` and the edits' initials as
    ``audit``) and the repaired turns.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.select(F.col("conv_id").alias("conversation"), "turn", role, text)
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    placed = materialize(placed.withColumn("again", again).withColumn("fault", fault).drop("again"), "placed-turns")

    first = F.left("role", F.lit(1))
    codes = placed.select("conversation", "place", "turn", F.when(first.isin("u", "a", "s"), first).otherwise("?").alias("initial"), "fault")
    kind = placed.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, steps string"
    codes = codes.repartition("conversation").sortWithinPartitions("conversation", "place").drop("place")
    report = materialize(codes.mapInArrow(_reports, schema), "conversation-reports")

    # Insertions go with the turn that they come before; those at the end have a place of their own.
    steps = report.select(F.col("conversation").alias("of"), F.posexplode(F.regexp_extract_all("steps", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))).alias("at", "signs"))
    same = placed["conversation"].eqNullSafe(steps["of"]) & (placed["place"] == steps["at"] + 1)
    edited = steps.join(placed, same, "left").select("of", "at", "role", "text", F.posexplode(F.regexp_extract_all("signs", F.lit("."), F.lit(0))).alias("part", "sign"))
    given = F.when(F.lower("sign") == "u", "user").when(F.lower("sign") == "a", "assistant").otherwise(F.col("role"))
    kept = F.when(F.col("sign").isin("u", "a"), "").otherwise(F.col("text"))
    repaired = edited.where("sign != 'D'").select(F.col("of").alias("conv_id"), F.col("at").alias("place"), "part", given.alias("role"), kept.alias("text"))
    audit = F.translate("steps", "uaUA", "IIRR").alias("audit")
    return Repaired(report.select(F.col("conversation").alias("conv_id"), "gaps", *_FAULTS, "illegal", "cost", audit), repaired)


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a checksum of the repaired ``role:text`` lines.

    A checksum is one hash over a whole conversation, so its lines stream through one task in order.
    """
    repaired = repair_conversations(turns)
    lines = repaired.turns.select(F.col("conv_id").alias("conversation"), "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "place", "part").select("conversation", "line")
    kind = lines.schema["conversation"].dataType.simpleString()
    digests = lines.mapInArrow(_digests, f"conversation {kind}, sha256 string")
    joined = repaired.report.join(digests, repaired.report["conv_id"].eqNullSafe(digests["conversation"]), "left")
    return joined.drop("conversation").withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")
