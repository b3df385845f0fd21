"""Repair the turn structure of conversations at the least cost, and say which edits that took.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in alternation, ending with the assistant.  Turns can be kept, given another role or deleted,
and empty turns can be inserted.

The repair is a weighted parse.  A grammar in Chomsky normal form derives the turns of a
conversation together with the edits: its symbol (i, j) stands for turns that, once edited, lead from
state i of the pattern to state j, and its rules are (i, j) -> (i, k) (k, j).  A cell holds,
for one span of turns, the cheapest edits of every symbol.  Cells are combined bottom-up by span length:
single turns first, with any insertions around them, then pairs of neighbouring spans.
Any split of a span gives the same cell, since the symbols name states, so each span is split once, in its middle,
and a conversation of n turns takes n - 1 combinations.

Only one character per turn goes into the parse: roles and faults are found by Spark expressions,
and the texts meet the edits afterwards in a join.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillscan.llm.common import SPACE

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
"""The cost of each edit; its initial stands for it in an audit."""

TRUNCATED = 5
"""What a truncated turn costs unless it is deleted."""

STATES = range(4)
"""0: nothing yet, 1: after the system turn, 2: after a user turn, 3: after an assistant turn."""

STEPS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
"""Where a turn may stand, by the initial of its role."""

Cell = dict[tuple[int, int], tuple[int, tuple[str, ...]]]
"""(cost, audits) by symbol.  The audits are the least one of each length: which of them leads to the
least whole depends on what follows."""


def _add(cell: Cell, symbol: tuple[int, int], cost: int, audits: list[str]) -> None:
    known = cell.get(symbol)
    if known and known[0] < cost:
        return
    least = {len(a): a for a in known[1]} if known and known[0] == cost else {}
    for audit in audits:
        if least.get(len(audit), audit) >= audit:
            least[len(audit)] = audit
    cell[symbol] = cost, tuple(least.values())


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (i, k), (cost, audits) in left.items():
        for j in STATES:
            if (k, j) in right:
                more, rest = right[k, j]
                _add(cell, (i, j), cost + more, [a + b for a in audits for b in rest])
    return cell


def _insertions() -> Cell:
    """The cell of a span without turns: any number of insertions."""
    cell: Cell = {(i, i): (0, ("",)) for i in STATES}
    one = cell | {step: (INSERT, ("I",)) for role in "ua" for step in STEPS[role]}
    for _ in STATES:
        cell = combine(cell, one)
    return cell


INSERTED = _insertions()


@lru_cache(maxsize=1 << 16)
def parse(turns: str) -> Cell:
    """The cell of a span of turns.

    A turn is the initial of its role (o for any other role), in upper case if it is truncated, or x if it must be deleted.
    """
    if len(turns) > 1:
        return combine(parse(turns[:len(turns) // 2]), parse(turns[len(turns) // 2:]))
    cell: Cell = {}
    for i in STATES:
        _add(cell, (i, i), DELETE, ["D"])
    if turns != "x":
        more = TRUNCATED * turns.isupper()
        for step in STEPS.get(turns.lower(), []):
            _add(cell, step, KEEP + more, ["K"])
        for role in "ua":
            for step in STEPS[role]:
                _add(cell, step, REROLE + more, ["R"])
    return combine(combine(INSERTED, cell), INSERTED)


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones the least audit in ASCII order."""
    cell = parse(turns) if turns else INSERTED
    cost = min(cell[0, end][0] for end in (0, 3) if (0, end) in cell)
    return cost, min(min(cell[0, end][1]) for end in (0, 3) if cell.get((0, end), (None,))[0] == cost)


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with blanks for NULLs, and a digest of role and text."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    named = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    return plain.withColumn("digest", F.unhex(F.sha2(F.encode(named, "UTF-8"), 256)))


def _audit(found: list[dict]) -> dict:
    """The faults and the cheapest repair of one conversation."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen: set[bytes] = set()
    roles, symbols = [t["initial"] for t in found], []
    for t in found:
        fault = ("blank" if not t["last"] else "duplicate" if t["digest"] in seen
                 else "truncated" if t["last"] not in ".!?" else None)
        seen.add(t["digest"])
        role = t["initial"] if t["initial"] in STEPS else "o"
        if fault:
            faults[fault] += 1
            role = role.upper() if fault == "truncated" else "x"
        symbols.append(role)
    cost, audit = cheapest("".join(symbols))

    edits, at, before = [], 0, ""
    for edit in audit:
        if edit != "D":
            role = None if edit == "K" else "assistant" if before == "u" else "user"
            edits.append({"role": role, "digest": None if edit == "I" else found[at]["digest"]})
            before = roles[at] if edit == "K" else role[0]
        at += edit != "I"
    numbers = {t["turn"] for t in found} - {None}
    return faults | {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                     "cost": cost, "audit": audit, "edits": edits}


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text): what is wrong with its turns, and the cheapest repair.

    gaps: turn numbers missing between the first and the last.  Each turn counts under its first fault:
    blank (no visible character), duplicate (role and text seen earlier) or truncated (does not end in
    ``.``, ``!`` or ``?``).  illegal: neighbouring turns whose roles may not follow each other.  cost and audit: the
    cheapest edits (Keep, Rerole, Delete, Insert) by their initials, in order.  edits: for every turn of the
    repaired conversation its new role (NULL: as it was) and the digest of the turn it comes from (NULL: inserted).

    Turns are ordered by number, those without one first, then by role and a digest, so repeated rows
    lie side by side.  A NULL role or text is a blank.  Rows without a conv_id form one conversation.
    An empty frame stays empty.  Other columns are ignored.

    The turns of a conversation meet in one row without their texts, which is of the size of its edits.
    """
    marked = _plain(turns).select("conv_id", F.struct(
        "turn", F.substring("role", 1, 1).alias("initial"), "digest",
        F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("last")).alias("marks"))
    listed = marked.groupBy("conv_id").agg(F.array_sort(F.collect_list("marks")).alias("turns"))

    def repair(conversations: pa.Array) -> pa.Array:
        edits = pa.list_(pa.struct([("role", pa.string()), ("digest", pa.binary())]))
        return pa.array(map(_audit, conversations.to_pylist()), pa.struct(
            [(c, pa.int64()) for c in COUNTS] + [("audit", pa.string()), ("edits", edits)]))

    schema = ",".join(f"{c}:long" for c in COUNTS)
    repaired = F.arrow_udf(repair, f"struct<{schema},audit:string,edits:array<struct<role:string,digest:binary>>>")
    return listed.select("conv_id", repaired("turns").alias("found")).select("conv_id", "found.*")


def apply_repairs(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of every conversation after the edits of its audit.

    Inserted turns have an empty text.  A conversation that loses all turns has no row.
    """
    edits = audits.select("conv_id", F.posexplode("edits").alias("position", "edit")).select(
        "conv_id", "position", F.col("edit.role").alias("new_role"), F.col("edit.digest").alias("digest"))
    texts = _plain(turns).groupBy(F.col("conv_id").alias("id"), F.col("digest").alias("of")).agg(
        F.first("role").alias("role"), F.first("text").alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    return edits.join(texts, same, "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
