"""Turn repair against a search through all edits, on made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from skillscan.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """(cost, audit) of the cheapest edits, by trying all edits with up to two insertions in a place."""
    best = (10**9, "")
    choices = []
    for t in turns:
        more = 5 * t.isupper()
        kept = [] if t == "x" else [(more, "K", t.lower()), (1 + more, "R", "u"), (1 + more, "R", "a")]
        choices.append([(2, "D", ""), *kept])
    places = ["", "u", "a", "ua", "au"]
    for edits in itertools.product(*choices):
        cost, audit = sum(e[0] for e in edits), "".join(e[1] for e in edits)
        if cost > best[0]:
            continue
        for inserted in itertools.product(places, repeat=len(turns) + 1):
            whole = cost + 5 * sum(map(len, inserted))
            if whole > best[0]:
                continue
            roles = "".join(a + e[2] for a, e in zip(inserted, edits)) + inserted[-1]
            if SOUND.fullmatch(roles):
                audit = "".join("I" * len(a) + e[1] for a, e in zip(inserted, edits)) + "I" * len(inserted[-1])
                best = min(best, (whole, audit))
    return best


def test_cheapest_repair_equals_a_search_through_all_edits():
    rng = random.Random(4)
    cases = ["", *"suaoSUAx"] + ["".join(rng.choices("suaoSUAOx", (2, 5, 5, 1, 1, 3, 3, 1, 2), k=rng.randrange(2, 5)))
                                 for _ in range(120)]
    for turns in cases:
        assert turn_repair.cheapest(turns) == plain_repair(turns), turns


def cheapest_by_position(turns):
    """Cost of the cheapest repair of a long conversation, turn by turn."""
    inf = 10**9
    states = {0: 0, 1: inf, 2: inf, 3: inf}

    def insert(s):
        for _ in range(3):
            for i, j in ((0, 2), (1, 2), (3, 2), (2, 3)):
                s[j] = min(s[j], s[i] + 5)
        return s

    states = insert(states)
    for t in turns:
        new = {i: c + 2 for i, c in states.items()}
        more = 5 * t.isupper()
        for role, i, j in (("s", 0, 1), ("u", 0, 2), ("u", 1, 2), ("u", 3, 2), ("a", 2, 3)):
            cost = inf if t == "x" else more if t.lower() == role else more + 1 if role != "s" else inf
            new[j] = min(new[j], states[i] + cost)
        states = insert(new)
    return min(states[0], states[3])


def test_long_conversations():
    rng = random.Random(5)
    turns = "".join(rng.choices("suaUAx", k=3000))
    cost, audit = turn_repair.cheapest(turns)
    assert cost == cheapest_by_position(turns)
    assert len(audit) - audit.count("I") == len(turns)


def test_repaired_turns(spark):
    # Made-up turns: a repeated one, a blank one, one without its end, and one conversation without any fault.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Where is it?"), (1, 1, "user", "Where is it?"),
            (1, 4, "assistant", "Over there."), (1, 5, "user", " \n"), (1, None, None, None),
            (2, 7, "user", "Hello there"), (2, 8, "assistant", "Hello."), (3, 1, "robot", "Beep."), (4, None, None, None),
            (None, 1, "user", "One."), (None, 2, "assistant", "Two!  ")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = turns.withColumn("digest", F.lit("own")).withColumn("position", F.lit("own"))
    audits = turn_repair.audit_conversations(turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert got == {1: (2, 2, 1, 0, 2, 6, "DKKDKD"), 2: (0, 0, 0, 1, 0, 4, "DD"), 3: (0, 0, 0, 0, 0, 2, "D"),
                   4: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = turn_repair.apply_repairs(turns, audits).orderBy("conv_id", "position")
    assert [tuple(r) for r in repaired.collect()] == [
        (None, 0, "user", "One."), (None, 1, "assistant", "Two!  "),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Where is it?"), (1, 2, "assistant", "Over there.")]
    assert turn_repair.apply_repairs(turns.limit(0), turn_repair.audit_conversations(turns.limit(0))).count() == 0
