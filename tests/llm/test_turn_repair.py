"""Conversation repair against all possible edits, and in parts against the whole.  All turns are made up."""

import hashlib
import itertools
import random
import re

from treeforge.llm import turn_repair
from treeforge.llm.turn_repair import repair, repair_turns, summarize_repairs

COST = {"K": 0, "R": 1, "D": 2, "I": 5}
SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_turns(draw, count):
    """Made-up turns, a third of them with a fault or an odd role."""
    faults = [None] * 6 + ["blank", "duplicate", "truncated"]
    return [(i, draw.choice(["user", "assistant"] * 3 + ["system", "tool", ""]), f"turn {i}.", draw.choice(faults))
            for i in range(count)]


def outcome(turns):
    edits = list(repair(turns))
    cost = sum(COST[e] + 5 * (e != "D" and fault == "truncated") for _, fault, e, *_ in edits)
    return cost, "".join(e[2] for e in edits), [(role, text) for *_, role, text in edits if role is not None]


def every_repair(turns):
    """Cost and edits of all repairs with at most two insertions in a place."""
    places = [[i * "I" + e for i in range(3) for e in "KRD"]] * len(turns) + [["", "I", "II"]]
    for choice in itertools.product(*places):
        edits, roles, rest, cost = "".join(choice), "", iter(turns), 0
        for e in edits:
            _, role, _, fault = (None,) * 4 if e == "I" else next(rest)
            if e != "D" and fault in ("blank", "duplicate"):
                break
            cost += COST[e] + 5 * (e != "D" and fault == "truncated")
            if e != "D":
                roles += (role[:1] or "?") if e == "K" else "a" if roles[-1:] == "u" else "u"
        else:
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, edits


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(4)
    for _ in range(60):
        turns = made_up_turns(draw, draw.randint(1, 4))
        assert outcome(turns)[:2] == min(every_repair(turns))


def test_parts_join_to_the_repair_of_the_whole(monkeypatch):
    draw = random.Random(7)
    talks = [made_up_turns(draw, draw.randint(1, 60)) for _ in range(80)]
    whole = [outcome(t) for t in talks]
    for part in (1, 2, 7):
        monkeypatch.setattr(turn_repair, "PART", part)
        assert [outcome(t) for t in talks] == whole


def test_long_conversation():
    turns = made_up_turns(random.Random(1), 20_000)
    _, edits, repaired = outcome(turns)
    assert len(edits) - edits.count("I") == 20_000
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", "Yes\n"),
            (None, 0, "user", "Why?"), (None, 1, "assistant", "So.  "), (3, 0, "system", "x" * 1_000_000 + ".")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "2 AS seen", "3 AS edit")
    others = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r["conv_id"]: r[1:] for r in summarize_repairs(repair_turns(turns), others).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    # Columns: gaps, blank, duplicate, truncated, illegal, cost, audit, digest.
    assert found == {
        1: (0, 1, 0, 0, 0, 2, "D", nothing), 2: (2, 0, 1, 1, 1, 6, "DDD", nothing), 3: (0, 0, 0, 0, 0, 2, "D", nothing),
        4: (0, 0, 0, 0, 0, 0, "", nothing),
        None: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Why?\nassistant:So.  ").hexdigest())}
    assert repair_turns(turns.limit(0)).count() == 0
