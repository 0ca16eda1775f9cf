"""Repair conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn; the empty conversation is sound too.  The repair is the
cheapest list of edits that makes a conversation sound: keep, delete or
relabel a turn, or insert an empty one.

The grammar allows one string of roles for each length and start, so the turns
are aligned to each feasible length with the Wagner-Fischer table of edit
costs.  Strings of all lengths that end alike are suffixes of one string and
share a table.  A plain repair gives a cost that the best one can't exceed,
and only the band of the table that such a cost can reach is filled in, as
Ukkonen showed.  Where several lengths cost the same, the edits of each are
traced back and compared, and the least in ASCII order wins.

Long conversations are aligned in parts.  For each role that a part may start
after and end with, the best edits are kept; once all of them go back to the
same start, the edits before it are final and leave memory.  Turns are read as
a stream in their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Turns of a conversation that are aligned at once.
PART = 64
#: Edits in an output batch, about.
BATCH = 10_000
ROLES = {"u": "user", "a": "assistant"}
#: Where a part starts or ends: before any turn, or after a turn of the role s, u or a.
START = ""
GONE = "x"
NEVER = 1 << 60


def _other(role: str) -> str:
    return "a" if role == "u" else "u"


def turn_code(role: str, fault: str | None) -> str:
    """What the alignment needs to know of a turn: its initial, a capital if it is cut off, or that it must go."""
    if fault in ("blank", "duplicate"):
        return GONE
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault == "truncated" else initial


def _place(code: str, role: str) -> int:
    """Cost of letting a turn stand as ``role``."""
    return (code.lower() != role) * RELABEL + code.isupper() * CUT_OFF


def plain_cost(codes: str, role: str) -> int:
    """Cost of deleting all faulty turns and relabelling the others in turn."""
    cost = 0
    for code in codes:
        if code == GONE or code.isupper():
            cost += DELETE
        else:
            cost, role = cost + _place(code, role), _other(role)
    return cost


def align(codes: str, end: str, bound: int, final: bool) -> list[dict[int, int]]:
    """``table[i][m]``: least cost of making turns ``i`` and on the last ``m`` roles of ...uaua that ends in ``end``.

    Holds the cells that a repair of cost ``bound`` can reach.  Turns are only
    inserted before another turn, or at the end if the part is the ``final`` one.
    """
    count = len(codes)
    table: list[dict[int, int]] = [{}] * count + [{m: m * INSERT for m in range(bound // INSERT + 1 if final else 1)}]
    for i in reversed(range(count)):
        below, row, left = table[i + 1], {}, count - i
        for m in range(max(0, left - bound // DELETE), left + bound // INSERT + 1):
            cost = below.get(m, NEVER) + DELETE
            if m:
                role = end if m % 2 else _other(end)
                if codes[i] != GONE:
                    cost = min(cost, below.get(m - 1, NEVER) + _place(codes[i], role))
                cost = min(cost, row.get(m - 1, NEVER) + INSERT)
            row[m] = cost
        table[i] = row
    return table


def trace(table: list[dict[int, int]], codes: str, end: str, i: int, m: int) -> str:
    """The cheapest edits from a cell on, the least in ASCII order."""
    edits = []
    while i < len(codes) or m:
        cost = table[i][m]
        if i < len(codes) and table[i + 1].get(m, NEVER) + DELETE == cost:
            edits.append("D")
            i += 1
        elif m and table[i].get(m - 1, NEVER) + INSERT == cost:
            edits.append("I")
            m -= 1
        else:
            edits.append("K" if codes[i].lower() == (end if m % 2 else _other(end)) else "R")
            i, m = i + 1, m - 1
    return "".join(edits)


@lru_cache(maxsize=1 << 16)
def best_edits(codes: str, start: str, final: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of the best repair of a part for each role that it can end with."""
    count, found = len(codes), {start: (len(codes) * DELETE, "D" * len(codes))}

    def offer(end: str, cost: int, edits: str) -> None:
        found[end] = min(found.get(end, (NEVER, "")), (cost, edits))

    first = "a" if start == "u" else "u"
    # The plain repair ends with any role after two insertions at most.
    bound = plain_cost(codes, first) + 2 * INSERT
    begins = [(0, 0, "", first)]
    if start == START:
        for i, code in enumerate(codes):
            if code.lower() == "s":
                cost, edits = i * DELETE + _place(code, "s"), "D" * i + "K"
                begins.append((i + 1, cost, edits, "u"))
                offer("s", cost + (count - i - 1) * DELETE, edits + "D" * (count - i - 1))
    for end in "a" if final else "ua":
        table = align(codes, end, bound, final)
        for i, cost, edits, role in begins:
            lengths = [m for m in table[i] if m and (m % 2 == 1) == (role == end)]
            least = min((table[i][m] for m in lengths), default=NEVER)
            if least < NEVER and cost + least <= found.get(end, (NEVER,))[0]:
                for m in lengths:
                    if table[i][m] == least:
                        offer(end, cost + least, edits + trace(table, codes, end, i, m))
    return found


def apply_edits(turns: list[tuple], edits: str, start: str) -> Iterator[tuple]:
    """``turn, fault, edit, role before, role, text`` of each edit; a deleted turn has no role afterwards."""
    rest, last = iter(turns), start
    for edit in edits:
        turn, role, text, fault = (None, None, "", None) if edit == "I" else next(rest)
        new = None if edit == "D" else role
        if edit in "IR":
            new = ROLES["a" if last == "u" else "u"]
        last = new[:1] if new else last
        yield turn, fault, edit, role, new, text


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits that make a conversation sound; ``turns`` are ``turn, role, text, fault`` in order."""
    turns = iter(turns)
    part, following = list(islice(turns, PART)), list(islice(turns, PART))
    # By role: cost so far, rank of the edits so far in ASCII order, and those that are not final yet.
    states = {START: (0, 0, [])}
    while part:
        codes, final = "".join(turn_code(role, fault) for _, role, _, fault in part), not following
        best: dict[str, tuple] = {}
        for start, (cost, rank, _) in states.items():
            for end, (more, edits) in best_edits(codes, start, final).items():
                if not final or end in (START, "a"):
                    best[end] = min(best.get(end, (NEVER,)), (cost + more, rank, edits, start))
        if final:
            best = dict([min(best.items(), key=itemgetter(1))])
        starts = {start for *_, start in best.values()}
        if len(starts) == 1:
            for done in states[(*starts,)[0]][2]:
                yield from apply_edits(*done)
        ranks = sorted((rank, edits) for _, rank, edits, _ in best.values())
        states = {end: (cost, ranks.index((rank, edits)),
                        (states[start][2] if len(starts) > 1 else []) + [(part, edits, start)])
                  for end, (cost, rank, edits, start) in best.items()}
        part, following = following, list(islice(turns, PART))
    for _, _, undecided in states.values():
        for done in undecided:
            yield from apply_edits(*done)


def _repair_stream(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for conversation, turns in groupby(rows, itemgetter(0)):
            for place, edit in enumerate(repair(row[1:] for row in turns)):
                out.append((conversation, place, *edit))
                if len(out) == BATCH:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
                    out = []
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return run


def fault_of(text: Column, earlier: Column) -> Column:
    """``blank``, ``duplicate`` (``earlier`` like turns were seen) or ``truncated``: the first that holds."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier > 0, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation of ``turns`` (``conv_id, turn, role, text``) sound.

    One row per edit, in the order of ``place``: ``conv_id, place, turn, fault,
    edit, old_role, role, text``.  ``edit`` is K (keep), R (relabel), D
    (delete) or I (insert an empty turn); the repaired conversation is the rows
    with a ``role``.  Turns are ordered by ``turn`` (nulls first), then role and
    text.  Blank turns, and those whose role and text an earlier turn has, are
    always deleted.  A null role or text reads as one space, a null ``conv_id``
    is a conversation like any other, further columns are ignored, and no rows
    give no rows.

    One task reads a conversation, as a stream; it holds the turns of a few
    parts, not the conversation.
    """
    ship_package(turns.sparkSession)
    read = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
                                             for c in ("role", "text")]).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) - 1
    ordered = read.withColumn("seen", seen).sortWithinPartitions("conv_id", "turn", "role", "text", "seen").select(
        "conv_id", "turn", "role", "text", fault_of(F.col("text"), F.col("seen")).alias("fault"))
    kinds = {f.name: f.dataType for f in read.schema}
    out = read.sparkSession.createDataFrame([], f"conv_id {kinds['conv_id'].simpleString()}, place long, "
                                            f"turn {kinds['turn'].simpleString()}, fault string, edit string, "
                                            "old_role string, role string, text string").schema
    from pyspark.sql.pandas.types import to_arrow_schema

    return ordered.mapInArrow(_repair_stream(to_arrow_schema(out)), out)


def edit_cost(edit: Column, fault: Column) -> Column:
    base = F.when(edit == "R", RELABEL).when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(0)
    return base + F.when((edit != "D") & (fault == "truncated"), CUT_OFF).otherwise(0)


def summarize_repairs(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: what was wrong, and what its repair (``edits``) costs.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the turns by fault, ``illegal``
    the neighbours whose roles can't follow each other.  ``audit`` lists the
    edits, and ``repaired_sha256`` is the digest of the repaired conversation.
    A conversation without edits has zeros, no audit, and the digest of no text.
    """
    rows = edits.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "edit", "old_role", "role", "text"))).alias("rows"),
        F.max("turn").alias("last"), F.min("turn").alias("first"), F.collect_set("turn").alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum(edit_cost(F.col("edit"), F.col("fault"))).alias("cost"))
    initials = F.transform(F.filter("rows", lambda r: r.edit != "I"), lambda r: F.substring(r.old_role, 1, 1))
    pairs = F.zip_with(F.slice("initials", 1, F.greatest(F.size("initials") - 1, F.lit(0))),
                       F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    repaired = F.transform(F.filter("rows", lambda r: r.role.isNotNull()), lambda r: F.concat(r.role, F.lit(":"), r.text))
    found = rows.withColumn("initials", initials).select(
        F.col("conv_id").alias("repaired_id"),
        F.coalesce(F.col("last") - F.col("first") + 1 - F.size("turns"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).alias("illegal"),
        "cost", F.array_join(F.transform("rows", lambda r: r.edit), "").alias("audit"),
        F.sha2(F.array_join(repaired, "\n"), 256).alias("repaired_sha256"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.select("conv_id").distinct()
    return every.join(found, every["conv_id"].eqNullSafe(found["repaired_id"]), "left").select(
        "conv_id", *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
