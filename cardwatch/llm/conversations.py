"""Repair of conversations: the cheapest edits that make turns alternate, with an audit of what was done."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What each edit costs.  A kept or reassigned turn whose text breaks off costs one more.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 2, 3, 2, 1
_NEVER = 1 << 60
# Where a repaired conversation stands: nothing said yet, or who spoke last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# Turns that are aligned at once; longer conversations are aligned piece by piece, from the end.
_PIECE = 64


def _align(roles: str, faults: str, last: str) -> list[list[int]]:
    """Cost of turning the turns from each place on into the last 0, 1, 2 ... letters of an alternating string.

    The string ends with ``last``.  The known cost of going through turns and
    letters side by side bounds how far a better way can leave that line: every
    extra letter costs an insertion, every missing one a deletion.
    """
    n = len(roles)
    letter = lambda left: last if left % 2 else ("u" if last == "a" else "a")
    side = 0
    for at in range(n):
        if faults[at] in "bd":
            side += DELETE + INSERT
        else:
            side += (KEEP if roles[at] == letter(n - at) else REROLE) + BROKEN_OFF * (faults[at] == "t")
    bound = side + INSERT  # one more letter at the front serves strings of the other length
    more, fewer = bound // INSERT, bound // DELETE
    size = n + more + 1
    table = [[_NEVER] * size for _ in range(n + 1)]
    for left in range(more + 1):
        table[n][left] = INSERT * left
    for at in range(n - 1, -1, -1):
        own, after, rest = table[at], table[at + 1], n - at
        must_go, broken_off = faults[at] in "bd", BROKEN_OFF * (faults[at] == "t")
        for left in range(max(0, rest - fewer), rest + more + 1):
            best = after[left] + DELETE
            if left:
                best = min(best, own[left - 1] + INSERT)
                if not must_go:
                    cost = KEEP if roles[at] == letter(left) else REROLE
                    best = min(best, after[left - 1] + cost + broken_off)
            own[left] = best
    return table


def _trace(table: list[list[int]], roles: str, last: str, at: int, left: int) -> str:
    """The first audit, in the order of letters, among the cheapest ways from a place of the table."""
    audit = []
    while at < len(roles) or left:
        cost = table[at][left]
        if at < len(roles) and cost == table[at + 1][left] + DELETE:
            audit.append("D")
            at += 1
        elif left and cost == table[at][left - 1] + INSERT:
            audit.append("I")
            left -= 1
        else:
            audit.append("K" if (roles[at] == last) == (left % 2 == 1) and roles[at] in "ua" else "R")
            at, left = at + 1, left - 1
    return "".join(audit)


def _before(roles: str, faults: str, rest: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """Cheapest cost and audit of a piece and all after it, from each standing before the piece.

    ``rest`` holds the same for what follows.  Every length of the piece's
    repaired form is compared, by cost and then by audit.
    """
    n, found = len(roles), {}
    ways: dict[int, list] = {_START: [], _SYSTEM: [], _USER: [], _ASSISTANT: []}

    def from_place(at: int, speaker: int) -> Iterator[tuple[int, int, object]]:
        """Total cost of each way to repair the turns from ``at`` on after ``speaker``, and how to trace it."""
        if speaker in rest:
            yield DELETE * (n - at) + rest[speaker][0], at, (None, 0, speaker)
        for end, last in ((_USER, "u"), (_ASSISTANT, "a")):
            if end in rest:
                # The first letter depends on who spoke before, and with it whether the length is odd.
                odd = (last == "u") != (speaker == _USER)
                costs = tables[last][at]
                for left in range(1 if odd else 2, len(costs), 2):
                    if costs[left] < _NEVER:
                        yield costs[left] + rest[end][0], at, (last, left, end)

    tables = {last: _align(roles, faults, last) for end, last in ((_USER, "u"), (_ASSISTANT, "a")) if end in rest}
    for speaker in ways:
        ways[speaker].extend((cost, "", at, how) for cost, at, how in from_place(0, speaker))
    for at in range(n):
        if roles[at] == "s" and faults[at] not in "bd":
            spent = DELETE * at + KEEP + BROKEN_OFF * (faults[at] == "t")
            ways[_START].extend((spent + cost, "D" * at + "K", to, how) for cost, to, how in from_place(at + 1, _SYSTEM))
    for speaker, own in ways.items():
        least = min((way[0] for way in own), default=_NEVER)
        if least >= _NEVER:
            continue
        audits = []
        for cost, done, at, (last, left, end) in own:
            if cost == least:
                middle = "D" * (n - at) if last is None else _trace(tables[last], roles, last, at, left)
                audits.append(done + middle + rest[end][1])
        found[speaker] = (least, min(audits))
    return found


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of one conversation.

    ``roles`` has the initial of each turn's role, ``faults`` a sign for each:
    ``b`` blank, ``d`` duplicate, ``t`` broken off, anything else for none.  The
    audit has K, R, D or I for each turn kept, reassigned, deleted or inserted.
    """
    best = {_START: (0, ""), _ASSISTANT: (0, "")}
    for begin in range((len(roles) - 1) // _PIECE * _PIECE, -1, -_PIECE):
        best = _before(roles[begin : begin + _PIECE], faults[begin : begin + _PIECE], best)
    return best[_START]


def _repaired_turns(roles: str, audit: str) -> list[dict]:
    """The turns that are left: their place among the given ones (from 1; null if inserted) and new role (null if kept)."""
    turns, place, user_next = [], 0, True
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        role = None if edit == "K" else "user" if user_next else "assistant"
        turns.append({"place": None if edit == "I" else place, "role": role})
        if edit != "K" or roles[place - 1] != "s":
            user_next = not user_next
    return turns


def _blank(text: Column) -> Column:
    return ~text.rlike(r"[^\x20\x09-\x0D]")


def mark_faults(conversations: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Turns are taken by ``turn`` (nulls first), then role and text.  ``fault``
    is ``b`` without any sign but white space, ``d`` if role and text came
    before, ``t`` if the text does not end with a full stop, an exclamation or
    a question mark, else a dash.  A null role or text counts as one space;
    rows without ``conv_id`` form one conversation.  Other columns are dropped.
    """
    filled = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = conversations.select("conv_id", "turn", filled("role"), filled("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (
        F.when(_blank(F.col("text")), "b")
        .when(F.col("copy") > 1, "d")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t")
        .otherwise("-")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    return rows.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("place"), fault.alias("fault"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, and the cheapest repair with its cost and audit.

    The repaired roles are an optional system turn and then user and assistant
    in turn, or nothing.  ``gaps`` counts the turn numbers missing between the
    first and the last, ``illegal`` the neighbours that may not follow each
    other.  Only two letters of each turn are gathered, not its text.
    """
    sign = F.struct("place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"), "fault")
    known = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    grouped = marked.groupBy("conv_id").agg(
        F.coalesce(known, F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"),
        count("d").alias("duplicate"),
        count("t").alias("truncated"),
        F.array_sort(F.collect_list(sign)).alias("signs"),
    )
    joined = lambda name: F.array_join(F.col("signs")[name], "").alias(name)
    counts = ["gaps", "blank", "duplicate", "truncated"]
    schema = f"conv_id {marked.schema['conv_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
    schema += ", illegal long, cost long, audit string, turns array<struct<place: int, role: string>>"

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_type = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
        for batch in batches:
            illegal, costs, audits, turns = [], [], [], []
            for roles, faults in zip(batch.column(5).to_pylist(), batch.column(6).to_pylist()):
                cost, audit = cheapest_repair(roles, faults)
                illegal.append(sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))))
                costs.append(cost)
                audits.append(audit)
                turns.append(_repaired_turns(roles, audit))
            new = [pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            names = ["conv_id", *counts, "illegal", "cost", "audit", "turns"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *new, pa.array(turns, turns_type)], names=names)

    return grouped.select("conv_id", *counts, joined("role"), joined("fault")).mapInArrow(plan, schema)


def repaired_conversations(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``.

    Inserted turns have an empty text.  Conversations that lose all turns are not in it.
    """
    turns = plans.select(F.col("conv_id").alias("id"), F.posexplode("turns").alias("at", "new"))
    here = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("new.place") == F.col("place"))
    return turns.join(marked.select("conv_id", "place", "role", "text"), here, "left").select(
        F.col("id").alias("conv_id"),
        F.col("at").alias("turn"),
        F.coalesce("new.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
