"""Repair of made-up conversations, held against a search through all edits in the order of their cost."""

import heapq
import random
import re

import pytest

from cardwatch.llm import conversations

GOAL = re.compile(r"(s?(ua)+)?\Z")


def _search(roles, faults):
    """Cost and audit of the first goal when all ways are taken by cost, then audit."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, made = heapq.heappop(waiting)
        if at == len(roles) and GOAL.match(made):
            return cost, audit
        ways = [(2, "I", 0, "u"), (2, "I", 0, "a")]
        if at < len(roles):
            ways.append((3, "D", 1, ""))
            if faults[at] not in "bd":
                broken = int(faults[at] == "t")
                ways += [(broken, "K", 1, roles[at]), (2 + broken, "R", 1, "u"), (2 + broken, "R", 1, "a")]
        for more, edit, step, letter in ways:
            if re.match(r"s?(ua)*u?\Z", made + letter):
                heapq.heappush(waiting, (cost + more, audit + edit, at + step, made + letter))


@pytest.mark.parametrize("piece", [1, 2, 3, 64])
def test_cheapest_repair_matches_a_full_search(monkeypatch, piece):
    monkeypatch.setattr(conversations, "_PIECE", piece)
    pick = random.Random(piece)
    cases = [("", ""), ("s", "-"), ("u", "-"), ("a", "t"), ("sua", "---"), ("us", "--")]
    for _ in range(250):
        n = pick.randint(1, 6)
        cases.append(("".join(pick.choice("suauax ") for _ in range(n)), "".join(pick.choice("---tbd") for _ in range(n))))
    for roles, faults in cases:
        assert conversations.cheapest_repair(roles, faults) == _search(roles, faults), (roles, faults)


def test_a_very_long_conversation_is_repaired_piece_by_piece():
    cost, audit = conversations.cheapest_repair("su" + "au" * 10_000, "-" * 20_002)
    assert (cost, len(audit)) == (2, 20_003) and audit.count("K") == 20_002


# All turns below are made up for these tests.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Good day"), (1, 4, "assistant", "Good day"),
    (2, None, None, None), (2, 3, "user", " \n"),
    (3, 1, "assistant", "Yes."), (3, 2, "assistant", "Yes."), (3, 3, "user", "Why? \n"),
    (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


def test_faults_plans_and_repaired_turns(spark):
    rows = [(*turn, "other") for turn in TURNS]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    marked = conversations.mark_faults(table)
    faults = {}
    for row in sorted(marked.collect(), key=lambda r: r["place"]):
        faults[row["conv_id"]] = faults.get(row["conv_id"], "") + row["fault"]
    assert faults == {1: "--td", 2: "bb", 3: "-d-", None: "--"}
    plans = conversations.plan_repairs(marked)
    found = {r["conv_id"]: tuple(r)[1:8] for r in plans.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKKD"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 1, 0, 1, 7, "IKDKI"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    turns = sorted(map(tuple, conversations.repaired_conversations(marked, plans).collect()), key=str)
    assert turns == sorted([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day"),
        (3, 0, "user", ""), (3, 1, "assistant", "Yes."), (3, 2, "user", "Why? \n"), (3, 3, "assistant", ""),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ], key=str)
    assert conversations.plan_repairs(marked.where("place < 0")).isEmpty()
