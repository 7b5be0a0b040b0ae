"""Repair of conversations against an exhaustive search. All turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from equirank.llm import conversations
from equirank.runtime import materialize

SPACE = " \t\n\v\f\r"


def plain_repair(initials, faults):
    """The first finished repair of a search that extends the cheapest, then ASCII-least, edits by one letter."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, row, last = heappop(heap)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(initials) and last in ("", "a"):
            return cost, edits
        wanted = "a" if last == "u" else "u"
        heappush(heap, (cost + 2, edits + "I", row, wanted))
        if row < len(initials):
            heappush(heap, (cost + 3, edits + "D", row + 1, last))
            if faults[row] not in "bd":
                more = faults[row] == "t"
                heappush(heap, (cost + 2 + more, edits + "R", row + 1, wanted))
                if initials[row] == wanted or initials[row] == "s" and not last:
                    heappush(heap, (cost + more, edits + "K", row + 1, initials[row]))


def test_repairs_are_cheapest_and_first_in_order():
    chance = random.Random(4)
    for _ in range(3000):
        size = chance.randint(0, 11)
        initials = "".join(chance.choice(chance.choice(("ua", "suat "))) for _ in range(size))
        faults = "".join(chance.choice("bdt...") for _ in range(size))
        assert conversations.cheapest_repair(initials, faults) == plain_repair(initials, faults)


def test_long_conversations_take_time_in_proportion():
    assert conversations.cheapest_repair("u" * 50001, "." * 50001)[0] == 50002
    assert conversations.cheapest_repair("ua" * 30000, "." * 60000) == (0, "K" * 60000)


def plain_report(rows):
    """The report of one conversation from its ``(turn, role, text)`` rows in order."""
    faults, seen = "", set()
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        faults += "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    cost, edits = plain_repair(initials, faults)
    turns, at, out = {turn for turn, _, _ in rows} - {None}, 0, []
    for edit in edits:
        wanted = "assistant" if out and out[-1][0].startswith("u") else "user"
        if edit == "I":
            out.append((wanted, ""))
            continue
        _, role, text = rows[at]
        at += 1
        if edit != "D":
            out.append((role if edit == "K" else wanted, text))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits), out


@pytest.fixture(scope="module")
def turns(spark):
    chance, rows = random.Random(9), []
    texts = ["Yes.", "No!\n", "Why?  ", "and then", "", " \t", "Fine. \v", "Well.\f\r", "Half.f", "f", "é\U0001f600", "x" * 300000 + "."]
    for conv_id in [*range(80), None]:
        for turn in range(chance.randint(1, 9)):
            row = (conv_id, turn * chance.choice((1, 1, 2)), chance.choice(("user", "assistant", "user", "assistant", "system", "tool")),
                   chance.choice(texts))
            rows += [row] * chance.choice((1, 1, 1, 2))
    rows += [(200, None, "user", "Hi."), (200, None, "user", "Hi."), (200, 3, None, "Hi."), (200, 5, "assistant", None), (201, None, None, None)]
    return spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "conv_id long, turn long, role string, text string, cost int, audit string")


def in_order(turns):
    found = defaultdict(list)
    for r in conversations._in_order(conversations._rows(turns)).collect():
        found[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    return found


def test_report_matches_plain_search(turns):
    plans = materialize(conversations.plan_repairs(turns), "plans")
    want = {conv_id: plain_report(rows) for conv_id, rows in in_order(turns).items()}
    assert len(want) == 83
    assert {r["conv_id"]: tuple(r)[1:] for r in plans.collect()} == {conv_id: report for conv_id, (report, _) in want.items()}
    repaired = defaultdict(dict)
    for r in conversations.repair_turns(turns, plans).collect():
        repaired[r["conv_id"]][r["turn"]] = (r["role"], r["text"])
    assert all(out == [repaired[conv_id][at] for at in range(len(repaired[conv_id]))] for conv_id, (_, out) in want.items())
    named = turns.selectExpr("conv_id").union(turns.sparkSession.sql("select 999L")).distinct()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversations.repair_report(turns, named).collect()}
    assert digests == {999: sha256(b"").hexdigest()} | {
        conv_id: sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest() for conv_id, (_, out) in want.items()}


def test_rows_of_one_turn_keep_equal_rows_together(turns):
    for rows in in_order(turns).values():
        assert all(rows[at] == rows[at + 1] for at, row in enumerate(rows[:-1]) if row in rows[at + 1:])


def test_empty_table(turns):
    none = turns.where("false")
    assert conversations.repair_report(none, none).count() == 0
    assert conversations.repair_turns(none, conversations.plan_repairs(none)).count() == 0
