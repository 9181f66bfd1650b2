"""Repair of conversations against a search through all edits. All turns are made up."""

import hashlib
import heapq
import random
import re

import pytest

from riskspark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
TEXTS = ["One.", "Two!", "broken off", "", " \n", "One. ", "?"]


def cheapest(turns):
    """The least cost and audit, searched over all states by cost and then letters."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        state = (at, roles[-1:], len(roles) > 8)
        if (state, audit) in seen or not any(re.fullmatch("(s?(ua)+)?", roles + end) for end in ("", "a", "ua")):
            continue
        seen.add((state, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 3, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


def expected(rows):
    rows = [(turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    turns, seen = [], set()
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, text = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [10_000, 2])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "TURNS_TOGETHER", block)
    draw = random.Random(3)
    made = {i: [(draw.choice([*range(9), None]), draw.choice(["user", "assistant", "system", "tool", "", None]), draw.choice([*TEXTS, None]))
                for _ in range(draw.randint(1, 6))] for i in range(120)}
    rows = [(i, *turn, "x") for i, turns in made.items() for turn in turns]
    every = spark.createDataFrame([*rows, (500, 1, "user", "gone.", "x"), (None, 1, "user", "stray.", "x")], SCHEMA)
    report = conversations.repair_report(every.where("conv_id is null or conv_id != 500"), every).collect()
    got = {r.conv_id: tuple(r)[1:] for r in report}
    assert got.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {i: expected(turns) for i, turns in made.items()}


def test_no_turns_need_no_repair(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(nothing, nothing).count() == 0


def test_common_endings_are_solved_once(monkeypatch):
    solved = []
    plain = conversations.ending
    monkeypatch.setattr(conversations, "ending", lambda mark, after: solved.append(mark) or plain(mark, after))
    endings, signatures = conversations.Endings(), ["ua", "sua", "uaua", "suaua", "Uaua", "uaua"]
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        endings.audit(signature)
    assert len(solved) == len({s[at:] for s in signatures for at in range(len(s))})


def test_long_conversations_take_a_turn_at_a_time():
    assert conversations.Endings().audit("ua" * 100_000) == (0, "K" * 200_000)
