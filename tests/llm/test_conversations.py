"""Conversation repair against a search over all edits. The chats are made up."""

import hashlib
import heapq
import random

import pytest

from mise.llm import conversations

FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def cheapest(turns):
    """The repair found by trying paths in order of cost, then letters."""
    paths, done = [(0, "", 0, 0)], set()
    while paths:
        cost, edits, i, state = heapq.heappop(paths)
        if i == len(turns) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        new = [after for role, after in FOLLOWS[state].items() if role != "s"]
        for after in new:
            heapq.heappush(paths, (cost + 5, edits + "I", i, after))
        if i == len(turns):
            continue
        initial, fault = turns[i]
        heapq.heappush(paths, (cost + 2, edits + "D", i + 1, state))
        if fault in ("", "truncated"):
            kept = cost + 5 * (fault == "truncated")
            for after in new:
                heapq.heappush(paths, (kept + 1, edits + "R", i + 1, after))
            if initial in FOLLOWS[state]:
                heapq.heappush(paths, (kept, edits + "K", i + 1, FOLLOWS[state][initial]))


def codes(turns):
    return bytes(conversations.FAULTS.index(f) * 4 + conversations.INITIALS.index(i) for i, f in turns)


@pytest.mark.parametrize("length", [*range(9), 255, 256, 700])
def test_edits_are_the_cheapest(length):
    chance = random.Random(length)
    for _ in range(200 if length < 9 else 3):
        turns = [(chance.choice(" suauaua"), chance.choice(["", "", "", *conversations.FAULTS])) for _ in range(length)]
        assert conversations.cheapest_edits(codes(turns)) == cheapest(turns)


def test_insertions_are_used_when_deletions_cost_more(monkeypatch):
    monkeypatch.setitem(conversations.COST, "D", 20)
    monkeypatch.setitem(conversations.COST, "R", 11)
    conversations._edges.cache_clear()
    try:
        assert conversations.cheapest_edits(codes([("u", ""), ("u", "")])) == (10, "KIKI")
        assert conversations.cheapest_edits(codes([("s", ""), ("a", "")])) == (5, "KIK")
        assert list(conversations.replay("KIK", iter([("system", "x"), ("assistant", "y")]))) == [
            ("system", "x"), ("user", ""), ("assistant", "y")
        ]
    finally:
        conversations._edges.cache_clear()


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi?", 1), (1, 1, "assistant", "Yes.", 2),
        (2, None, None, "What.", 3), (2, 4, "assistant", "It broke off", 4), (2, 7, "assistant", "So. \n", 5),
        (3, 0, "user", None, 6), (3, 0, "user", "", 7),
        (4, 0, "system", "Be kind.", 8), (4, 1, "user", "A.", 9), (4, 1, "user", "A.", 9), (4, 2, "robot", "B!", 10),
    ]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, conv long")
    got = {r["conv"]: r for r in conversations.audits_with_digests(table).collect()}
    want = {  # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired
        1: (0, 0, 0, 0, 0, 0, "KK", "user:Hi?\nassistant:Yes."),
        2: (2, 0, 0, 1, 2, 3, "RDK", "user:What.\nassistant:So. \n"),
        3: (0, 2, 0, 0, 1, 4, "DD", ""),
        4: (0, 0, 1, 0, 2, 3, "KKDR", "system:Be kind.\nuser:A.\nassistant:B!"),
    }
    for key, (*counts, audit, transcript) in want.items():
        assert list(got[key][1:]) == [*counts, audit, hashlib.sha256(transcript.encode()).hexdigest()]
    assert len(got) == 4
    assert conversations.audits_with_digests(table.limit(0)).count() == 0


def test_one_long_conversation_spans_many_batches(spark):
    texts = spark.range(5000).selectExpr(
        "7 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Part ', id, '.') AS text"
    )
    (row,) = conversations.audits_with_digests(texts).collect()
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:Part {i}." for i in range(5000))
    assert row["audit"] == "K" * 5000 and row["sha256"] == hashlib.sha256(lines.encode()).hexdigest()
