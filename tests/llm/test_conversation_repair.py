"""Conversation repair against an exhaustive search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tarmac.llm.conversation_repair import conversation_digests, repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\v\f\r")
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest(turns):
    """Cost, edits and result of the least (cost, edits) by Dijkstra's search over turns read and last role."""
    fault, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in FOLLOWS[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 5, edits + "I", i, role, (*out, (ROLES[role], ""))))
            if i < len(turns) and fault[i] in ("", "truncated"):
                more = cost + 5 * (fault[i] == "truncated")
                if turns[i][0][:1] == role:
                    heapq.heappush(heap, (more, edits + "K", i + 1, role, (*out, turns[i])))
                elif role != "s":
                    heapq.heappush(heap, (more + 1, edits + "R", i + 1, role, (*out, (ROLES[role], turns[i][1]))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last, out))


def made_up(seed, n):
    r = random.Random(seed)
    texts = ["Yes.", "No!", "Well", "", " \t", "Why?", "Because", None]
    return [(seed, None if r.random() < 0.05 else 2 * i, r.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), r.choice([f"Turn {i}.", f"Turn {i}", *texts])) for i in range(n)]


@pytest.fixture(scope="module")
def conversations():
    return [made_up(i, i % 9) for i in range(90)] + [made_up(100, 150), [(101, 3, "user", "Same?")] * 70, [(None, 1, "user", "Hello?"), (None, 2, "assistant", "Hello.")]]


def test_repairs_are_the_cheapest(spark, conversations):
    rows = [(*turn, "clash", 1) for own in conversations for turn in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, place int").repartition(5)
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    assert len(found) == sum(map(bool, conversations))
    for own in filter(None, conversations):
        in_order = sorted((turn is not None, turn or 0, role or "", text or "") for _, turn, role, text in own)
        given = [x[2:] for x in in_order]
        numbers = {x[1] for x in in_order if x[0]}
        cost, edits, out = cheapest(given)
        r, kinds = found[own[0][0]], faults(given)
        assert (r.cost, r.audit) == (cost, edits)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(given, given[1:], strict=False))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()


def test_repaired_turns(spark):
    rows = [(1, 1, "user", "Is it late?"), (1, 2, "user", "It is."), (1, 3, "user", "Is it late?"), (1, 4, "user", "Thanks."), (1, 5, "assistant", "Good night.")]
    _, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [(r.role, r.text) for r in repaired.orderBy("number").collect()] == [("user", "Is it late?"), ("assistant", "It is."), ("user", "Thanks."), ("assistant", "Good night.")]


def test_no_turns_and_very_long_ones(spark):
    schema = "conv_id string, turn long, role string, text string"
    none = spark.createDataFrame([], schema)
    assert repair_report(none).count() == conversation_digests(repair_conversations(none)[1]).count() == 0
    long = "word " * 400_000 + "end."
    r = repair_report(spark.createDataFrame([("x", 1, "user", long), ("x", 2, "assistant", long)], schema)).first()
    assert (r.audit, r.repaired_sha256) == ("KK", hashlib.sha256(f"user:{long}\nassistant:{long}".encode()).hexdigest())
