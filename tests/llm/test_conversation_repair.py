"""Conversation repair against a search over all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tidewater.llm import conversation_repair

SPACE = " \t\n\v\f\r"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def by_search(rows):
    """Report on one conversation: edits are tried from the cheapest on, then by the alphabet."""
    seen, faults = set(), []
    for role, text in rows:
        kind = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                else "truncated" if text.strip(SPACE)[-1] not in ".!?" else "")
        seen.add((role, text))
        faults.append(kind)
    initials = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        following = FOLLOWS[last]
        name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(queue, (cost + 5, audit + "I", at, following, lines + (f"{name}:",)))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] == "truncated" else 0
                heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, following, lines + (f"{name}:{text}",)))
                if role[:1] == following or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role[:1], lines + (f"{role}:{text}",)))
    return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_chats(rng):
    chats = []
    for conv in range(60):
        rows = []
        for turn in range(rng.choice([1, 2, 5, 12])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["Yes.", "No!", " ", "", "so é\n", f"Number {rng.randrange(99)}? ", "cut off"])
            rows += [(turn, role, text)] * rng.choice([1, 1, 1, 1, 2, 3])
        chats.append((conv, rows))
    # One conversation is much longer than all others together.
    chats.append((777, [(t, "user" if t % 2 or rng.random() < 0.1 else "assistant",
                         rng.choice(["ok", f"Line {t}."])) for t in range(3000)]))
    return chats


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_repairs_are_the_cheapest(spark, partitions):
    chats = made_up_chats(random.Random(3))
    rows = [(c, t, r, x, 0) for c, turns in chats for t, r, x in turns]
    random.Random(1).shuffle(rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all partitions
    try:
        got = {r.conv_id: tuple(r)[2:] for r in conversation_repair.repair(
            spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code int")).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {c: by_search([(r, x) for _, r, x in turns]) for c, turns in chats}


def test_chunks_forget_the_costs_they_started_from():
    codes = bytes([conversation_repair.USER, conversation_repair.ASSISTANT] * 5)
    ends = [conversation_repair.AT_END, (3, 0, 7, 2), (0, 1, 0, 9)]
    starts = {conversation_repair.costs_within(codes, end)[0] for end in ends}
    assert len(starts) < len(ends)


def test_missing_values(spark):
    rows = [(None, None, "user", "Hi."), (None, 3, "assistant", "Yes."), (5, None, None, None), (5, None, "user", None),
            (6, 2, "user", "A."), (6, 9, "assistant", "B.")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit) for r in conversation_repair.repair(chats).collect()}
    assert got == {None: (0, 0, 0, "KK"), 5: (0, 2, 4, "DD"), 6: (6, 0, 0, "KK")}
    assert conversation_repair.repair(chats.limit(0)).count() == 0
