"""Conversation repair against all cheapest paths; the turns are made up for these tests."""

import hashlib
import random
import re

import pytest
import xxhash

from fundscope.llm import conversations

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def direct(rows):
    """Report and digest of one conversation's (turn, role, text), by carrying every state's best edits along."""
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    seen, faults = set(), []
    for _, role, text in rows:
        filled = re.findall(r"[^\x20\x09-\x0D]", text or "")
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen else "" if filled[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or " ")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    def put(best, state, edits):
        if state not in best or edits[:2] < best[state][:2]:
            best[state] = edits

    def insert(best):
        for _ in range(3):
            for state, (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if (state, role[0]) in FOLLOWS:
                        put(best, role[0], (cost + 5, audit + "I", [*lines, role + ":"]))

    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        insert(best)
        after = {}
        for state, (cost, audit, lines) in best.items():
            put(after, state, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if (state, (role or " ")[:1]) in FOLLOWS:
                put(after, role[0], (cost, audit + "K", [*lines, f"{role}:{text}"]))
            for new in ("user", "assistant"):
                if (state, new[0]) in FOLLOWS:
                    put(after, new[0], (cost + 1, audit + "R", [*lines, f"{new}:{text}"]))
        best = after
    insert(best)
    cost, audit, lines = min((v for state, v in best.items() if state in ("", "a")), key=lambda v: v[:2])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def in_order(rows):
    def key(row):
        hashed = xxhash.xxh64_intdigest((row[2] or "").encode(), 42)
        return (row[0] is not None, row[0] or 0, " " if row[1] is None else row[1], hashed - (hashed >> 63 << 64))

    return sorted(rows, key=key)


def repaired(spark, talks, chunk):
    rows = [(conv, *row) for conv, turns in talks.items() for row in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns, report = conversations.repair(table.selectExpr("*", "1 AS chunk", "2 AS place"), chunk)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.digests(turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"], nothing)) for r in report.collect()}


@pytest.mark.parametrize("chunk", [3, 8192])
def test_repairs_are_the_cheapest(spark, chunk):
    draw = random.Random(chunk)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Fine. ", "so"]
    roles = ["user", "assistant", "system", "tool", None, ""]
    talks = {
        conv: [(draw.choice([None, *range(12)]), draw.choices(roles, [9, 9, 2, 1, 1, 1])[0], draw.choice(texts) if draw.random() < 0.6 else f"{draw.random()}.") for _ in range(draw.randint(1, 14))]
        for conv in [None, *range(60)]
    }
    # Long ones: all by one role, so that a wrong start is never forgotten, and alternating ones.
    talks[100] = [(i, "user", f"{i}.") for i in range(41)]
    talks[101] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(50)]
    talks[102] = [(5, "user", "Same.")] * 30
    found = repaired(spark, talks, chunk)
    assert found == {conv: direct(in_order(rows)) for conv, rows in talks.items()}


def test_empty_table(spark):
    assert repaired(spark, {}, 8192) == {}
