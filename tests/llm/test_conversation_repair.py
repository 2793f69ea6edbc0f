"""Repairs of made-up conversations against a search through all edits."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from stresspanel.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FAULTS = ("blank", "duplicate", "truncated", "illegal")


def plain_repair(rows):
    """Faults, cost, audit and messages of one conversation: tries edits in order of (cost, audit)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    faults, seen = [], set()
    for _, _, role, text, _ in rows:
        blank = not re.search(r"[^\x20\x09-\x0D]", text or "")
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")[-1:]
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    initials = [(r[2] or " ")[0] for r in rows]
    counts = [faults.count(x) for x in FAULTS[:3]] + [sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))]
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, roles, kept = heapq.heappop(waiting)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return (*counts, cost, audit, list(kept))
        if (k, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((k, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 3, audit + "I", k, roles + role[0], kept + ((role, ""),)))
        if k < len(rows):
            role, text = rows[k][2:4]
            heapq.heappush(waiting, (cost + 4, audit + "D", k + 1, roles, kept))
            if faults[k] in ("", "truncated"):
                extra = 3 if faults[k] else 0
                heapq.heappush(waiting, (cost + extra, audit + "K", k + 1, roles + initials[k], kept + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + extra + 3, audit + "R", k + 1, roles + other[0], kept + ((other, text),)))


def made_up_conversations(amount):
    """Invented chat turns, deliberately damaged."""
    chance, rows = random.Random(amount), []
    for conv in range(amount):
        for turn in range(chance.choice([1, 2, 3, 5, 9, 14])):
            role = chance.choice(["user", "assistant"]) if chance.random() < 0.4 else ("user", "assistant")[turn % 2]
            role = chance.choice(["system", None, "tool", role, role, role, role, role])
            text = chance.choice([None, "", " \n", "cut", "cut, \t", "Same."] + [f"Text {turn}.", f"Text {turn}? \n"] * 4)
            rows += [(conv, None if chance.random() < 0.05 else turn, role, text, "x")] * chance.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("longest", [3, 4096])
def test_repairs_match_a_search_through_all_edits(spark, tmp_dir, longest):
    rows = made_up_conversations(150)
    found = {}
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for x in sorted(conversation_repair.repair_conversations(table, longest=longest, folder=tmp_dir).collect(), key=lambda x: x["part"] or 0):
        old = found.get(x["conv_id"], (0, 0, 0, 0, 0, "", []))
        new = (*(x[name] for name in FAULTS), x["cost"], x["audit"], [tuple(m) for m in x["messages"]])
        found[x["conv_id"]] = tuple(a + b for a, b in zip(old, new))
    for conv in range(150):
        assert found[conv] == plain_repair([r for r in rows if r[0] == conv]), conv
    assert len(found) == 150


@pytest.mark.parametrize("longest", [3, 4096])
def test_the_report_has_every_conversation(spark, tmp_dir, longest):
    rows = [(None if r[0] == 7 else r[0], *r[1:]) for r in made_up_conversations(40)]
    ids = spark.createDataFrame([(k,) for k in [None, *range(45)]], "conv_id long")
    found = {x["conv_id"]: x for x in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids, longest=longest, folder=tmp_dir).collect()}
    assert len(found) == 46
    for conv in found:
        own = [r for r in rows if r[0] == conv]
        *counts, audit, messages = plain_repair(own)
        turns = {r[1] for r in own} - {None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        digest = sha256("\n".join(f"{role}:{text}" for role, text in messages).encode()).hexdigest()
        assert tuple(found[conv]) == (conv, gaps, *counts, audit, digest)


def test_an_empty_table(spark, tmp_dir):
    assert conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA), folder=f"{tmp_dir}/a").collect() == []
    assert conversation_repair.repair_report(spark.createDataFrame([], SCHEMA), folder=f"{tmp_dir}/b").collect() == []


def test_a_long_conversation_takes_little_time():
    import numpy as np
    amount = 50_000
    solved = conversation_repair.solve(np.array([0, amount]), ["u", "a"] * (amount // 2), np.zeros(amount, bool), np.zeros(amount, bool), conversation_repair.DONE[None, :], np.zeros((1, 2), np.int64))
    assert solved == [(0, "K" * amount, conversation_repair.ASSISTANT)]
