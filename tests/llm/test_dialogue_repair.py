"""Dialogue repair against a plain shortest-path search over whole dialogues."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ordertally.llm import dialogue_repair
from ordertally.llm.dialogue_repair import cheapest_edits, repair_dialogues, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Uniform-cost search by (cost, edits) over (row, roles so far); ``rows`` are role and text."""
    faults = []
    for i, row in enumerate(rows):
        text = row[1].strip("\x20\t\n\x0b\x0c\r")
        faults.append("gone" if not text or row in rows[:i] else "" if text[-1] in ".!?" else "cut")
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(out)
        following = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[following]
        heapq.heappush(queue, (cost + 3, edits + "I", at, following, (*out, (name, ""))))
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last, out))
            if faults[at] != "gone":
                more = 3 * (faults[at] == "cut")
                initial = rows[at][0][:1]
                if initial == following or initial == "s" and not last:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, initial, (*out, rows[at])))
                heapq.heappush(queue, (cost + 3 + more, edits + "R", at + 1, following, (*out, (name, rows[at][1]))))
    raise AssertionError("there is always a way")


def made_up(random_: random.Random, n: int) -> list[tuple[str, str]]:
    """Made-up turns, many of them blank, repeated, cut off or of the wrong role."""
    roles = ["user", "assistant", "system", "tool", " "]
    texts = ["", " \t", "a.", "b?", "c", "d!\n", "e. f", "é. ", "g.", "h.", "i.", "j.", "k!"]
    rows = []
    for i in range(n):
        role = roles[i % 2] if random_.random() < 0.7 else random_.choice(roles)
        rows.append((role, random_.choice(texts) if random_.random() < 0.5 else f"{i}."))
    return rows


@pytest.mark.parametrize("block", [1, 3, 32])
def test_edits_equal_a_plain_shortest_path(monkeypatch, block):
    monkeypatch.setattr(dialogue_repair, "BLOCK", block)
    random_ = random.Random(block)
    for _ in range(400):
        letters = "".join(random_.choice("ssuuaauaSUAoOx") for _ in range(random_.randrange(12)))
        rows = [
            ("system" if c in "sS" else "user" if c in "uU" else "assistant" if c in "aA" else "tool", "" if c == "x" else f"{i}" + "." * c.islower())
            for i, c in enumerate(letters)
        ]
        assert cheapest_edits(letters) == brute_force(rows)[:2], letters


def test_a_dialogue_of_many_faults_is_repaired_in_time_that_grows_with_its_length():
    random_ = random.Random(7)
    letters = "".join(random_.choice("uauauaUAx") for _ in range(20_000))
    cost, edits = cheapest_edits(letters)
    assert cost > 0 and sum(edit != "I" for edit in edits) == len(letters)


def expected(conv_id, rows):
    """What the summary says of ``rows (turn, role, text)``, by plain loops."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode(), (r[2] or "").encode()))
    turns = [turn for turn, *_ in rows if turn is not None]
    said = [(role or "", text or "") for _, role, text in rows]
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for i, row in enumerate(said):
        if not re.search(r"[^\x20\x09-\x0D]", row[1]):
            counts["blank"] += 1
        elif row in said[:i]:
            counts["duplicate"] += 1
        elif row[1].strip("\x20\t\n\x0b\x0c\r")[-1] not in ".!?":
            counts["truncated"] += 1
    initials = [role[:1] for role, _ in said]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = brute_force(said)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (conv_id, gaps, *counts.values(), illegal, cost, audit, digest)


def test_summary_equals_plain_loops(spark):
    random_ = random.Random(3)
    dialogues = {i: [(random_.choice([None, j, j, j + 3]), *row) for j, row in enumerate(made_up(random_, i % 9))] for i in range(60)}
    dialogues[60] = [(j, *row) for j, row in enumerate(made_up(random_, 150))]
    dialogues[None] = [(1, None, "a."), (None, "user", None), (1, "user", "b."), (1, "user", "b.")]
    dialogues[61] = [(0, "user", "long " * 400_000 + "."), (1, "assistant", "yes.")]
    rows = [(conv_id, *row) for conv_id, own in dialogues.items() for row in own]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'other' AS place", "1 AS audit")
    ids = spark.createDataFrame([(i,) for i in dialogues] * 2, "conv_id long")
    got = repair_summary(turns, ids)
    assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r[0]: tuple(r) for r in got.collect()} == {i: expected(i, own) for i, own in dialogues.items()}


def test_repaired_rows(spark):
    # A made-up dialogue: a lost answer, a repeated question and a cut-off end.
    said = [("system", "Be brief."), ("user", "Hi."), ("user", "Who?"), ("user", "Who?"), ("assistant", "Me")]
    turns = spark.createDataFrame([(1, i, *row) for i, row in enumerate(said)], SCHEMA)
    audits = dialogue_repair.audit_dialogues(turns)
    assert audits.first()["audit"] == "KKIKDK"
    rows = repair_dialogues(turns, audits).orderBy("place").collect()
    assert [(r.role, r.text) for r in rows] == [*said[:2], ("assistant", ""), said[2], said[4]]


def test_no_rows(spark):
    assert repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []
