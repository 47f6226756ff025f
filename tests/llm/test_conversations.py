"""Conversation repair against a search by cost without any bound. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from freightlens.llm.conversations import cheapest_edits, repair_conversations, repaired

TURNS = "conv_id long, turn long, role string, text string, audit string, spoken string"
VALID = re.compile(r"(s?(ua)+)?")


def cheapest_path(turns):
    """The edits from a queue ordered by cost and then letters; ``turns`` as in the library."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(turns) and VALID.fullmatch(roles):
            return cost, letters
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        moves = [("I", at, r, 2) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            moves.append(("D", at + 1, "", 3))
            if turn != "x":
                moves += [("K", at + 1, turn.lower(), turn.isupper()), *[("R", at + 1, r, 2 + turn.isupper()) for r in "ua"]]
        for letter, then, role, price in moves:
            if VALID.fullmatch(roles + role) or VALID.fullmatch(roles + role + "a") or VALID.fullmatch(roles + role + "ua"):
                heapq.heappush(queue, (cost + price, letters + letter, then, roles + role))


def test_edits_equal_a_search_by_cost():
    rng = random.Random(1)
    for _ in range(3000):
        turns = "".join(rng.choice("uuuaaasoxUAS") for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(turns) == cheapest_path(turns), turns


def test_thousands_of_turns_take_little_time():
    rng = random.Random(2)
    turns = "".join(rng.choice("xuUA") if rng.random() < 0.2 else "ua"[i % 2] for i in range(20_000))
    cost, edits = cheapest_edits(turns)
    roles = "".join(role[0] for role, _ in repaired([(t.lower(), "") for t in turns], edits))
    assert VALID.fullmatch(roles)
    assert cost == sum({"D": 3, "I": 2, "K": 0, "R": 2}[e] for e in edits) + sum(t.isupper() for t, e in zip(turns, edits.replace("I", ""), strict=True) if e != "D")


def plain(rows):
    """Diagnosis and repair of one conversation's rows (turn, role, text), all in memory."""
    rows = sorted([(t is not None, t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows], key=lambda r: (r[0], r[1] or 0, r[2], r[3]))
    faults, turns = [], []
    for i, (_, _, role, text) in enumerate(rows):
        kept = text.strip(" \t\n\v\f\r")
        again = any(r[2:] == (role, text) for r in rows[:i])
        fault = "blank" if not kept else "duplicate" if again else "truncated" if kept[-1] not in ".!?" else ""
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        faults.append(fault)
        turns.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    numbers = {r[1] for r in rows} - {None}
    cost, audit = cheapest_path("".join(turns))
    lines, at, said = [], 0, ""
    for edit in audit:
        due = "assistant" if said == "u" else "user"
        role, text = (due, "") if edit == "I" else (rows[at][2] if edit == "K" else due, rows[at][3])
        at += edit != "I"
        if edit != "D":
            said = role[0]
            lines.append(f"{role}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_equals_a_plain_version(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why? ", "broken off", "", " \t", None, "é…", " ", "Done.\n"]
    talks = {}
    for conv in [None, *range(150)]:
        talks[conv] = [
            (rng.choice([None, 9, *[i] * 20]), rng.choice([["user", "assistant"][i % 2]] * 4 + ["system", None, "", "User", "tool"]), rng.choice(texts + [f"Turn {i}."] * 12))
            for i in range(rng.randint(1, 9))
        ]
        talks[conv] += talks[conv][:1] * rng.randint(0, 1)
    talks[200] = [(i, ["user", "assistant"][i % 2], f"{i}." + "long " * 200_000 + "!") for i in range(4)]
    rows = [(conv, *turn, "a", "s") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    known = spark.createDataFrame([(conv,) for conv in [*talks, *talks, 999]], "conv_id long")
    expected = {conv: plain(turns) for conv, turns in talks.items()}
    turns = spark.createDataFrame(rows, TURNS)
    assert {r[0]: tuple(r[1:]) for r in repair_conversations(turns).collect()} == expected
    found = repair_conversations(turns, known).collect()
    assert len(found) == len(talks) + 1
    assert {r[0]: tuple(r[1:]) for r in found} == {**expected, 999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
