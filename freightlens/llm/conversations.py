"""Repair of conversations: the cheapest edits that make the speakers take turns again.

A repaired conversation may begin with a system turn; user and assistant then alternate, beginning with
the user and ending with the assistant. It may also be empty. Turns are edited in order:

* ``D`` delete a turn, cost 3. Blank turns and repeats of an earlier turn have to be deleted;
* ``I`` insert a turn without text, cost 2;
* ``K`` keep a turn as it is, cost 0;
* ``R`` give a turn the role that is due, cost 2.

A turn that stays although its text breaks off costs 1 more. Among the cheapest ways, the one whose
letters come first in ASCII order is taken.

Iterative-deepening A* finds it: a depth-first search tries the edits in ASCII order and gives up where
the cost so far and a lower bound for the rest exceed a limit, which then rises by one. States that failed
are remembered with what was left to spend. The lower bound counts adjacent turns that cannot follow
each other: one edit mends at most two neighbouring such places and costs at least 2.

Texts never wait in memory. Conversations are dealt over the cluster and read twice in order of their
turns: once for the edits, for which a turn shrinks to a digest and one letter, and once, with the edits
in front, for the hash of the repaired text. That hash is sequential, so one conversation is one task's work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: What may follow the start of a conversation and each role's initial; ``$`` is the end.
FOLLOWERS = {"^": "su$", "s": "u", "u": "a", "a": "u$"}
#: The role that an inserted or rewritten turn gets.
DUE = {"^": "user", "s": "user", "u": "assistant", "a": "user"}
#: A turn for the search: its role's initial, in upper case where its text breaks off, or this letter where it has to go.
FAULTY = "x"
#: Conversations of fewer turns are often alike, so a worker remembers their edits.
MANY_TURNS = 64


def _lower_bounds(turns: str) -> tuple[list[int], list[str], list[int]]:
    """For each position: least cost of the rest after its first lasting turn, that turn, and the length of
    the run of impossible neighbours that begins with it."""
    cost, first, run = [0], ["$"], [0]
    for turn in reversed(turns):
        if turn == FAULTY:
            cost.append(cost[-1] + DELETE)
            first.append(first[-1])
            run.append(run[-1])
            continue
        role = turn.lower()
        broken = first[-1] not in FOLLOWERS.get(role, "")
        # Every second place of a run needs another edit.
        cost.append(cost[-1] + CUT_OFF * (turn != role) + INSERT * (broken and run[-1] % 2 == 0))
        run.append(run[-1] + 1 if broken else 0)
        first.append(role)
    return cost[::-1], first[::-1], run[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the edits that repair ``turns`` (one letter each, see ``FAULTY``)."""
    cost, first, run = _lower_bounds(turns)

    def least(at: int, last: str) -> int:
        return cost[at] + INSERT * (first[at] not in FOLLOWERS[last] and run[at] % 2 == 0)

    def edits(at: int, last: str) -> Iterator[tuple[str, int, str, int]]:
        """Letter, next position, last role's initial and cost of each possible edit."""
        due = DUE[last][0]
        turn = turns[at] if at < len(turns) else ""
        if turn:
            yield "D", at + 1, last, DELETE
        yield "I", at, due, INSERT
        if turn and turn != FAULTY:
            cut_off = CUT_OFF * turn.isupper()
            if turn.lower() in FOLLOWERS[last]:
                yield "K", at + 1, turn.lower(), cut_off
            yield "R", at + 1, due, REROLE + cut_off

    limit, failed = least(0, "^"), {}
    while True:
        path, letters = [(0, "^", limit, edits(0, "^"))], []
        while path:
            at, last, left, untried = path[-1]
            if at == len(turns) and "$" in FOLLOWERS[last]:
                return limit, "".join(letters)
            for letter, then, role, price in untried:
                rest = left - price
                if rest >= least(then, role) and rest > failed.get((then, role), -1):
                    path.append((then, role, rest, edits(then, role)))
                    letters.append(letter)
                    break
            else:
                failed[at, last] = max(left, failed.get((at, last), -1))
                path.pop()
                if letters:
                    letters.pop()
        limit += 1


@lru_cache(maxsize=1 << 14)
def _common_edits(turns: str) -> tuple[int, str]:
    return cheapest_edits(turns)


def repaired(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns after the edits."""
    last, turns = "^", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            role = role if edit == "K" else DUE[last]
            last = role[0]
            yield role, text


FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
NAMES = [field.split()[0] for field in FOUND.split(", ")]


def _diagnosis(rows: Iterable[tuple]) -> tuple:
    """The columns of ``FOUND`` for one conversation's (turn, role, text) rows in order."""
    seen, turns, last = set(), [], None
    low = high = None
    distinct = illegal = 0
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn, role, text in rows:
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
        if last is not None and last + role[:1] not in ("su", "ua", "au"):
            illegal += 1
        last = role[:1]
        digest = hashlib.sha256(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass")).digest()
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in SENTENCE_ENDS else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        # Roles that no repaired conversation has are all alike to the search.
        known = last if last in FOLLOWERS and last != "^" else "o"
        turns.append(FAULTY if fault in ("blank", "duplicate") else known.upper() if fault else known)
    cost, audit = (_common_edits if len(turns) < MANY_TURNS else cheapest_edits)("".join(turns))
    return high - low + 1 - distinct if distinct else 0, *faults.values(), illegal, cost, audit


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _written(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-2])
        if size > 1 << 22:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _schema(*more: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([("conv_id", pa.int64()), *[(n, pa.string() if n == "audit" else pa.int64()) for n in NAMES], *more])


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((conv, *_diagnosis((t, r, x) for _, spoken, t, r, x in rows if spoken), "") for conv, rows in groupby(_rows(batches), itemgetter(0)))
    yield from _written(found, _schema(("repaired_sha256", pa.string())))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashed() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            head = next(rows)
            digest, joint = hashlib.sha256(), ""
            for role, text in repaired(((r[3], r[4]) for r in rows), head[-1]):
                digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = "\n"
            yield conv, *head[-len(NAMES) :], digest.hexdigest()

    yield from _written(hashed(), _schema(("repaired_sha256", pa.string())))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and cheapest repair.

    A conversation's rows are taken by turn, nulls first, then by role and text; a null role or text is one
    space, and a null conv_id is a conversation too. ``conversations`` may name (conv_id) further ones to
    report, which then have no turns. Columns:

    * gaps: turn numbers missing between the least and the greatest;
    * blank, duplicate, truncated: rows by their first fault (no text; role and text seen before; text does
      not end a sentence);
    * illegal: neighbours whose roles cannot follow each other;
    * cost, audit: the cheapest edits' cost and letters;
    * repaired_sha256: hash of the repaired turns as ``role:text`` lines.
    """
    space = F.lit(" ")
    spoken = turns.select("conv_id", F.lit(True).alias("spoken"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    keys = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    silent = keys.distinct().select("conv_id", F.lit(False).alias("spoken"))

    def in_order(df: DataFrame) -> DataFrame:
        return df.repartition("conv_id").sortWithinPartitions("conv_id", "spoken", "turn", "role", "text")

    columns = f"conv_id long, {FOUND}, repaired_sha256 string"
    named = spoken if conversations is None else spoken.unionByName(silent, allowMissingColumns=True)
    found = in_order(named).mapInArrow(_diagnose, columns).drop("repaired_sha256")
    headed = spoken.unionByName(found.withColumn("spoken", F.lit(False)), allowMissingColumns=True)
    return in_order(headed).mapInArrow(_hash, columns)
