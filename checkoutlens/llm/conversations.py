"""Repair of damaged chat conversations at the least cost.

A repaired conversation is an optional system turn followed by one or more
pairs of a user and an assistant turn, or is empty.  Turns may be kept, given
another role, deleted or inserted, each at a cost.  The cheapest edits are a
shortest path through a lattice with a node for each turn and each role that
may come next.

The path is found by auction.  Every node has a price, never more than what the
way from there to the end costs.  A path grows from a node towards the cheapest
next one; where no step is worth its price, the price rises and the path
shrinks by a node.  When it reaches the end, the prices along it are exact.
Steps whose cost equals the fall in price are then the ones that some cheapest
repair takes, and the first of them in the order of their letters is followed.
Paths start from the last turns first and stop at exact prices, so the work
grows in step with the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.text import releasing_memory

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
WORD = re.compile(r"[^ \t\n\v\f\r]")
# What was kept last: nothing yet, a system turn, a whole pair, or a user turn that waits for its answer.
NOTHING, SYSTEM, PAIR, ASKED = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, PAIR: {"u": ASKED}, ASKED: {"a": PAIR}}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

RESULT = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): ``blank``, ``duplicate`` of an earlier
    one, ``truncated`` (no sentence mark at its end), or an empty string."""
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest_edits(initials: list[str], fault: list[str]) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits, one letter each: K(eep), R(erole),
    D(elete), I(nsert).  Of equally cheap ones, the first in alphabetical order."""
    n = len(initials)
    # No turn costs less than this, whatever comes before and after it.
    least = [{"": KEEP, "truncated": CUT_OFF}.get(f, DELETE) for f in fault]
    prices = [[0] * 4 for _ in range(n + 1)]
    exact = {(n, NOTHING), (n, PAIR)}

    def steps(i: int, state: int) -> list[tuple[str, int, tuple[int, int]]]:
        """Letter, cost and next node of the edits at a node, by letter."""
        answer = "a" if state == ASKED else "u"
        out = [("D", DELETE, (i + 1, state))] if i < n else []
        out.append(("I", INSERT, (i, NEXT[state][answer])))
        if i < n and fault[i] in ("", "truncated"):
            more = CUT_OFF if fault[i] else 0
            if initials[i] in NEXT[state]:
                out.append(("K", KEEP + more, (i + 1, NEXT[state][initials[i]])))
            out.append(("R", REROLE + more, (i + 1, NEXT[state][answer])))
        return out

    def settle(node: tuple[int, int]) -> None:
        """Auction from ``node`` until its price is exact."""
        path = [node]
        while path[-1] not in exact:
            i, state = path[-1]
            worth, to = min((cost + prices[j][s], (j, s)) for _, cost, (j, s) in steps(i, state))
            if prices[i][state] < worth:
                prices[i][state] = worth
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        exact.update(path)

    for i in range(n, -1, -1):
        if i < n:
            prices[i] = [min(prices[i + 1]) + least[i]] * 4
        for state in range(4) if i else (NOTHING,):
            settle((i, state))
    node, edits = (0, NOTHING), []
    while node not in ((n, NOTHING), (n, PAIR)):
        price = prices[node[0]][node[1]]
        for letter, cost, to in steps(*node):
            if cost + prices[to[0]][to[1]] == price:
                settle(to)
                if cost + prices[to[0]][to[1]] == price:
                    break
        edits.append(letter)
        node = to
    return prices[0][NOTHING], "".join(edits)


def _apply(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The turns that the edits leave."""
    left, out, asked = iter(turns), [], False
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter in "IR":
            role = ROLES["a" if asked else "u"]
        asked = role[:1] == "u"
        out.append({"role": role, "text": text})
    return out


def _repaired(rows: list[tuple[int | None, str, str]]) -> dict:
    """The result row of one conversation from its ordered (turn, role, text)."""
    numbers = {t for t, _, _ in rows if t is not None}
    turns = [(role, text) for _, role, text in rows]
    initials, found = [role[:1] for role, _ in turns], faults(turns)
    cost, edits = cheapest_edits(initials, found)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "turns": _apply(turns, edits),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): missing
    turn numbers (``gaps``), turns by their first fault, neighbours in an illegal
    order, the ``cost`` of the cheapest repair, its edits (``audit``) and the
    repaired ``turns``.

    Turns are ordered by number, those without one first; ties by role and text.
    A null role or text counts as empty; a role is known by its first letter.
    Blank turns and repeats must go; a turn that breaks off may stay at a cost.
    A conversation is one value of the result, so its turns meet in one task,
    which reads them in order and holds one conversation at a time.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ids, done = None, [], [], []

        def flush():
            ids_now, done_now = pa.array(ids, kind), pa.RecordBatch.from_pylist(done, RESULT)
            ids.clear()
            done.clear()
            return pa.RecordBatch.from_arrays([ids_now, *done_now.columns], names=["conv_id", *RESULT.names])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conv != current:
                    ids.append(current)
                    done.append(_repaired(held))
                    held = []
                current = conv
                held.append(row)
            if done:
                yield flush()
        if held:
            ids.append(current)
            done.append(_repaired(held))
            yield flush()

    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in RESULT.names[:6])
    return ordered.mapInArrow(releasing_memory(run), f"conv_id {kind}, {counts}, audit string, turns array<struct<role: string, text: string>>")
