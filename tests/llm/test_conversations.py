"""Conversation repair against every possible way to repair.

All chat turns here are made up for the tests.
"""

import random
import time
from functools import cache

from checkoutlens.llm.conversations import cheapest_edits, faults, repair_conversations


def _brute_force(initials, fault):
    """The least (cost, edits) over all edits, by plain recursion."""
    n = len(initials)

    @cache
    def best(i, last, inserted):
        ways = [(0, "")] if i == n and last in ("", "a") else []
        wanted = "a" if last == "u" else "u"
        add = lambda cost, letter, rest: ways.append((cost + rest[0], letter + rest[1]))
        if inserted < 3:
            add(3, "I", best(i, wanted, inserted + 1))
        if i < n:
            add(4, "D", best(i + 1, last, 0))
            if fault[i] in ("", "truncated"):
                more = 3 * (fault[i] != "")
                add(3 + more, "R", best(i + 1, wanted, 0))
                if initials[i] == wanted or (initials[i] == "s" and last == ""):
                    add(more, "K", best(i + 1, initials[i], 0))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def test_cheapest_edits_match_brute_force():
    pick = random.Random(5)
    for _ in range(3000):
        n = pick.randint(0, 9)
        initials = [pick.choice("suua x"[: pick.choice((4, 6))]) for _ in range(n)]
        fault = [pick.choice(["", "", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert cheapest_edits(initials, fault) == _brute_force(initials, fault), (initials, fault)


def test_the_first_fault_of_a_turn_counts():
    turns = [("user", "Hi?"), ("user", "Hi?"), ("user", " \n"), ("user", " \n"), ("system", "Hi? "), ("user", "and then"), ("user", " ")]
    assert faults(turns) == ["", "duplicate", "blank", "blank", "", "truncated", "truncated"]


def test_repair(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"),
        (2, 4, "assistant", "It is noon."), (2, 2, "user", "What time?"), (2, 2, "user", "What time?"),
        (3, None, None, None), (3, None, "user", "Is it?"),
        (4, 7, "system", "Be kind."), (4, 9, "user", "So it"), (4, None, "tool", "42."),
        (None, 1, "user", "Why?"), (None, 2, "user", "Because."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    figures = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 0, 1, 4, "KDK"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        4: (1, 0, 0, 1, 1, 10, "DKKI"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    assert [tuple(t) for t in got[3].turns] == [("user", "Is it?"), ("assistant", "")]
    assert [tuple(t) for t in got[None].turns] == [("user", "Why?"), ("assistant", "Because.")]
    assert repair_conversations(turns.where("false")).isEmpty()


def test_a_very_long_conversation_takes_seconds():
    pick = random.Random(1)
    initials = [pick.choice("ua") for _ in range(20_000)]
    fault = [pick.choice(["", "", "truncated", "duplicate"]) for _ in initials]
    began = time.monotonic()
    cheapest_edits(initials, fault)
    assert time.monotonic() - began < 20
