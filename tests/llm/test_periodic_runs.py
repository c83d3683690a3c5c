"""Runs of repeated words against brute force.  All texts are made up for the tests."""

import time

import numpy as np
import pytest

from checkoutlens.llm.periodic_runs import collapse_runs, find_runs


def _brute_force(ids, shortest, times):
    """Every stretch that keeps a period, for each period; a stretch belongs to its smallest."""
    found = {}
    for q in range(1, len(ids) // times + 1):
        start = 0
        while start + q < len(ids):
            end = start + q
            while end < len(ids) and ids[end] == ids[end - q]:
                end += 1
            if end - start >= max(shortest, times * q) and (start, end) not in found:
                found[start, end] = q
            start = max(end - q + 1, start + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


@pytest.mark.parametrize("shortest, times", [(24, 3), (6, 3), (4, 2), (9, 4)])
def test_runs_match_brute_force(shortest, times):
    rng = np.random.default_rng(shortest)
    for _ in range(300):
        parts = [np.tile(rng.integers(0, 3, rng.integers(1, 7)), rng.integers(1, 9)) for _ in range(rng.integers(0, 6))]
        ids = np.concatenate([[0], *parts])
        assert find_runs(ids, shortest, times) == _brute_force(ids.tolist(), shortest, times), ids.tolist()


def test_texts_keep_one_period_of_each_run(spark):
    rows = {
        1: None, 2: "", 3: " \n\t", 4: "one two", 5: "no no " * 12, 6: "no " * 23,
        7: "so it begins " + "buy now\n" * 20 + "and ends", 8: "É é " * 12 + "x",
    }
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows.items()] + [(5, rows[5], 1, None), (None, "a b", 1, None)], "doc_id long, text string, runs int, start string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()))
    want = [
        (0, [], "a b"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one two"), (5, [(0, 24, 1)], "no"), (5, [(0, 24, 1)], "no"),
        (6, [], " ".join(["no"] * 23)), (7, [(3, 40, 2)], "so it begins buy now and ends"), (8, [(0, 24, 2)], "É é x"),
    ]
    assert got == want
    assert collapse_runs(docs.where("false")).isEmpty()


def test_a_long_text_of_few_words_takes_seconds():
    ids = np.tile([0, 1, 0, 2], 60_000)
    began = time.monotonic()
    assert find_runs(ids) == [(0, len(ids), 4)]
    assert find_runs(np.zeros(240_000, np.int64)) == [(0, 240_000, 1)]
    assert time.monotonic() - began < 30
