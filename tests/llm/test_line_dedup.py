"""The line index against brute force, and adding against removing.

All texts are made up for the tests.
"""

from collections import defaultdict

import numpy as np

from checkoutlens.llm import line_dedup
from checkoutlens.llm.line_dedup import LineIndex

LINES = ["Terms of use apply", "terms of use APPLY\t", "short", "", "ünïcödé ab", "ünïcödé a", " a line of its own ", "x" * 200_000]


def _texts(seed, n):
    rng = np.random.default_rng(seed)
    return [None, "", "\n", *("\n".join([*rng.choice(LINES, rng.integers(0, 6)), f"only here {seed} {i}"]) for i in range(n))]


def _brute_force(rows):
    keys = lambda text: [line.strip(" \t\n\v\f\r").replace("TERMS", "terms").replace("APPLY", "apply").replace("Terms", "terms") for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for i, text in rows:
        for k in keys(text):
            holders[k].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, keys(text)) if len(k) < 10 or min(holders[k]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return want


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, lost string, k1 int, n_docs int")


def _result(index, docs):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in index.without_repeats(docs).collect()}


def _state(index):
    return {tuple(r) for r in index.counts.collect()}


def test_lines_stay_in_the_first_document_only(spark):
    rows = list(enumerate(_texts(1, 60)))[::-1]
    docs = _docs(spark, rows)
    assert _result(LineIndex.empty(spark).add(docs), docs) == _brute_force(rows)


def test_removing_documents_undoes_adding_them(spark):
    first = [(i + 20, t) for i, t in enumerate(_texts(1, 20))]
    second = [(i * 3, t) for i, t in enumerate(_texts(2, 4))]
    one = LineIndex.empty(spark).add(_docs(spark, first))
    both = one.add(_docs(spark, second))
    assert _result(both, _docs(spark, first + second)) == _brute_force(first + second)
    again = both.remove(_docs(spark, second))
    assert _state(again) == _state(one)
    assert _result(again, _docs(spark, first)) == _brute_force(first)
    cells = lambda index: np.count_nonzero(np.frombuffer(index.filters.first().cells, np.uint16))
    assert cells(one) == cells(again) == one.counts.count() < cells(both)


def test_odd_rows(spark):
    line = "a line that repeats"
    rows = [(None, line), (None, line), (4, line), (4, line), (7, line + "\n" + line), (9, None)]
    docs = _docs(spark, rows)
    got = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in LineIndex.empty(spark).add(docs).without_repeats(docs).collect())
    assert got == [(0, line, 0), (0, line, 0), (4, line, 0), (4, line, 0), (7, "", 2), (9, "", 0)]
    none = docs.where("false")
    assert LineIndex.empty(spark).add(none).without_repeats(none).isEmpty()


def test_an_index_that_outgrows_its_filters(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_KEYS", 40)
    first, second = ([(i + at, t) for i, t in enumerate(_texts(at, 50))] for at in (0, 100))
    index = LineIndex.empty(spark).add(_docs(spark, first)).add(_docs(spark, second))
    assert index.shards == 4 and index.filters.count() == 4
    assert _result(index, _docs(spark, first + second)) == _brute_force(first + second)


def test_filters_never_miss_a_key_and_forget_deleted_ones():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 2 * line_dedup.MOST_KEYS)
    held, others = np.split(keys, 2)
    cells = np.zeros((line_dedup.BUCKETS, line_dedup.SLOTS), np.uint16)
    line_dedup.insert(cells, held)
    assert line_dedup.may_hold(cells, held).all()
    assert line_dedup.may_hold(cells, others).mean() < 0.001
    line_dedup.delete(cells, held[::2])
    assert line_dedup.may_hold(cells, held[1::2]).all()
    assert line_dedup.may_hold(cells, held[::2]).mean() < 0.001
    line_dedup.delete(cells, held[1::2])
    assert not cells.any()
