"""Stretches of text that repeat the same words over and over, and their removal.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that can't be made longer on either side.  Runs are found from the
places where a text agrees with itself.  Suffixes are sorted, and the common
lengths of neighbours are taken from the longest down, as Kruskal's algorithm
takes its edges: each unites two classes of positions whose texts agree that
far.  Classes keep their positions in order.  Two positions that become
neighbours at a distance no longer than the agreement start a stretch with that
distance as its period, and every run starts with such a pair.

A text is worked on only if it repeats enough words to hold a run at all.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts

SHORTEST = 24
TIMES = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeats(ids: np.ndarray, words: int) -> bool:
    """Whether some stretch of ``words`` words (or the power of two below) may occur twice."""
    mix, width = 0x9E3779B97F4A7C15, 1
    sums = ids.astype(np.uint64) + np.uint64(1)
    while 2 * width <= words and len(sums) > width:
        sums = sums[:-width] * np.uint64(mix) + sums[width:]
        width, mix = 2 * width, mix * mix % 2**64
    if 2 * width <= words:
        return False
    sums = np.sort(sums)
    return bool((sums[1:] == sums[:-1]).any())


def _agreements(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbours in the order of suffixes and the number of words, at
    least ``least``, in which they agree; the longest first."""
    n = len(ids)
    # levels[k][i]: a number that equal stretches of 2**k words share; -1 past the end.
    levels = [np.append(np.unique(ids, return_inverse=True)[1], -1)]
    while levels[-1].max() < n - 1:
        last, width = levels[-1], 1 << (len(levels) - 1)
        after = np.full(n, -1)
        after[: n - width] = last[width:n]
        levels.append(np.append(np.unique(last[:n] * (n + 1) + after + 1, return_inverse=True)[1], -1))
    order = np.argsort(levels[-1][:n])
    a, b = order[:-1], order[1:]
    at, to = a.copy(), b.copy()
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][at] == levels[k][to]) << k
        at, to = at + step, to + step
    common = at - a
    kept = np.flatnonzero(common >= least)
    kept = kept[np.argsort(-common[kept], kind="stable")]
    return a[kept], b[kept], common[kept]


def find_runs(ids: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``shortest`` words that
    holds its period ``times`` times or more (at least twice), in order."""
    # A run agrees with itself, one period on, in all but its first period.
    least = -(-shortest * (times - 1) // times)
    if not _repeats(ids, least):
        return []
    runs, classes = [], {}
    for a, b, common in zip(*(x.tolist() for x in _agreements(ids, least))):
        one, two = classes.get(a) or [a], classes.get(b) or [b]
        small, large = (one, two) if len(one) < len(two) else (two, one)
        for i in small:
            insort(large, i)
        joined = set(small)
        for i in small:
            classes[i] = large
            at = bisect_left(large, i)
            for left, right in ((at - 1, at), (at, at + 1)):
                if left < 0 or right == len(large) or (large[left] in joined and large[right] in joined):
                    continue
                start, other = large[left], large[right]
                period = other - start
                length = period + common
                if length >= max(shortest, times * period) and (start == 0 or ids[start - 1] != ids[other - 1]):
                    runs.append((start, length, period))
        if len(large) == len(small) + 1:
            classes[a] = classes[b] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, in order) and ``text``,
    one row per row of ``docs``.

    ``text`` holds the words that stay, joined by single spaces: of each run only
    the first period, unless another run drops it too.  A null text, or one
    without words, has no runs and becomes empty.
    """

    def make():
        def each(batch):
            found, texts = [], []
            for text in raw_texts(batch):
                words = text.split()
                numbers = {w: i for i, w in enumerate(words)}
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                runs = find_runs(ids, shortest, times)
                if runs:
                    edge = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        edge[start + period] += 1
                        edge[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(b" ".join(words))
            return batch_of(doc_id=batch.column("doc_id"), runs=(found, pa.list_(RUN)), text=pa.array(texts, pa.binary()).cast(pa.string()))

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(documents(docs), make, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
