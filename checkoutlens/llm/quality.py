"""Quality scores by nearest-neighbour voting in a latent-semantic space.

The terms of a text are the shapes of its words (letters, capitals, digits and
the marks around them) and markers of repetition.  Their weighted counts are
projected on the main directions of a labelled sample.  Every document is
compared with all labelled vectors by exact cosine products, block by block,
and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from checkoutlens.llm.text import batch_of, documents, labelled_sample, map_rows, raw_texts

# Bounds of what is collected and broadcast: labelled rows, terms and directions.
LABELLED_ROWS, TERMS, DIRECTIONS = 6000, 800, 32
NEIGHBOURS = 15

_SHAPE = bytes(97 if 97 <= b < 123 or b >= 128 else 65 if 65 <= b < 91 else 48 if 48 <= b < 58 else b for b in range(256))


def terms(text: bytes) -> Counter:
    """Counts of the terms of one text, as shares of its words."""
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    counts = Counter(text.translate(_SHAPE).split())
    shapes = Counter()
    for shape, k in counts.items():
        # Runs of letters shrink to one, two or three.
        for letter in (b"a", b"A", b"0"):
            shape = shape.replace(letter * 4, b"").replace(letter * 3, letter * 2) if letter * 4 in shape else shape
        shapes[shape[:12]] += k / n
    same = sum(map(eq, words, words[1:])) / n
    return shapes + Counter({
        b"\x01same": 4 * same, b"\x01new": 2 * len(set(words)) / n, b"\x01lines": 2 * (1 - len(set(lines)) / len(lines)),
        b"\x01size%d" % min(5, len(words).bit_length() // 2): 0.2, b"\x01none": 0.0 if words else 1.0,
    })


class QualityModel(NamedTuple):
    """Vocabulary, term weights, directions (terms x directions), unit vectors of
    the labelled rows and their labels; bounded by the limits above."""

    vocabulary: dict[bytes, int]
    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _matrix(rows: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, row in enumerate(rows):
        for term, k in row.items():
            j = vocabulary.get(term)
            if j is not None:
                out[i, j] = k
    return _unit(np.sqrt(out) * weights)


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> QualityModel | None:
    """A model from the texts of ``docs`` and ``labels`` with ``quality`` (0 or 1;
    null is ignored).  About ``most`` labelled rows are used.  None without any."""

    def make():
        def each(batch):
            rows = [terms(t) for t in raw_texts(batch)]
            return batch_of(terms=([list(r) for r in rows], pa.list_(pa.binary())), counts=([list(r.values()) for r in rows], pa.list_(pa.float64())), quality=batch.column("quality"))

        return each

    found = map_rows(labelled_sample(docs, labels, "quality", most), make, "terms array<binary>, counts array<double>, quality double").collect()
    if not found:
        return None
    rows = [Counter(dict(zip(map(bytes, r.terms), r.counts))) for r in found]
    held_by = Counter(t for r in rows for t in r)
    vocabulary = {t: i for i, (t, _) in enumerate(sorted(held_by.items(), key=lambda x: (-x[1], x[0]))[:TERMS])}
    weights = np.array([np.log(1 + len(rows) / held_by[t]) for t in vocabulary], np.float32)
    x = _matrix(rows, vocabulary, weights)
    _, directions = np.linalg.eigh(x.T @ x)
    directions = np.ascontiguousarray(directions[:, ::-1][:, :DIRECTIONS], np.float32)
    return QualityModel(vocabulary, weights, directions, _unit(x @ directions), np.array([r.quality for r in found], np.float32))


def vote(model: QualityModel, texts: list[bytes], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The similarity-weighted share of label 1 among each text's nearest labelled rows."""
    near = _unit(_matrix([terms(t) for t in texts], model.vocabulary, model.weights) @ model.directions) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    best = np.argpartition(near, -k, axis=1)[:, -k:]
    # A sharp weight, so that a close neighbour counts for more than distant ones.
    weight = 1 / (1.02 - np.clip(np.take_along_axis(near, best, axis=1), -1, 1))
    return (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)


def score_quality(docs: DataFrame, model: QualityModel | None, *more: str | Column) -> DataFrame:
    """``doc_id``, the columns in ``more`` and ``score`` (0 to 1, higher: better) for
    each row of ``docs``.  A null text counts as empty; without a model every
    score is 0.5."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = held.value

        def each(batch):
            texts = raw_texts(batch)
            scores = vote(model, texts) if model is not None and texts else np.full(len(texts), 0.5)
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            return batch_of(**kept, score=pa.array(np.clip(scores, 0, 1), pa.float64()))

        return each

    chosen = documents(docs, *more)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return map_rows(chosen, make, schema + ", score double")
