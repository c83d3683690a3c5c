"""Packing of documents into training sequences by non-negative least squares.

Documents are cut at multiples of the window; the full pieces are sequences of
their own.  The lengths of the rest form a histogram of a fixed number of
classes.  Combinations of up to three classes that fill the window exactly are
enumerated, and non-negative least squares finds how often each is to be used.
Counts are rounded down, and a greedy pass over the histogram fits what is
left.  The driver only sees the histogram; pieces are ranked within their
length class in bounded blocks and take the place that their rank names.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.llm.storage import stored
from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts
from checkoutlens.llm.tokens import word_encoder

WINDOW = 2048
CLASSES = 128
# Pieces that are ranked together in one task.
BLOCK_ROWS = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, followed by ``end_id``, cut into pieces of at
    most ``window`` ids: ``doc_id``, ``start``, ``length``, the CRC-32 of the ids
    as little-endian 32-bit integers, ``doc_tokens`` and, if asked for, ``ids``.
    A null or empty text is the end id alone."""

    def make():
        encode, end = word_encoder(tokenizer).encode, end_id.to_bytes(4, "little")

        def each(batch):
            rows, starts, lengths, crcs, totals, ids = [], [], [], [], [], []
            for row, text in enumerate(raw_texts(batch)):
                data = encode(text) + end
                for at in range(0, len(data), 4 * window):
                    piece = data[at : at + 4 * window]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    crcs.append(zlib.crc32(piece))
                    totals.append(len(data) // 4)
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                **{k: (v, pa.int64()) for k, v in (("start", starts), ("length", lengths), ("ids_crc32", crcs), ("doc_tokens", totals))},
            }
            return batch_of(**columns, **({"ids": (ids, pa.list_(pa.int32()))} if with_ids else {}))

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return map_rows(documents(docs), make, schema)


def combinations(total: int) -> list[tuple[int, ...]]:
    """The ways to write ``total`` as a sum of one, two or three positive numbers."""
    two = [(total - a, a) for a in range(1, total // 2 + 1)]
    three = [(total - a - b, b, a) for a in range(1, total // 3 + 1) for b in range(a, (total - a) // 2 + 1)]
    return [(total,), *two, *three]


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = 0
        if gain.max(initial=0) <= 1e-7 * max(1.0, b.max(initial=0)):
            break
        used[gain.argmax()] = True
        while True:
            y = np.zeros_like(x)
            y[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (y <= 1e-12)
            if not low.any():
                break
            x += (y - x) * (x[low] / np.maximum(x[low] - y[low], 1e-300)).min()
            used &= x > 1e-12
            x[~used] = 0
        x = y
    return x


def plan_sequences(histogram: dict[int, int], classes: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """(class -> pieces of it in a sequence, number of such sequences) for pieces
    of 1 to ``classes`` units, using each piece once."""
    left = np.zeros(classes + 1, np.int64)
    for size, n in histogram.items():
        left[size] = n
    plan = [({classes: 1}, int(left[classes]))]
    left[classes] = 0
    ways = [Counter(w) for w in combinations(classes)[1:]]
    matrix = np.zeros((classes, len(ways)))
    for j, way in enumerate(ways):
        for size, n in way.items():
            matrix[size, j] = n
    wanted = np.floor(least_squares(matrix, left[:classes].astype(float)) + 1e-6).astype(np.int64)
    for j in np.argsort(-wanted, kind="stable"):
        times = min([int(wanted[j]), *(int(left[s]) // n for s, n in ways[j].items())])
        if times > 0:
            plan.append((dict(ways[j]), times))
            for size, n in ways[j].items():
                left[size] -= n * times
    while left.any():
        way, room = Counter(), classes
        for size in range(classes - 1, 0, -1):
            n = min(int(left[size]), room // size)
            if n:
                way[size] += n
                room -= n * size
        times = min(int(left[s]) // n for s, n in way.items())
        plan.append((dict(way), times))
        for size, n in way.items():
            left[size] -= n * times
    return [(way, times) for way, times in plan if times]


def pack(pieces: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``start`` and ``length`` of at most ``window``)
    with ``sequence_id`` and ``offset``.  Every sequence holds at most ``window``
    tokens, and its pieces follow one another from offset 0."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "packing-pieces")
    blocks = pieces.count() // BLOCK_ROWS + 1
    sized = pieces.withColumns({"size_class": F.ceil(F.col("length") * classes / window).cast("int"), "block": F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks))})
    counts = stored(sized.groupBy("size_class", "block").agg(F.count("*").alias("n")), "packing-counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("size_class").agg(F.sum("n")).collect()}

    slots, taken, first = [], Counter(), 0
    for way, times in plan_sequences(histogram, classes):
        for size, n in sorted(way.items(), reverse=True):
            slots.append((size, taken[size], taken[size] + n * times, n, first))
            taken[size] += n * times
        first += times
    slots = spark.createDataFrame(slots, "size_class int, low long, high long, each long, first long")

    before = F.coalesce(F.sum("n").over(Window.partitionBy("size_class").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("size_class", "block").orderBy("doc_id", "start"))
    ranked = sized.withColumn("within", within).join(counts.select("size_class", "block", before.alias("before")), ["size_class", "block"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within") - 1)
    # A few slots for each of the fixed number of classes: safe to broadcast.
    placed = ranked.join(F.broadcast(slots), "size_class").where("rank >= low and rank < high")
    placed = placed.withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    so_far = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(so_far), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` and their places in sequences of ``window`` tokens."""
    return pack(token_pieces(docs, tokenizer, window, with_ids=with_ids), window)
