"""Lines that several documents share, kept in the first of them only.

A ``LineIndex`` grows and shrinks with the corpus.  Exact tables say which
documents hold a line, in how many it is found and which of them comes first;
cuckoo filters, one a shard of the lines, answer from a few bytes a line
whether an index may hold it at all.  Only the lines of a new batch that pass
the filters are looked up in the exact tables, so a batch of mostly new text
never shuffles the index.  Cuckoo filters can forget: removing documents takes
back exactly what adding them did, and lines return to the documents that
then come first.

A line's key is the line without white space at its ends and with A-Z in
lower case.  Keys of under ``SHORTEST`` characters are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from checkoutlens.llm.skew import attach_groups
from checkoutlens.llm.storage import stored
from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts

SPACES = b" \t\n\v\f\r"
SHORTEST = 10
# A filter has this many buckets of four cells; 70 % of them are filled at most.
BUCKETS, SLOTS = 1 << 17, 4
MOST_KEYS = BUCKETS * SLOTS * 7 // 10
KEY = ["k1", "k2"]


# ------------------------------------------------------------------ filters
def _places(k2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first bucket and the mark (never 0) of keys, from their second half."""
    bits = k2.view(np.uint64)
    return (bits % np.uint64(BUCKETS)).astype(np.int64), ((bits >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def _other(bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The second bucket of a mark found in ``bucket``, and the other way round."""
    return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 % BUCKETS)


def may_hold(cells: np.ndarray, k2: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; true for every key that it holds."""
    bucket, mark = _places(k2)
    return (cells[bucket] == mark[:, None]).any(1) | (cells[_other(bucket, mark)] == mark[:, None]).any(1)


def insert(cells: np.ndarray, k2: np.ndarray) -> None:
    """Adds keys that the filter doesn't hold yet.  All move at once: each round one
    mark a bucket takes a free cell, or evicts a mark to its other bucket."""
    bucket, mark = _places(k2)
    pick = np.random.default_rng(len(k2))
    for _ in range(10_000):
        if not len(bucket):
            return
        _, now = np.unique(bucket, return_index=True)
        at, new = bucket[now], mark[now]
        free = cells[at] == 0
        slot = np.where(free.any(1), free.argmax(1), pick.integers(0, SLOTS, len(at)))
        out = cells[at, slot]
        cells[at, slot] = new
        moved = out != 0
        bucket = np.concatenate([np.delete(bucket, now), _other(at, out)[moved]])
        mark = np.concatenate([np.delete(mark, now), out[moved]])
    raise RuntimeError("the filter is too full")


def delete(cells: np.ndarray, k2: np.ndarray) -> None:
    """Takes out keys that the filter holds, one cell each."""
    bucket, mark = _places(k2)
    while len(bucket):
        _, now = np.unique(np.minimum(bucket, _other(bucket, mark)) * 65536 + mark, return_index=True)
        at, gone = bucket[now], mark[now]
        at = np.where((cells[at] == gone[:, None]).any(1), at, _other(at, gone))
        cells[at, (cells[at] == gone[:, None]).argmax(1)] = 0
        bucket, mark = np.delete(bucket, now), np.delete(mark, now)


def _by_shard(keys: DataFrame, filters: DataFrame, shards: int, schema: str, each: Callable) -> DataFrame:
    """``each(shard, keys, cells)`` over the keys and the filter of every shard."""
    sharded = keys.select(F.expr(f"pmod(k1, {shards})").alias("shard"), *KEY)

    def task(shard, held: pa.Table, kept: pa.Table) -> pa.Table:
        data = kept.column("cells")[0].as_py() if kept.num_rows else bytes(2 * BUCKETS * SLOTS)
        cells = np.frombuffer(data, np.uint16).reshape(BUCKETS, SLOTS).copy()
        return each(shard[0].as_py(), held, cells)

    return sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(task, schema)


def _changed(keys: DataFrame, filters: DataFrame, shards: int, change: Callable) -> DataFrame:
    """The filters after ``insert`` or ``delete`` of ``keys``."""

    def each(shard, held, cells):
        change(cells, held.column("k2").to_numpy())
        return pa.table({"shard": pa.array([shard], pa.int64()), "cells": pa.array([cells.tobytes()], pa.binary())})

    return stored(_by_shard(keys, filters, shards, "shard long, cells binary", each), "line-filters")


def _maybe_held(keys: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Those of ``keys`` that the filters may hold."""
    return stored(_by_shard(keys, filters, shards, "k1 long, k2 long", lambda _, held, cells: held.select(KEY).filter(pa.array(may_hold(cells, held.column("k2").to_numpy())))), "line-hits")


# -------------------------------------------------------------------- lines
def line_keys(text: bytes) -> list[bytes]:
    """A digest of 16 bytes for the key of each line, empty where it is too short."""
    keys = []
    for line in text.split(b"\n"):
        key = line.strip(SPACES).lower()
        counts = len(key) >= SHORTEST and (key.isascii() or len(key.decode(errors="replace")) >= SHORTEST)
        keys.append(xxh3_128_digest(key) if counts else b"")
    return keys


def _held_lines(docs: DataFrame) -> DataFrame:
    """One row per document and distinct line key in it."""

    def make():
        def each(batch):
            rows, keys = [], []
            for row, text in enumerate(raw_texts(batch)):
                found = set(line_keys(text)) - {b""}
                keys += found
                rows += [row] * len(found)
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            return batch_of(k1=pa.array(halves[:, 0]), k2=pa.array(halves[:, 1]), doc_id=batch.column("doc_id").take(pa.array(rows, pa.int64())))

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(documents(docs).where("doc_id is not null"), make, f"k1 long, k2 long, doc_id {kind}")


def _counted(places: DataFrame) -> DataFrame:
    """Per line key, the documents that hold it and the smallest of their ids."""
    return places.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents.  ``add`` and ``remove`` return a new index
    and leave the old one as it is."""

    places: DataFrame  # k1, k2, doc_id: the documents that hold a line
    counts: DataFrame  # k1, k2, n_docs, first_doc
    filters: DataFrame  # shard, cells: one cell for each row of ``counts``
    shards: int

    @staticmethod
    def empty(spark: SparkSession, id_type: str = "long") -> LineIndex:
        return LineIndex(
            spark.createDataFrame([], f"k1 long, k2 long, doc_id {id_type}"),
            spark.createDataFrame([], f"k1 long, k2 long, n_docs long, first_doc {id_type}"),
            spark.createDataFrame([], "shard long, cells binary"),
            1,
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` (``doc_id``, ``text``), none of which it
        holds yet.  Rows without an id are left out."""
        places = stored(_held_lines(docs), "line-places")
        batch = stored(_counted(places), "line-counts")
        shards, filters = self._room_for(batch.count())
        maybe = _maybe_held(batch, filters, shards)
        known = stored(self.counts.join(maybe, KEY, "left_semi"), "line-known")
        fresh = batch.join(known, KEY, "left_anti")
        if known.isEmpty():
            counts = self.counts.unionByName(batch)
        else:
            both = known.unionByName(batch.join(known, KEY, "left_semi"))
            merged = both.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))
            counts = stored(self.counts.join(known, KEY, "left_anti").unionByName(fresh).unionByName(merged), "line-counts")
        return LineIndex(self.places.unionByName(places), counts, _changed(fresh, filters, shards, insert), shards)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index as if the documents in ``ids`` (``doc_id``) had never been added."""
        ids = ids.select("doc_id").distinct()
        lost = stored(self.places.join(ids, "doc_id", "left_semi").select(*KEY).distinct(), "line-lost")
        places = stored(self.places.join(ids, "doc_id", "left_anti"), "line-places")
        left = stored(_counted(places.join(lost, KEY, "left_semi")), "line-counts")
        counts = stored(self.counts.join(lost, KEY, "left_anti").unionByName(left), "line-counts")
        return LineIndex(places, counts, _changed(lost.join(left, KEY, "left_anti"), self.filters, self.shards, delete), self.shards)

    def _room_for(self, more: int) -> tuple[int, DataFrame]:
        """Enough shards for ``more`` keys, and their filters: the present ones, or
        new ones filled from the exact counts."""
        shards, held = self.shards, self.counts.count()
        while held + more > shards * MOST_KEYS * 3 // 4:
            shards *= 2
        if shards == self.shards or not held:
            return shards, self.filters
        return shards, _changed(self.counts, self.filters.where("false"), shards, insert)

    def without_repeats(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``text`` without the lines that an earlier document holds,
        ``n_lines`` (before) and ``n_dropped``, one row per row of ``docs``.

        A document keeps every copy of a line that it is the first to hold.  Null
        and empty texts are one empty line.  Rows that share an id keep and lose
        the same lines; rows without an id, and those not in the index, keep all.
        """
        repeated = stored(self.counts.where("n_docs > 1").select(*KEY, "first_doc", F.col("n_docs").alias("group_size")), "line-repeated")
        later = attach_groups(self.places, repeated, KEY, 16).where("first_doc < doc_id")
        # Within one document the first half of a key tells its lines apart.
        lost = later.groupBy("doc_id").agg(F.collect_set("k1").alias("lost"))

        def make():
            def each(batch):
                texts, lines, dropped = [], [], []
                for text, lost in zip(raw_texts(batch), batch.column("lost")):
                    parts = text.split(b"\n")
                    lines.append(len(parts))
                    if lost.is_valid:
                        gone = {k.to_bytes(8, "little", signed=True) for k in lost.as_py()}
                        parts = [p for p, k in zip(parts, line_keys(text)) if k[:8] not in gone]
                        text = b"\n".join(parts)
                    dropped.append(lines[-1] - len(parts))
                    texts.append(text)
                return batch_of(
                    doc_id=batch.column("doc_id"), text=pa.array(texts, pa.binary()).cast(pa.string()),
                    n_lines=(lines, pa.int64()), n_dropped=(dropped, pa.int64()),
                )

            return each

        kind = docs.schema["doc_id"].dataType.simpleString()
        return map_rows(documents(docs).join(lost, "doc_id", "left"), make, f"doc_id {kind}, text string, n_lines long, n_dropped long")
