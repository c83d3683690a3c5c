"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split by their length and first bytes, then by successive, longer
runs of bytes, until a group has one member or its texts have ended.  Members
of a group that ended share every byte, so no digest decides equality.

The first split moves 64 bytes a document.  Only documents that still share
their length and first bytes with another are read again, and each later round
moves the next run of bytes of those that remain.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.skew import attach_groups
from checkoutlens.llm.storage import stored
from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts

HEAD = 64
# Bytes compared in each later round; the last width repeats for longer texts.
WIDTHS = (4096, 65_536, 262_144)


def _normal(docs: DataFrame, rest: bool) -> DataFrame:
    """Length, first bytes and (with ``rest``) the other bytes of each text with A-Z lower-cased."""

    def make():
        def each(batch):
            texts = [t.lower() for t in raw_texts(batch)]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_bytes": ([len(t) for t in texts], pa.int64()),
                "run": ([t[:HEAD] for t in texts], pa.binary()),
                "text_sha256": ([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            }
            return batch_of(**columns, **({"rest": ([t[HEAD:] for t in texts], pa.binary())} if rest else {}))

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, make, f"doc_id {kind}, n_bytes long, run binary, text_sha256 string" + ", rest binary" * rest)


def _split(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """``rows`` (a stored table) with ``keep_id``, ``group_size`` and ``next_id`` of their
    group by ``keys``, all null for a row that is alone.  Groups are counted
    before the shuffle."""
    counts = rows.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = stored(counts.withColumn("next_id", F.monotonically_increasing_id()), "dedup-groups")
    return stored(attach_groups(rows, groups, keys, width), "dedup-split")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` and the SHA-256 of the compared text.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty.  Rows that repeat both id and text count as members of their
    group and are all marked as kept; a null id is the smallest.
    """
    docs = documents(docs)
    heads = stored(_normal(docs, rest=False), "dedup-heads")
    split = _split(heads, ["n_bytes", "run"], HEAD)
    ended = F.col("group_size").isNull() | (F.col("n_bytes") <= HEAD)
    done = [split.where(ended)]

    shared = split.where(~ended).select(F.col("doc_id").alias("id"), "n_bytes", "run", F.col("next_id").alias("group_id")).distinct()
    texts = _normal(docs, rest=True)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (texts["n_bytes"] == shared["n_bytes"]) & (texts["run"] == shared["run"])
    live = texts.join(shared, same).select("doc_id", texts["n_bytes"], "text_sha256", "group_id", "rest")
    at, step = HEAD, 0
    while True:
        width = WIDTHS[min(step, len(WIDTHS) - 1)]
        live = stored(
            live.select("doc_id", "n_bytes", "text_sha256", "group_id", F.substring("rest", 1, width).alias("run"), F.expr(f"substring(rest, {width + 1})").alias("rest")),
            "dedup-live",
        )
        if live.isEmpty():
            break
        split = _split(live, ["group_id", "run"], width)
        at, step = at + width, step + 1
        ended = F.col("group_size").isNull() | (F.col("n_bytes") <= at)
        done.append(split.where(ended))
        live = split.where(~ended).drop("group_id").withColumnRenamed("next_id", "group_id")
    rows = reduce(DataFrame.unionByName, (d.select("doc_id", "keep_id", "group_size", "text_sha256") for d in done))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
