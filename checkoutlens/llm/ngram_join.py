"""Similarity join of documents on word shingles by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage.  With shingles in one order for all documents, rare ones first, the
first few of two linked sets must have one in common.  Documents with the same
first shingles and size form a group; groups that share a shingle and pass the
size and position filters are candidates.  Their members are then expanded; a
short bit pattern of each set rules out most pairs, and the whole sets of the
others are compared.

In a family of near copies every pair would be a candidate.  So each document is
first compared with a few pivots that share a minimum hash with it, and pairs
that these links already join need no comparison: they cannot change a
component.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.components import connected_components
from checkoutlens.llm.shingles import shingle_set
from checkoutlens.llm.skew import attach_groups
from checkoutlens.llm.storage import join_by_size, stored
from checkoutlens.llm.text import batch_of, documents, map_rows, raw_texts, releasing_memory

WORDS, PERCENT = 3, 90
# Shingles whose frequency is known when they are ordered (12 bytes each in every worker).
COMMON_SHINGLES = 1_000_000
# Shingles counted together within a task.
COUNTED_AT_ONCE = 500_000
# Bits of the pattern that bounds the difference of two sets.
PARITY_BITS = 1024


class Common(NamedTuple):
    """The most frequent shingles, sorted, and how often each was seen."""

    shingles: np.ndarray
    counts: np.ndarray


def _key(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def common_shingles(docs: DataFrame, words: int = WORDS, most: int = COMMON_SHINGLES) -> Common:
    """Shingles that several different documents hold.  Tasks count the shingles
    of their documents and pass on those seen more than once; of their sums, the
    ``most`` frequent are kept.  This only decides the order of shingles, so it
    changes the number of candidates, never the links."""

    def count(batches):
        seen, sets, n = set(), [], 0

        def counted():
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            return batch_of(shingle=pa.array(shingles[often].view(np.int64)), n=pa.array(counts[often].astype(np.int64)))

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for text in raw_texts(batch.slice(at, 256)):
                    s = shingle_set(text.lower(), words)
                    if len(s) and (key := _key(s)) not in seen:
                        seen.add(key)
                        sets.append(s)
                        n += len(s)
                        if n > COUNTED_AT_ONCE:
                            yield counted()
                            seen, sets, n = set(), [], 0
        if sets:
            yield counted()

    parts = documents(docs).select("text").mapInArrow(releasing_memory(count), "shingle long, n long")
    counts = stored(parts.groupBy("shingle").agg(F.sum("n").alias("n")), "join-common")
    sizes = {r[0]: r[1] for r in counts.groupBy(F.floor(F.log2("n") * 4).alias("size")).count().collect()}
    least, total = float("inf"), 0
    for size in sorted(sizes, reverse=True):
        total += sizes[size]
        if total > most:
            break
        least = size
    kept = counts.where(F.floor(F.log2("n") * 4) >= F.lit(least)).toArrow()
    shingles = kept.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return Common(shingles[order], np.minimum(kept.column("n").to_numpy()[order], 2**31 - 1).astype(np.int32))


def _first(s: np.ndarray, common: Common, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of a set that a linked one must share, rare ones first, and
    how many shingles of the set are not among the common ones."""
    counts = np.zeros(len(s), np.int64)
    if len(common.shingles):
        at = np.minimum(np.searchsorted(common.shingles, s), len(common.shingles) - 1)
        counts = np.where(common.shingles[at] == s, common.counts[at], 0)
    return s[np.lexsort((s, counts))][: len(s) - (percent * len(s) + 99) // 100 + 1], int((counts == 0).sum())


def _parity(s: np.ndarray) -> np.ndarray:
    """One bit per slice of the hash range: whether the set has an odd number of
    shingles there.  Two sets differ by at least as many shingles as bits."""
    odd = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _minima(s: np.ndarray) -> list[int]:
    """The smallest hash of a set in each of four orders."""
    return [int((s * np.uint64(odd)).min().view(np.int64)) for odd in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)] if len(s) else []


def _sets(docs: DataFrame, common: Common, words: int, percent: int) -> DataFrame:
    """Per document: size, key and bit pattern of its set, its first shingles and
    their key, its minima and the number of its rare shingles."""
    held = docs.sparkSession.sparkContext.broadcast(common)

    def make():
        common = held.value

        def each(batch):
            sets = [shingle_set(t.lower(), words) for t in raw_texts(batch)]
            ordered = [_first(s, common, percent) if len(s) else (s, 0) for s in sets]
            firsts = [first for first, _ in ordered]
            return batch_of(
                doc_id=batch.column("doc_id"), n_shingles=([len(s) for s in sets], pa.int64()), set_key=([_key(s) for s in sets], pa.binary()),
                group_key=([_key(np.append(f, np.uint64(len(s)))) for f, s in zip(firsts, sets)], pa.binary()),
                first=([f.view(np.int64) for f in firsts], pa.list_(pa.int64())), parity=([_parity(s) for s in sets], pa.list_(pa.int64())),
                minima=([_minima(s) for s in sets], pa.list_(pa.int64())), n_rare=([rare for _, rare in ordered], pa.int64()),
            )

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, make, f"doc_id {kind}, n_shingles long, set_key binary, group_key binary, first array<long>, parity array<long>, minima array<long>, n_rare long")


def _near(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ``rows`` whose bit patterns ``p`` and ``q`` allow a link of sets of ``n`` and ``m``."""
    differing = "aggregate(zip_with(p, q, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    return rows.where(f"{differing} <= n + m - 2 * ceil({percent} * (n + m) / {100 + percent})").select("a", "b")


def _pivot_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Each class with the pivot of those that share one of its minima: the class
    with the fewest rare shingles.  Edited copies have some of their own, so this
    is the text that they were made from, which is nearer to them than they
    are to each other."""
    keys = stored(classes.select("class_id", "n_rare", F.explode("minima").alias("key")), "join-keys")
    central = F.min(F.struct("n_rare", "class_id"))["class_id"]
    pivots = stored(keys.groupBy("key").agg(central.alias("a"), F.count("*").alias("group_size")).where("group_size > 1"), "join-pivots")
    pairs = stored(attach_groups(keys, pivots, ["key"], 8).where("a != class_id").select("a", F.col("class_id").alias("b")).distinct(), "join-pivot-pairs")
    sized = classes.select("class_id", "n_shingles", "parity")
    return _near(join_by_size(sized.toDF("a", "n", "p"), pairs, "a", "inner", pairs.count()).join(sized.toDF("b", "m", "q"), "b"), percent)


def _group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (``g`` of at most the size of ``h``) that may hold linked
    members which are not joined yet."""
    tokens = groups.select("group_id", F.col("n_shingles").alias("n"), "joined", F.posexplode("first").alias("at", "shingle"))
    least = lambda n, m: f"cast(ceil({percent} * ({n} + {m}) / {100 + percent}) as long)"
    g = tokens.toDF("g", "n", "c", "i", "shingle")
    h = tokens.toDF("h", "m", "d", "j", "shingle")
    near = f"(n < m or n = m and g < h) and coalesce(c != d, true) and 100 * n >= {percent} * m and least(n - i, m - j) >= {least('n', 'm')}"
    return g.join(h, "shingle").where(near).select("g", "h").distinct()


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of documents (``a``, ``b``) whose whole sets are similar enough."""
    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "join-wanted")
    chosen = join_by_size(docs, wanted, docs["doc_id"] == wanted["id"], "left_semi", wanted.count())

    def make():
        def each(batch):
            sets = [shingle_set(t.lower(), words).view(np.int64) for t in raw_texts(batch)]
            return batch_of(id=batch.column("doc_id"), shingles=(sets, pa.list_(pa.int64())))

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(map_rows(chosen, make, f"id {kind}, shingles array<long>"), "join-sets")
    both = join_by_size(sets.toDF("a", "x"), pairs, "a", "inner", pairs.count()).join(sets.toDF("b", "y"), "b")
    shared = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return shared.where(f"100 * shared >= {percent} * (total - shared)").select("a", "b")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached by links, its own included.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    than ``words`` words has one shingle, its whole sequence; one without words
    has none and links with nothing.  Documents with equal sets always link.  A
    row without an id gets the component of the others with its set, if any.
    """
    docs = documents(docs)
    members = stored(_sets(docs, common_shingles(docs, words), words, percent), "join-members")
    held = members.where("n_shingles > 0")
    # Equal sets are one class, which its smallest id stands for.
    classes = stored(
        held.groupBy("set_key").agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("group_size"), F.first("n_shingles").alias("n_shingles"),
            F.first("group_key").alias("group_key"), F.first("first").alias("first"), F.first("parity").alias("parity"),
            F.first("minima").alias("minima"), F.first("n_rare").alias("n_rare"),
        ),
        "join-classes",
    )
    known = classes.where("class_id is not null")
    first_links = _verified(docs, stored(_pivot_pairs(known, percent), "join-pairs"), words, percent)
    joined = stored(connected_components(first_links), "join-joined").toDF("class_id", "component")
    known = stored(known.select("group_key", "class_id", "n_shingles", "parity").join(joined, "class_id", "left"), "join-known")
    whole = F.when((F.count("component") == F.count("*")) & (F.min("component") == F.max("component")), F.min("component"))
    # Members of a group's largest component are already joined: they only meet the others.
    sizes = known.groupBy("group_key", "component").agg(F.min("class_id").alias("class_id"), F.count("*").alias("n"))
    largest = F.max(F.when(F.col("component").isNotNull(), F.struct("n", "component")))["component"]
    numbered = sizes.groupBy("group_key").agg(F.min("class_id").alias("class_id"), whole.alias("joined"), largest.alias("largest"))
    numbered = stored(numbered.withColumn("group_id", F.monotonically_increasing_id()), "join-groups")
    groups = numbered.drop("group_key", "largest").join(classes.select("class_id", "n_shingles", "first"), "class_id")
    members_of = known.join(numbered.select("group_key", "group_id", "largest"), "group_key").withColumn("settled", F.expr("coalesce(component = largest, false)"))
    of = lambda *names: members_of.select("group_id", "class_id", "n_shingles", "parity", "component", "settled").toDF(*names)
    g, h = of("g", "a", "n", "p", "c", "in_largest"), of("h", "b", "m", "q", "d", "settled")
    apart = "coalesce(c != d, true)"
    near_groups = stored(_group_pairs(groups, percent), "join-group-pairs")
    across = join_by_size(g, near_groups, "g", "inner", near_groups.count()).join(h, "h").where(apart)
    within = g.where("not in_largest").join(h, F.col("g") == F.col("h")).where(f"(settled or a < b) and {apart}")
    links = _verified(docs, stored(_near(across, percent).union(_near(within, percent)), "join-pairs"), words, percent)
    all_joined = connected_components(links.union(joined.select(F.col("component").alias("a"), F.col("class_id").alias("b"))))
    named = stored(
        classes.join(all_joined, F.col("class_id") == F.col("id"), "left").select("set_key", "group_size", F.coalesce("component", "class_id").alias("component")),
        "join-components",
    )
    rows = members.select("doc_id", "n_shingles", "set_key")
    linked = attach_groups(rows, named, ["set_key"], 16)
    return linked.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
