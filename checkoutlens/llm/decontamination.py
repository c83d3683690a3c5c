"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item's signature is made of the smallest hashes of its word shingles.  Items
are partitioned by size, and the size fixes the length of the signature such
that a document which holds enough of the item must hold one of its values,
however long the document is.  Documents that meet a signature value are then
checked against the item's whole shingles.  Everything runs in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkoutlens.llm.storage import join_by_size, stored
from checkoutlens.llm.text import documents

WORDS, CONTAINMENT = 5, 0.8
# Sizes of items that share a signature length.
SIZE_STEP = 8


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, n: int, of) -> Column:
    """``of`` applied to each run of ``n`` words; none for shorter texts."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)), lambda i: of(F.slice(words, i, n)))
    return F.when(F.size(words) >= n, runs).otherwise(F.array().cast(f"array<{'bigint' if of is F.xxhash64 else 'string'}>"))


def _joined(run: Column) -> Column:
    return F.array_join(run, " ")


def signatures(items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id`` and ``value`` of each signature of ``items`` (``item_id``, ``text``).

    A document with the share ``containment`` of n shingles lacks at most
    n - ceil(n * containment), so that many smallest hashes and one more are enough."""
    hashed = items.select("item_id", _words("text").alias("words")).select("item_id", F.array_sort(F.array_distinct(_shingles("words", words, F.xxhash64))).alias("hashes"))
    largest = F.ceil(F.size("hashes") / SIZE_STEP) * SIZE_STEP
    length = (largest - F.ceil(largest * containment) + 1).cast("int")
    return hashed.select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("value"))


def contained_items(docs: DataFrame, items: DataFrame, words: int = WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and ``containment`` for each
    document that holds at least that share of an item's distinct shingles.

    Case, punctuation and white space are ignored.  Items of fewer than ``words``
    words can't be told from chance and match nothing; nor do null or empty
    texts, or rows without an id."""
    docs = documents(docs).where("doc_id is not null")
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("item_id is not null")
    index = stored(signatures(items, words, containment), "containment-index")
    size, bound = index.agg(F.count("*"), F.max("value")).first()
    hashes = docs.select("doc_id", _words("text").alias("words")).select("doc_id", _shingles("words", words, F.xxhash64).alias("hashes"))
    # No signature holds a larger value, which spares the join most shingles.
    low = hashes.select("doc_id", F.explode(F.filter("hashes", lambda h: h <= F.lit(bound))).alias("value"))
    found = stored(join_by_size(low, index, "value", "inner", size).select("doc_id", "item_id").distinct(), "containment-found")

    whole = items.select("item_id", _words("text").alias("words")).select("item_id", F.array_distinct(_shingles("words", words, _joined)).alias("item"))
    near = join_by_size(docs, found, "doc_id", "inner", found.count()).select("doc_id", "item_id", _words("text").alias("words"))
    checked = near.select("doc_id", "item_id", _shingles("words", words, _joined).alias("held")).join(whole, "item_id")
    shared = F.size(F.array_intersect("item", "held"))
    counted = checked.select("doc_id", "item_id", shared.cast("long").alias("shared"), F.size("item").cast("long").alias("item_shingles"))
    return counted.withColumn("containment", F.col("shared") / F.col("item_shingles")).where(F.col("containment") >= containment).dropDuplicates(["doc_id", "item_id"])
