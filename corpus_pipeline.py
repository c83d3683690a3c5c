"""From raw documents to packed training sequences.

The stages drop documents whose language cannot be told, copies, near copies
and documents that hold benchmark items, and pack the rest.  Each takes
(spark, docs, data_dir) and works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkoutlens.llm import decontamination, exact_dedup, language, ngram_join, packing
from checkoutlens.llm.queries import PACKING_VOCABULARY, table
from checkoutlens.llm.storage import join_by_size, stored
from checkoutlens.llm.tokens import tokenizer_path


# Near copies share this percentage of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; a row without an id stays."""
    dropped = stored(dropped.where("doc_id is not null").select("doc_id").distinct(), "pipeline-dropped")
    return join_by_size(docs, dropped, "doc_id", "left_anti", dropped.count())


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told from their text."""
    # Short names keep the other columns apart from those of the result.
    short = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    dictionaries = language.learn_dictionaries(docs)
    found = language.identify(docs.withColumnsRenamed(short), dictionaries, *short.values(), with_text=True)
    return found.where("not rejected").select(*[F.col(short.get(c, c)).alias(c) for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by similar word shingles."""
    return _without(docs, ngram_join.similar_documents(docs, words=NEAR_WORDS, percent=NEAR_PERCENT).where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contained_items(docs, table(spark, data_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the documents and their places in training sequences."""
    return packing.packed_documents(docs, tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder, each written before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
