"""Arrow helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows handed to a text function at once; bounds the Python copies of long texts.
ROWS_AT_ONCE = 256


def documents(df: DataFrame, *more: str) -> DataFrame:
    """The id, the text as a string and the columns named in ``more``; any other
    column, whatever its name, is left out."""
    return df.select("doc_id", F.col("text").cast("string").alias("text"), *more)


def releasing_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, with freed memory returned to the system at the end
    of each task.  Spark keeps Python workers for later tasks, and an idle one
    would otherwise hold the most that it ever used."""

    @wraps(run)
    def task(batches):
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # Only the GNU C library has this call.
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task


def map_rows(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """``df`` through a function of small record batches.  ``make`` runs once per
    task and returns that function, so models load once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield each(batch.slice(at, ROWS_AT_ONCE))

    return df.mapInArrow(releasing_memory(run), schema)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8; null gives an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def batch_of(**columns) -> pa.RecordBatch:
    """A record batch from arrays or (values, type) pairs."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c[0], c[1]) for c in columns.values()], names=list(columns))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (as a double) of about ``most`` labelled
    documents, chosen by a hash of their id.  The sample of the labels is bounded,
    so it is broadcast and no text is shuffled."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias(label))
    share = min(1.0, most / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)).dropDuplicates(["doc_id"])
    return documents(docs).join(F.broadcast(sample), "doc_id")
