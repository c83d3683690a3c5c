"""Keep the session mart current while tracked actions and orders stream in.

Parquet has no row-level update, so the mart is written partitioned by a hash
bucket of ``session_id`` and each micro-batch upserts by replacing only the
buckets it touches (dynamic partition overwrite).  A touched bucket is
rebuilt from its visits, the step times of its actions and its landed orders
with the same operators as the batch mart, so once every input has arrived the
mart equals the batch mart row for row.

Both streams land first, under the batch id.  Actions land as the first and last
times of each visit, partitioned by bucket, so a rebuild reads a row per visit and
batch of the buckets it replaces (or a few, if the batch spells the visit's id in
several ways).  Capping uses fences over every
order landed so far: when a batch moves the fences, every bucket is rebuilt,
because every capped amount may change.  A batch replayed after a stop
rewrites its own landing folders and the same buckets from the same inputs,
so nothing is lost or applied twice.

Layout under ``out_dir``: ``times/batch_id=<n>/bucket=<b>/``,
``orders/batch_id=<n>/``, ``fences/batch_id=<n>/`` and
``mart/bucket=<b>/``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from checkoutlens.functions.text import normalize_string_columns, normalize_text
from checkoutlens.operators import cleaning, marts, outliers
from checkoutlens.sources.schemas import FACT_SESSIONS, RAW_SCHEMAS, conform
from checkoutlens.sources.stages import materialize
from checkoutlens.streaming.paths import read_if_written

# Buckets of the written mart: the unit of an upsert.  More buckets make each
# rebuild smaller; fewer make each batch write fewer files.
DEFAULT_BUCKETS = 64

EVENT_COLUMNS = ("session_id", "event_type", "event_ts")
ORDER_SCHEMA = RAW_SCHEMAS["shop_orders"]
BUCKET, BATCH = StructField("bucket", IntegerType()), StructField("batch_id", LongType())
TIME_COLUMNS = [*[f"first_{step}_ts" for step in marts.FUNNEL_STEPS], "last_event_ts"]
TIME_SCHEMA = StructType([StructField("session_id", StringType()), *[StructField(c, TimestampNTZType()) for c in TIME_COLUMNS], BUCKET])
FENCES = "amount string, lower_fence double, upper_fence double"


def bucket_of(col, buckets: int):
    """Hash bucket of a key; null keys share bucket -1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(c), F.lit(buckets))).cast("int")


def arrivals(events_stream: DataFrame, orders_stream: DataFrame) -> DataFrame:
    """One stream of both inputs: ``kind`` says which, the other side's
    columns are null.  One query keeps one checkpoint for both streams."""
    ev = events_stream.select(
        F.lit("event").alias("kind"),
        *[F.col(c) for c in EVENT_COLUMNS],
        *[F.lit(None).cast(f.dataType).alias(f"o_{f.name}") for f in ORDER_SCHEMA.fields],
    )
    od = orders_stream.select(
        F.lit("order").alias("kind"),
        F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("timestamp_ntz").alias("event_ts"),
        *[F.col(f.name).cast(f.dataType).alias(f"o_{f.name}") for f in ORDER_SCHEMA.fields],
    )
    return ev.unionByName(od)


def arrived_times(batch: DataFrame) -> DataFrame:
    """The step times of the visits whose actions are in ``batch``.  Ids are normalized
    after the actions are reduced to visits, so once per visit and not per action."""
    events = batch.where(F.col("kind") == "event").select(*EVENT_COLUMNS)
    events = events.withColumn("event_type", normalize_text("event_type"))
    return normalize_string_columns(marts.session_step_times(events))


class SessionMartStream:
    """The upserting session mart under ``out_dir``, for cleaned visits."""

    def __init__(self, spark: SparkSession, sessions: DataFrame, out_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.sessions = sessions.withColumn("bucket", bucket_of("session_id", buckets))
        self.out_dir = out_dir
        self.buckets = buckets

    def _path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    # ------------------------------------------------------------ landed data
    def _landed(self, name: str, schema: StructType, upto: int) -> DataFrame:
        full = StructType([*schema.fields, BATCH])
        df = read_if_written(lambda: self.spark.read.schema(full).parquet(self._path(name)))
        if df is None:
            return self.spark.createDataFrame([], full)
        return df.where(F.col("batch_id") <= upto)

    def landed_times(self, upto: int) -> DataFrame:
        """The step times of each visit in each batch up to ``upto``."""
        return self._landed("times", TIME_SCHEMA, upto)

    def landed_orders(self, upto: int) -> DataFrame:
        """Every order landed up to batch ``upto``, cleaned as the batch job
        cleans them: exact copies dropped over the whole history, then text
        normalized."""
        raw = self._landed("orders", ORDER_SCHEMA, upto).drop("batch_id")
        return cleaning.clean_orders(raw)

    # ----------------------------------------------------------------- rebuild
    def _rebuild(self, buckets: list[int] | None, times: DataFrame, orders: DataFrame, fences: list) -> None:
        """Replace the mart buckets listed (all when None) from their inputs."""
        sessions = self.sessions
        if buckets is not None:
            sessions = sessions.where(F.col("bucket").isin(buckets))
            times = times.where(F.col("bucket").isin(buckets))
        capped = outliers.flag_and_cap(orders, self.spark.createDataFrame(fences, FENCES))
        if buckets is not None:
            capped = capped.where(bucket_of("session_id", self.buckets).isin(buckets))
        mart = marts.assemble_fact_sessions(
            sessions.drop("bucket"), marts.merge_step_times(times), marts.session_revenue(capped)
        )
        (
            self._by_bucket(mart)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self._path("mart"))
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """``df`` with its buckets, each in few tasks, so that few files are written."""
        return df.withColumn("bucket", bucket_of("session_id", self.buckets)).hint("rebalance", F.col("bucket"))

    def initialize(self) -> None:
        """Write the mart of every visit before the first batch, once: visits
        with no actions or orders yet.  Skipped when the mart exists."""
        if read_if_written(lambda: self.spark.read.parquet(self._path("mart"))) is not None:
            return
        # Known to be empty when planned, so the visits are not shuffled to join them.
        times, orders = (self.spark.createDataFrame([], schema).limit(0) for schema in (TIME_SCHEMA, ORDER_SCHEMA))
        self._rebuild(None, times, orders, [])

    def _fences_row(self, orders: DataFrame) -> list:
        return sorted(tuple(r) for r in outliers.iqr_fences(orders).select("amount", "lower_fence", "upper_fence").collect())

    def _previous_fences(self, batch_id: int) -> list:
        fences = read_if_written(lambda: self.spark.read.parquet(self._path("fences")))
        if fences is None:
            return []
        prev = fences.where(F.col("batch_id") < batch_id)
        last = prev.agg(F.max("batch_id")).first()[0]
        if last is None:
            return []
        rows = prev.where(F.col("batch_id") == last).select("amount", "lower_fence", "upper_fence").collect()
        return sorted(tuple(r) for r in rows)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land the batch, then rebuild the buckets it touches (all buckets
        when the fences moved)."""
        times = self._by_bucket(arrived_times(batch))
        # Orders land raw: exact copies are dropped over the whole history
        # before text is normalized, as the batch cleaning does.
        orders = batch.where(F.col("kind") == "order").select(
            *[F.col(f"o_{f.name}").alias(f.name) for f in ORDER_SCHEMA.fields]
        )
        touched: set[int] = set()
        order_bucket = bucket_of(normalize_text("session_id"), self.buckets)
        for name, df, bucket, keys in (("times", times, F.col("bucket"), ["bucket"]), ("orders", orders, order_bucket, [])):
            df = df.persist()
            # At most ``buckets + 1`` values: safe to bring to the driver.
            present = {r[0] for r in df.select(bucket.alias("bucket")).distinct().collect()}
            if present:
                df.write.mode("overwrite").partitionBy(*keys).parquet(os.path.join(self._path(name), f"batch_id={batch_id}"))
            df.unpersist()
            touched |= {b for b in present if b >= 0}

        all_orders = self.landed_orders(batch_id).persist()
        fences_now = self._fences_row(all_orders)
        moved = fences_now != self._previous_fences(batch_id)
        self.spark.createDataFrame(fences_now, FENCES).write.mode("overwrite").parquet(
            os.path.join(self._path("fences"), f"batch_id={batch_id}")
        )
        if touched or moved:
            self._rebuild(None if moved else sorted(touched), self.landed_times(batch_id), all_orders, fences_now)
        all_orders.unpersist()

    def start(
        self,
        events_stream: DataFrame,
        orders_stream: DataFrame,
        checkpoint_dir: str,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Initialize the mart if needed and start the upserting stream."""
        # Every rebuild reads the visits.
        self.sessions = materialize(self.sessions, "stream-visits")
        self.initialize()
        writer = (
            arrivals(events_stream, orders_stream)
            .writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(self.process_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def read(self) -> DataFrame:
        """The mart as it stands, in the session mart's columns."""
        return conform(self.spark.read.parquet(self._path("mart")), FACT_SESSIONS)
