"""Funnel step counts per arm, kept current while tracked actions stream in.

The stream holds one piece of state: the (session, step) pairs already seen,
in Spark's state store, so a copy or redelivery of an action never counts
twice and an action counts however late it arrives.  Each micro-batch emits
only the pairs it sees for the first time; ``foreachBatch`` joins those new
pairs to the arm of their visit and writes the per-arm increments under the
batch id.  A batch replayed after a stop rewrites its own increment folder,
so the totals -- the sum of the increments -- never lose or double a batch.

Layout under ``out_dir``: ``increments/batch_id=<n>/`` (variant, step,
sessions) per micro-batch.  ``read_funnel_counts`` sums them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from checkoutlens.functions.text import normalize_string_columns
from checkoutlens.operators.marts import FUNNEL_STEPS
from checkoutlens.sources.stages import materialize
from checkoutlens.streaming.paths import read_if_written


def _increments_path(out_dir: str) -> str:
    return os.path.join(out_dir, "increments")


def new_step_pairs(events_stream: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Streaming (session_id, step) pairs, each emitted once, when first seen.

    Text is normalized as cleaning does; actions without a time or outside the
    funnel steps are dropped before the state store sees them."""
    clean = normalize_string_columns(events_stream.select("session_id", "event_type", "event_ts"))
    return (
        clean.where(F.col("event_ts").isNotNull() & F.col("event_type").isin(*steps))
        .select("session_id", F.col("event_type").alias("step"))
        .dropDuplicates(["session_id", "step"])
    )


def session_arms(sessions: DataFrame) -> DataFrame:
    """Distinct (session_id, variant) pairs of the cleaned visits: a visit
    listed under two arms counts in both, once in each."""
    return sessions.select("session_id", "variant").distinct()


def write_increment(arms: DataFrame, out_dir: str):
    """The writer of a micro-batch of new pairs: sessions per arm and step."""

    def write(batch: DataFrame, batch_id: int) -> None:
        inc = batch.join(arms, "session_id", "inner").groupBy("variant", "step").agg(
            F.count(F.lit(1)).alias("sessions")
        )
        inc.write.mode("overwrite").parquet(os.path.join(_increments_path(out_dir), f"batch_id={batch_id}"))

    return write


def start_funnel_counts(
    events_stream: DataFrame,
    sessions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream: ``events_stream`` is the raw tracked-action stream and
    ``sessions`` the cleaned visits.  With ``available_now`` the query drains
    what has arrived and stops; otherwise it keeps running."""
    writer = (
        new_step_pairs(events_stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_increment(materialize(session_arms(sessions), "session-arms"), out_dir))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_funnel_counts(
    spark: SparkSession, sessions: DataFrame, out_dir: str, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Current totals: one row per arm value of the visits and funnel step,
    zero where no session has reached the step yet."""
    step_rows = F.inline(
        F.array(*[F.struct(F.lit(i).alias("step_idx"), F.lit(s).alias("step")) for i, s in enumerate(steps, 1)])
    )
    grid = sessions.select("variant").distinct().select("variant", step_rows)
    path = _increments_path(out_dir)
    inc = read_if_written(lambda: spark.read.schema("variant string, step string, sessions bigint").parquet(path))
    if inc is None:
        inc = spark.createDataFrame([], "variant string, step string, sessions bigint")
    totals = inc.groupBy("variant", "step").agg(F.sum("sessions").alias("sessions"))
    return grid.join(totals, ["variant", "step"], "left").select(
        "variant",
        F.col("step_idx").cast("int").alias("step_idx"),
        "step",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
    )
