"""Step-to-step drop-off per arm, kept current while tracked actions stream in.

The stream is that of ``funnel_counts``.  After each micro-batch the drop-off
table, a few rows an arm, is computed anew from the totals, so a late action
corrects the rates of its own step and of the one after it.  Each version is
written under its batch id; readers take the latest that is complete, and a
batch replayed after a stop rewrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from checkoutlens.operators.funnel import funnel_dropoff
from checkoutlens.sources.stages import materialize
from checkoutlens.streaming.funnel_counts import new_step_pairs, read_funnel_counts, session_arms, write_increment
from checkoutlens.streaming.paths import read_if_written

COLUMNS = "variant string, step_idx int, step string, sessions bigint, step_rate_pct double, drop_off_pct double"


def start_funnel_dropoff(
    events_stream: DataFrame, sessions: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over raw tracked actions and cleaned visits.  With
    ``available_now`` it drains what has arrived and stops."""
    arms = materialize(session_arms(sessions), "session-arms")
    add = write_increment(arms, out_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        add(batch, batch_id)
        # One file, so a version is either complete or not there.
        now = funnel_dropoff(read_funnel_counts(batch.sparkSession, arms, out_dir), ["variant"])
        now.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/dropoff/version={batch_id}")

    writer = new_step_pairs(events_stream).writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_funnel_dropoff(spark: SparkSession, sessions: DataFrame, out_dir: str) -> DataFrame:
    """The latest drop-off table; that of no actions before the first batch."""
    versions = read_if_written(lambda: spark.read.schema(f"{COLUMNS}, version long").parquet(f"{out_dir}/dropoff"))
    if versions is None:
        return funnel_dropoff(read_funnel_counts(spark, sessions, out_dir), ["variant"])
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")
