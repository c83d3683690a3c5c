"""What visitors do one after another, and how late their actions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.functions.skew import join_uneven
from checkoutlens.sources.stages import materialize


def _seconds(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def next_actions(events: DataFrame, unit: str = "hour") -> DataFrame:
    """Per visit, every step from an action to the next one: ``session_id``, ``action``,
    ``next_action`` and the ``seconds`` between; from ``start`` and to ``exit`` at the ends.

    Actions follow each other by time, then id, then type; copies are one action.
    A visit is sorted in pieces of a ``unit`` of time, and the pieces are joined by
    their first and last actions, so the longest visit is never in one task."""
    step = ["event_ts", "event_id", "event_type"]
    acts = events.where("event_type is not null and event_ts is not null").select("session_id", *step)
    # Shuffled once: the steps inside the pieces and the ends of the pieces both come from this.
    acts = acts.withColumn("piece", F.date_trunc(unit, "event_ts")).repartition("session_id", "piece")
    inside = Window.partitionBy("session_id", "piece").orderBy(*step)
    # Copies stand side by side, so the last of them leads on to the next other action.
    pairs = acts.withColumns({f"next_{c}": F.lead(c).over(inside) for c in step}).where("next_event_type is not null")
    within = pairs.where("not (event_ts <=> next_event_ts and event_id <=> next_event_id and event_type <=> next_event_type)").select(
        "session_id", F.col("event_type").alias("action"), F.col("next_event_type").alias("next_action"),
        _seconds(F.col("event_ts"), F.col("next_event_ts")).alias("seconds"),
    )

    ends = acts.groupBy("session_id", "piece").agg(F.min(F.struct(*step)).alias("first"), F.max(F.struct(*step)).alias("last"))
    pieces = Window.partitionBy("session_id").orderBy("piece")
    ends = ends.withColumns({"next": F.lead("first").over(pieces), "opens": F.lag("last").over(pieces).isNull()})
    leaves = F.struct(
        F.col("last.event_type").alias("action"), F.coalesce("next.event_type", F.lit("exit")).alias("next_action"),
        _seconds(F.col("last.event_ts"), F.col("next.event_ts")).alias("seconds"),
    )
    enters = F.struct(F.lit("start").alias("action"), F.col("first.event_type").alias("next_action"), F.lit(None).cast("double").alias("seconds"))
    between = ends.select("session_id", F.inline(F.when(F.col("opens"), F.array(enters, leaves)).otherwise(F.array(leaves))))
    return within.unionByName(between)


def action_transitions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per arm and action, how often each other action or the exit follows, as a count
    and a share, and the median seconds until it does.  A visit listed under
    several arms counts once in each."""
    by = ["variant", "action", "next_action"]
    arms = sessions.select("session_id", "variant").distinct()
    steps = materialize(join_uneven(materialize(next_actions(events), "next-actions"), arms, "session_id").select(*by, "seconds"), "arm-actions")
    counts = steps.groupBy(*by).agg(F.count("*").alias("times"))
    share = safe_div(F.col("times"), F.sum("times").over(Window.partitionBy("variant", "action")))
    medians = percentiles(steps, "seconds", {"median_seconds": 0.5}, by).drop("n")
    return counts.withColumn("share", share).join(medians, by, "left").select(*by, "times", "share", "median_seconds")


def action_arrival_lag(events: DataFrame) -> DataFrame:
    """Per action type: actions, percentiles and maximum of the seconds from an action
    to its first receipt, and the share received after their visit's last action was."""
    acts = events.where("event_ts is not null").groupBy(*[c for c in events.columns if c != "received_ts"]).agg(F.min("received_ts").alias("received_ts"))
    acts = materialize(acts.select("session_id", "event_type", "event_ts", "received_ts"), "received-actions")
    last = acts.groupBy("session_id").agg(F.max(F.struct("event_ts", "received_ts")).alias("last"))
    timed = join_uneven(acts.where("event_type is not null"), last, "session_id").select(
        "event_type", _seconds(F.col("event_ts"), F.col("received_ts")).alias("lag"), (F.col("received_ts") > F.col("last.received_ts")).alias("late")
    )
    timed = materialize(timed, "action-lags")
    totals = timed.groupBy("event_type").agg(F.count("*").alias("actions"), F.max("lag").alias("lag_max"), safe_div(F.count_if("late"), F.count("*")).alias("late_share"))
    ranks = percentiles(timed, "lag", {"lag_p50": 0.5, "lag_p90": 0.9, "lag_p99": 0.99}, ["event_type"]).drop("n")
    return totals.join(ranks, "event_type").select("event_type", "actions", "lag_p50", "lag_p90", "lag_p99", "lag_max", "late_share")
