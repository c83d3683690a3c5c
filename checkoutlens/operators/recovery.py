"""Visits that ended without a purchase and were won back later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.functions.skew import attach_next
from checkoutlens.operators.cleaning import GUEST
from checkoutlens.operators.marts import FUNNEL_STEPS


def lost_visits(sessions_mart: DataFrame) -> DataFrame:
    """Each visit of a known user without a purchase: its arm, the furthest funnel step
    it reached and the days until the user's next visit with a purchase, in any arm.

    Guests share one id, so their visits can't be followed and are left out."""
    known = sessions_mart.where((F.col("user_id") != GUEST) & F.col("start_ts").isNotNull())
    furthest = F.coalesce(*[F.when(F.col(f"has_{step}") == 1, step) for step in reversed(FUNNEL_STEPS[:-1])], F.lit("none"))
    lost = known.where("has_purchase = 0").select("variant", furthest.alias("furthest_step"), "user_id", "start_ts")
    bought = known.where("has_purchase = 1").select("user_id", F.col("start_ts").alias("bought_ts")).distinct()
    days = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("next")) / F.lit(86_400e6)
    return attach_next(lost, "start_ts", bought, "bought_ts", "user_id").select("variant", "furthest_step", days.alias("days"))


def dropoff_recovery(lost: DataFrame) -> DataFrame:
    """Per arm and furthest step of the ``lost_visits``: how many there are, how many were
    won back, their share and the median days it took."""
    by = ["variant", "furthest_step"]
    counts = lost.groupBy(*by).agg(F.count("*").alias("lost_visits"), F.count("days").alias("won_back"))
    medians = percentiles(lost, "days", {"median_days": 0.5}, by).drop("n")
    return counts.join(medians, by, "left").select(*by, "lost_visits", "won_back", safe_div("won_back", "lost_visits").alias("won_back_rate"), "median_days")
