"""Buyers and repeat buyers of each sign-up week as the weeks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import with_scalars
from checkoutlens.operators.marts import variant_label, week_start


def signup_cohort_repeat(shoppers: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per sign-up week, arm label and week from then on: users, and how many of them
    had ordered at least once and at least twice by the end of that week.

    A user belongs to every label among its visits.  An order counts for a label
    if it came on or after the sign-up day from a visit with that label.  Each user
    is reduced to the weeks of its first and second order, so no row per user and
    week is ever made.  Weeks are those in which the shop had orders."""
    labels = sessions.withColumn("variant_label", variant_label("variant"))
    signed = shoppers.groupBy("user_id").agg(F.min("signup_date").alias("signup_date")).where("signup_date is not null")
    users = labels.select("user_id", "variant_label").distinct().join(signed, "user_id")
    placed = orders.where("order_ts is not null").select("user_id", "session_id", "order_ts")
    counted = placed.join(labels.select("session_id", "variant_label").distinct(), "session_id").join(signed, "user_id").where(F.col("order_ts") >= F.col("signup_date").cast("timestamp_ntz"))
    nth = F.row_number().over(Window.partitionBy("user_id", "variant_label").orderBy("order_ts"))
    nth_week = lambda n: F.min(F.when(F.col("nth") == n, week_start("order_ts")))
    firsts = counted.withColumn("nth", nth).where("nth <= 2").groupBy("user_id", "variant_label").agg(nth_week(1).alias("first"), nth_week(2).alias("second"))

    # How many users of a cohort made their first and second order in which weeks.
    cohort = ["signup_week", "variant_label"]
    spans = users.join(firsts, ["user_id", "variant_label"], "left").groupBy(week_start("signup_date").alias("signup_week"), "variant_label", "first", "second").count()
    cohorts = spans.groupBy(*cohort).agg(F.sum("count").alias("users"), F.collect_list(F.struct("first", "second", "count")).alias("spans"))
    weeks = placed.select(week_start("order_ts").alias("week")).distinct().agg(F.collect_list("week").alias("weeks"))
    grid = with_scalars(cohorts, weeks).select("*", F.explode(F.expr("filter(weeks, w -> w >= signup_week)")).alias("week"))
    by_then = lambda order: F.expr(f"aggregate(spans, 0L, (n, s) -> n + if(s.{order} <= week, s.count, 0L))")
    return grid.select(*cohort, "week", "users", by_then("first").alias("buyers"), by_then("second").alias("repeat_buyers"))
