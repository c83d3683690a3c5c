"""Measures across related marts, each taken at the grain of its own table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div, single_value, sum0
from checkoutlens.operators.cleaning import GUEST, TEST_ARMS
from checkoutlens.operators.marts import VARIANT_LABELS


def related_measures(
    sessions_mart: DataFrame, users_mart: DataFrame, orders_mart: DataFrame, arms: Mapping[str, str] = VARIANT_LABELS
) -> DataFrame:
    """Per arm of ``arms``, in that order: its sessions; the users seen in it with their
    lifetime sessions and how many of them are repeat buyers; and the orders of
    its sessions with their net revenue and margin.

    A user or order counts once per arm, however many sessions lead to it.  An
    arm without sessions keeps a row of zeros."""
    sessions = sessions_mart.groupBy("variant").agg(F.count("*").alias("sessions"))
    per_user = users_mart.groupBy("user_id").agg(F.sum("lifetime_sessions").alias("lifetime_sessions"), F.sum("repeat_rate_flag").alias("repeat_users"))
    users = sessions_mart.select("variant", "user_id").distinct().join(per_user, "user_id").groupBy("variant").agg(
        F.count("*").alias("users"), F.sum("lifetime_sessions").alias("lifetime_sessions"), F.sum("repeat_users").alias("repeat_users")
    )
    per_session = orders_mart.groupBy("session_id").agg(F.count("*").alias("orders"), F.sum("net_amount").alias("net_revenue"), F.sum("margin_proxy").alias("margin"))
    orders = sessions_mart.select("variant", "session_id").distinct().join(per_session, "session_id").groupBy("variant").agg(
        *[F.sum(c).alias(c) for c in ("orders", "net_revenue", "margin")]
    )
    listed = [(i, arm, label) for i, (arm, label) in enumerate(arms.items(), 1)]
    df = sessions_mart.sparkSession.createDataFrame(listed, "position int, variant string, variant_label string")
    for part in (sessions, users, orders):
        df = df.join(part, "variant", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sessions", "users", "lifetime_sessions", "repeat_users", "orders")]
    return df.orderBy("position").select("position", "variant_label", *counts, *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in ("net_revenue", "margin")])


def arm_exposure(sessions_mart: DataFrame, arms: Sequence[str] = TEST_ARMS) -> DataFrame:
    """Registered users who saw one test arm, or several (exposure ``*``), with their
    sessions, purchases, conversion and revenue per session in each arm."""
    rows = sessions_mart.where(F.col("variant").isin(*arms) & (F.col("user_id") != GUEST))
    in_arm = lambda arm, c: F.when(F.col("variant") == arm, F.col(c))
    per_arm = [
        F.struct(
            F.lit(arm).alias("variant"), F.count_if(F.col("variant") == arm).alias("sessions"),
            sum0(in_arm(arm, "has_purchase")).alias("purchases"), sum0(in_arm(arm, "net_amount")).alias("net"),
        )
        for arm in arms
    ]
    users = rows.groupBy("user_id").agg(single_value("variant").alias("exposure"), F.array(*per_arm).alias("arms"))
    totals = users.select("exposure", F.inline("arms")).where("sessions > 0").groupBy("exposure", "variant").agg(
        F.count("*").alias("users"), *[F.sum(c).alias(c) for c in ("sessions", "purchases", "net")]
    )
    return totals.select(
        "exposure", "variant", "users", F.col("sessions").cast("bigint").alias("sessions"), F.col("purchases").cast("bigint").alias("purchases"),
        safe_div("purchases", "sessions").alias("session_cvr"), safe_div("net", "sessions").alias("rpes"),
    )
