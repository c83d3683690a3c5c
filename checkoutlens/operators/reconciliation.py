"""Tracked purchases against the order book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import sum0

MATCHED, NO_ORDER, NO_PURCHASE = "matched", "purchase without order", "order without purchase"


def purchase_outcomes(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visit with a purchase action or an order: ``outcome``, ``orders`` and their
    ``net_amount``.  Orders without a visit share one row with a null id."""
    bought = events.where("event_type = 'purchase' and event_ts is not null").select("session_id").distinct().withColumn("bought", F.lit(True))
    ordered = orders.groupBy("session_id").agg(F.count("*").alias("orders"), F.sum("net_amount").alias("net_amount"))
    outcome = F.when(F.col("bought") & F.col("orders").isNotNull(), MATCHED).when(F.col("bought"), NO_ORDER).otherwise(NO_PURCHASE)
    return bought.join(ordered, "session_id", "full").select("session_id", outcome.alias("outcome"), "orders", "net_amount")


def purchase_reconciliation(outcomes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions, orders and net amount per arm and outcome.  A visit listed under
    several arms counts in each, an unlisted one under ``unknown``."""
    arms = sessions.select("session_id", "variant").distinct()
    return outcomes.join(arms, "session_id", "left").groupBy(F.coalesce("variant", F.lit("unknown")).alias("variant"), "outcome").agg(
        F.count("session_id").alias("sessions"), sum0("orders").cast("bigint").alias("orders"), sum0("net_amount").cast("double").alias("net_amount")
    )


def unmatched_purchases(outcomes: DataFrame, orders: DataFrame) -> DataFrame:
    """The visits whose purchase has no order and the orders whose visit has no purchase."""
    open_ends = outcomes.where(F.col("outcome") != MATCHED).select("session_id", "outcome")
    visits = open_ends.where(F.col("outcome") == NO_ORDER).select("outcome", "session_id", F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("double").alias("net_amount"))
    known = open_ends.where(F.col("outcome") == NO_PURCHASE).where("session_id is not null")
    placed = orders.where("session_id is not null").join(known, "session_id").unionByName(orders.where("session_id is null").withColumn("outcome", F.lit(NO_PURCHASE)))
    return visits.unionByName(placed.select("outcome", "session_id", "order_id", "net_amount"))
