"""Campaign performance: what each marketing campaign's visits bought, and at
what budget.

Visits are reduced to one row per campaign before they meet the campaign list,
so the join is many-to-one on a table that does not grow with the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div, sum0
from checkoutlens.functions.skew import attach_latest
from checkoutlens.operators.cleaning import GUEST


def campaign_performance(sessions_mart: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per cleaned campaign row: visits, purchasing visits, conversion, capped
    net revenue, days live (start to end inclusive; null without an end),
    total budget (daily budget times days), cost per purchasing visit and
    revenue per unit of budget.  Campaigns without visits keep a row of zeros."""
    per_campaign = (
        sessions_mart.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("sessions"),
            sum0("has_purchase").cast("bigint").alias("purchases"),
            sum0("net_amount").cast("double").alias("net_revenue"),
        )
    )
    days = (F.datediff(F.col("end_date"), F.col("start_date")) + 1).cast("int")
    df = campaigns.join(per_campaign, "campaign_id", "left").fillna(0, subset=["sessions", "purchases"]).fillna(
        0.0, subset=["net_revenue"]
    )
    budget = F.col("daily_budget") * F.col("days_live")
    return df.withColumn("days_live", F.when(days > 0, days)).select(
        "campaign_id",
        "campaign_name",
        "channel",
        "sessions",
        "purchases",
        safe_div(F.col("purchases"), F.col("sessions")).alias("conversion_rate"),
        "net_revenue",
        "days_live",
        budget.cast("double").alias("total_budget"),
        safe_div(budget, F.col("purchases")).alias("cost_per_purchase"),
        safe_div(F.col("net_revenue"), budget).alias("revenue_per_budget"),
    )


def campaign_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per campaign, the orders and net revenue credited to it, and how many of the
    orders came in a later visit than the credited one.

    An order goes whole to the latest campaign visit up to its time, of the same
    visit or the same registered user; of equally late ones to the greatest visit
    and campaign id.  Orders without such a visit go to ``none``."""
    visits = sessions.where("campaign_id is not null").select("session_id", "user_id", "session_start_ts", "campaign_id")
    value = F.struct("session_start_ts", "session_id", "campaign_id")
    rows = orders.select("order_ts", "session_id", F.expr(f"nullif(user_id, '{GUEST}')").alias("user_id"), "net_amount")
    for key in ("session_id", "user_id"):
        rows = attach_latest(rows, "order_ts", visits, "session_start_ts", value, key).withColumnRenamed("latest", f"by_{key}")
    credited = F.greatest("by_session_id", "by_user_id")
    later = credited.isNotNull() & ~F.col("session_id").eqNullSafe(credited["session_id"])
    return rows.groupBy(F.coalesce(credited["campaign_id"], F.lit("none")).alias("campaign_id")).agg(
        F.count("*").alias("orders"), sum0("net_amount").cast("double").alias("net_revenue"), F.count_if(later).alias("earlier_visit_orders")
    )
