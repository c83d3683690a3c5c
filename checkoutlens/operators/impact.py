"""Revenue impact of shipping arm B: baseline, scenario ranges and a projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import sum0, with_scalars

DEFAULT_MARGIN = 0.15
BAND = 0.05
# Scenario names and the headline metric whose lift each one takes.
SCENARIOS = (
    ("Worst Case", "Checkout-to-Purchase"),
    ("Base Case", "Revenue Per Session (RPES)"),
    ("Best Case", "Session CVR"),
)


def impact_baseline(master: DataFrame, arm: str = "b", default_margin: float = DEFAULT_MARGIN) -> DataFrame:
    """B's purchases, net revenue and margin ratio (``default_margin`` when revenue <= 0)."""
    rows = master.where(F.col("variant") == arm)
    agg = rows.agg(
        sum0("has_purchase").cast("bigint").alias("base_orders"),
        sum0("net_amount").cast("double").alias("base_revenue"),
        sum0("margin_proxy").cast("double").alias("_margin"),
    )
    return agg.select(
        "base_orders",
        "base_revenue",
        F.when(F.col("base_revenue") > 0, F.col("_margin") / F.col("base_revenue"))
        .otherwise(F.lit(default_margin))
        .alias("avg_margin"),
    )


def impact_scenarios(baseline: DataFrame, scorecard: DataFrame, band: float = BAND, scenarios=SCENARIOS) -> DataFrame:
    """Per scenario: the metric's lift rounded to 4 decimals, and extra orders
    (truncated toward zero), revenue and margin at lift - band and lift + band."""
    spark = scorecard.sparkSession
    names = spark.createDataFrame([(i, s, m) for i, (s, m) in enumerate(scenarios)], "_i int, scenario string, metric string")
    lifts = names.join(scorecard.select("metric", "lift"), "metric", "left")
    df = with_scalars(lifts, baseline).withColumn("lift", F.round(F.col("lift"), 4))
    low, high = F.col("lift") - band, F.col("lift") + band
    return df.orderBy("_i").select(
        "scenario",
        "lift",
        (F.col("base_orders") * low).cast("long").alias("orders_low"),
        (F.col("base_orders") * high).cast("long").alias("orders_high"),
        (F.col("base_revenue") * low).alias("revenue_low"),
        (F.col("base_revenue") * high).alias("revenue_high"),
        (F.col("base_revenue") * low * F.col("avg_margin")).alias("margin_low"),
        (F.col("base_revenue") * high * F.col("avg_margin")).alias("margin_high"),
    )


HISTORY_SERIES = "Historical (Variant B)"


def seasonal_projection(weekly: DataFrame, scenarios: DataFrame, label: str = "Variant B", weeks: int = 4) -> DataFrame:
    """B's weekly net revenue, then per scenario a bridge row at the last week and
    the last ``weeks`` weekly revenues replayed times (1 + lift) on the
    following Mondays.  With fewer weeks, that many are replayed."""
    hist = weekly.where(F.col("variant_label") == label).select("week", F.col("net_revenue").cast("double"))
    history = hist.select(F.lit(HISTORY_SERIES).alias("series"), "week", "net_revenue")
    w = Window.orderBy(F.col("week").desc())
    recent = hist.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= weeks)
    last = recent.agg(
        F.max("week").alias("_last_week"),
        F.max_by("net_revenue", "week").alias("_last_rev"),
        F.count(F.lit(1)).alias("_k"),
    )
    sc = scenarios.select(F.concat(F.lit("Projected ("), F.col("scenario"), F.lit(")")).alias("series"), "lift")
    # The scenarios are a handful of rows: carried as one array, each history
    # row is replayed once per scenario by exploding it.
    sc_list = sc.agg(F.collect_list(F.struct("series", "lift")).alias("_sc"))
    bridge = with_scalars(last, sc_list).where(F.col("_last_week").isNotNull()).select(
        F.col("_last_week").alias("week"), F.col("_last_rev").alias("net_revenue"), F.inline("_sc")
    ).select("series", "week", "net_revenue")
    steps = with_scalars(with_scalars(recent, last), sc_list).withColumn("_i", F.col("_k") - F.col("_back") + 1)
    projected = steps.select("_last_week", "_i", F.col("net_revenue").alias("_rev"), F.inline("_sc")).select(
        "series",
        F.date_add(F.col("_last_week"), (F.col("_i") * 7).cast("int")).alias("week"),
        (F.col("_rev") * (F.lit(1.0) + F.col("lift"))).alias("net_revenue"),
    )
    return history.unionByName(bridge).unionByName(projected)
