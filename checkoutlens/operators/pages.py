"""The four dashboard pages, each as one long table of tiles.

Every page stacks the results of its sheets into the tile layout of
``dashboard.tiles`` -- (section, item, field, value, text) -- so a BI tool
binds every mark of a page to one result and the page is one Spark job whose
sheets share scans of the session table.  Each sheet is a small aggregate, so
the union is tiny no matter how large the sessions are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div
from checkoutlens.operators import experiment, funnel, impact, kpis
from checkoutlens.operators.dashboard import (
    EXTRACT_FIELDS,
    lift_band,
    members_filter,
    overall_verdict,
    result_tiles,
    segment_cells,
    tiles,
    union_all,
)

# Saved member lists of the explorer and deep-dive pages: every listed value of
# each field is selected, so rows with a null or an unlisted value drop out.
PAGE_MEMBERS = kpis.DEFAULT_SLICE


def executive_summary(master: DataFrame, decision: str = "ITERATE", recommendation: str = "") -> DataFrame:
    """Headline tiles and decision box, the speed penalty of B, the supporting
    measures by arm label and the impact forecast of shipping B."""
    scorecard = experiment.ab_scorecard(master)
    headline = result_tiles(scorecard, decision, recommendation)
    speed = funnel.speed_penalty(master)
    scenarios = impact.impact_scenarios(impact.impact_baseline(master), scorecard)
    return union_all(
        [
            tiles(headline, "headline", [], ["north_star_lift", "rpes_lift", "cvr_lift", "cvr_p_value"],
                  ["cvr_significant"]),
            tiles(headline, "decision", [], [], ["decision", "recommendation"]),
            tiles(speed, "speed_penalty", [], ["median_a", "median_b", "penalty_sec", "penalty_pct"]),
            tiles(kpis.kpi_scorecard(master), "supporting_kpis", ["measure"], ["baseline", "variant_a", "variant_b"]),
            tiles(scenarios, "impact_forecast", ["scenario"],
                  ["lift", "orders_low", "orders_high", "revenue_low", "revenue_high", "margin_low", "margin_high"]),
        ]
    )


def experiment_deep_dive(master: DataFrame, members: Mapping[str, Sequence] | None = PAGE_MEMBERS) -> DataFrame:
    """Lift chart of the headline metrics, then, under the page's member
    filters, distinct users and sessions per arm and the device-by-channel lift
    heat map of B over A."""
    sliced = members_filter(master, members)
    scorecard = experiment.ab_scorecard(master)
    heat = segment_heatmap_cells(sliced)
    return union_all(
        [
            tiles(lift_band(scorecard), "lift_chart", ["metric"], ["lift", "min_lift", "max_lift"]),
            tiles(experiment.users_per_variant(sliced), "sanity_check", ["variant"], ["users", "sessions"]),
            tiles(heat, "hte_lite", ["device", "channel"], ["cvr_a", "cvr_b", "cvr_lift", "rpes_a", "rpes_b", "rpes_lift"]),
            tiles(overall_verdict(scorecard), "hte_lite", [], [], ["overall_significant"]),
        ]
    )


def segment_heatmap_cells(sessions: DataFrame, control: str = "a", treatment: str = "b") -> DataFrame:
    """One row per device and channel: conversion and revenue per session of
    both test arms and B's lift over A on each."""
    cells = segment_cells(sessions).where(F.col("variant").isin(control, treatment))

    def arm(col: str, v: str):
        return F.max(F.when(F.col("variant") == v, F.col(col)))

    wide = cells.groupBy("device", "channel").agg(
        arm("cvr", control).alias("cvr_a"),
        arm("cvr", treatment).alias("cvr_b"),
        arm("rpes", control).alias("rpes_a"),
        arm("rpes", treatment).alias("rpes_b"),
    )
    return wide.withColumns(
        {
            "cvr_lift": safe_div(F.col("cvr_b"), F.col("cvr_a")) - 1.0,
            "rpes_lift": safe_div(F.col("rpes_b"), F.col("rpes_a")) - 1.0,
        }
    )


# Step order of the extract's flag fields.
_EXTRACT_STEP = {name: i + 1 for i, name in enumerate(EXTRACT_FIELDS.values())}


def funnel_from_extract(extract: DataFrame, by: Sequence[str] = ("variant",)) -> DataFrame:
    """Sessions per arm and funnel step counted from the long-form extract,
    with the step-to-step rate and drop-off in percent."""
    by = list(by)
    step_idx = F.element_at(
        F.create_map(*[x for k, v in _EXTRACT_STEP.items() for x in (F.lit(k), F.lit(v))]),
        F.col("pivot_field_names"),
    )
    counts = extract.groupBy(*by, "pivot_field_names").agg(
        F.sum(F.when(F.col("pivot_field_values") == 1, 1).otherwise(0)).cast("bigint").alias("sessions")
    ).select(*by, step_idx.alias("step_idx"), F.col("pivot_field_names").alias("step"), "sessions")
    prev = F.lag("sessions").over(Window.partitionBy(*by).orderBy("step_idx"))
    rate = F.when(prev.isNull(), F.lit(100.0)).otherwise(F.round(safe_div(F.col("sessions"), prev) * 100.0, 2))
    return counts.withColumn("step_rate_pct", rate).withColumn(
        "drop_off_pct", F.when(F.col("step_rate_pct").isNull(), None).otherwise(F.round(100.0 - F.col("step_rate_pct"), 2))
    )


def funnel_dashboard(extract: DataFrame, sessions: DataFrame) -> DataFrame:
    """The funnel by arm with drop-offs from the long-form extract, and the
    stage timing comparison from the session mart."""
    steps = funnel_from_extract(extract)
    timing = funnel.stage_durations(sessions)
    return union_all(
        [
            tiles(steps, "funnel", ["variant", "step_idx", "step"], ["sessions", "step_rate_pct", "drop_off_pct"]),
            tiles(timing, "stage_timing", ["variant"],
                  ["median_to_cart_sec", "cart_to_checkout_sec", "checkout_to_purchase_sec"]),
        ]
    )


def segment_explorer(master: DataFrame, members: Mapping[str, Sequence] | None = PAGE_MEMBERS) -> DataFrame:
    """Conversion and revenue per session by device, channel and arm, on the
    sessions that pass the saved member lists."""
    cells = segment_cells(members_filter(master, members))
    return tiles(cells, "segment_deep_dive", ["device", "channel", "variant"], ["sessions", "cvr", "rpes"])
