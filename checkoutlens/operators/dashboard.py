"""Dashboard sheets as DataFrames: segment cells, lift tiles, the long-form
funnel extract and the four dashboard pages.

A page is returned as one long table of tiles -- (section, item, field,
value, text) -- so a BI tool can bind every mark of the page to one result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div, with_scalars
from checkoutlens.operators.impact import SCENARIOS
from checkoutlens.operators.marts import FUNNEL_STEPS

CELL_KEYS = ("device", "channel", "variant")


def segment_cells(sessions: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Sessions, conversion and revenue per session per device, channel and variant.
    Rates divide by distinct visits, as the dashboard counts them."""
    keys = list(keys)
    agg = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("has_purchase").alias("_purchases"),
        F.sum("net_amount").alias("_net"),
        F.count_distinct("session_id").alias("_visits"),
    )
    return agg.select(
        *keys,
        "sessions",
        safe_div(F.col("_purchases"), F.col("_visits")).alias("cvr"),
        safe_div(F.col("_net"), F.col("_visits")).alias("rpes"),
    )


def segment_heatmap(sessions: DataFrame, overall_significant: DataFrame, control: str = "a", treatment: str = "b") -> DataFrame:
    """Cells with B's percent difference from A's cell of the same device and
    channel, and the overall conversion verdict on every row."""
    cells = segment_cells(sessions)
    w = Window.partitionBy("device", "channel")
    a_cvr = F.max(F.when(F.col("variant") == control, F.col("cvr"))).over(w)
    a_rpes = F.max(F.when(F.col("variant") == control, F.col("rpes"))).over(w)
    is_b = F.col("variant") == treatment
    df = cells.withColumns(
        {
            "cvr_diff": F.when(is_b, safe_div(F.col("cvr"), a_cvr) - 1.0),
            "rpes_diff": F.when(is_b, safe_div(F.col("rpes"), a_rpes) - 1.0),
        }
    )
    return with_scalars(df, overall_significant.select("overall_significant")).select(
        "device", "channel", "variant", "sessions", "cvr", "rpes", "cvr_diff", "rpes_diff", "overall_significant"
    )


def segment_rpes_lift(sessions: DataFrame, control: str = "a", treatment: str = "b") -> DataFrame:
    """Per device and channel with a test-arm cell: RPES of B over A, minus one."""
    cells = segment_cells(sessions).where(F.col("variant").isin(control, treatment))
    out = cells.groupBy("device", "channel").agg(
        F.max(F.when(F.col("variant") == control, F.col("rpes"))).alias("rpes_a"),
        F.max(F.when(F.col("variant") == treatment, F.col("rpes"))).alias("rpes_b"),
    )
    return out.withColumn("rpes_lift", safe_div(F.col("rpes_b"), F.col("rpes_a")) - 1.0)


def rpes_percent_of_total(sessions: DataFrame) -> DataFrame:
    """Each cell's RPES as a share of the sum of RPES over its variant's cells."""
    cells = segment_cells(sessions)
    total = F.sum("rpes").over(Window.partitionBy("variant"))
    return cells.select("device", "channel", "variant", "rpes", safe_div(F.col("rpes"), total).alias("share"))


def lift_band(scorecard: DataFrame) -> DataFrame:
    """Each headline lift with the lowest and highest lift across the metrics."""
    w = Window.partitionBy()
    return scorecard.select(
        "metric", "lift", F.min("lift").over(w).alias("min_lift"), F.max("lift").over(w).alias("max_lift")
    )


def result_tiles(scorecard: DataFrame, decision: str = "ITERATE", recommendation: str = "") -> DataFrame:
    """Headline tiles: the three lifts, the conversion verdict and p-value, and the
    caller's decision and recommendation.  Each p-value stays its metric's own."""
    def pick(metric: str, col: str):
        return F.max(F.when(F.col("metric") == metric, F.col(col)))

    return scorecard.agg(
        pick("Checkout-to-Purchase", "lift").alias("north_star_lift"),
        pick("Revenue Per Session (RPES)", "lift").alias("rpes_lift"),
        pick("Session CVR", "lift").alias("cvr_lift"),
        pick("Session CVR", "significant").alias("cvr_significant"),
        pick("Session CVR", "p_value").alias("cvr_p_value"),
    ).select("*", F.lit(decision).alias("decision"), F.lit(recommendation).alias("recommendation"))


def experiment_results(scorecard: DataFrame, scenarios: DataFrame, decision: str = "ITERATE", recommendation: str = "") -> DataFrame:
    """The result sheet that a dashboard reads: the headline tests as display text,
    the caller's decision and recommendation, and one revenue range per scenario,
    repeated on each row.  A value that is undefined stays null."""
    def percent(pattern: str, col: str):
        return F.when(F.col(col).isNotNull(), F.format_string(pattern, F.col(col) * 100))

    money = F.concat(F.lit("₹"), F.format_number("revenue_low", 0), F.lit(" — ₹"), F.format_number("revenue_high", 0))
    ranges = scenarios.agg(
        *[F.max(F.when(F.col("scenario") == name, money)).alias(f"impact_{name.replace(' ', '_')}") for name, _ in SCENARIOS]
    )
    sheet = scorecard.select(
        F.col("metric").alias("Metric"),
        *[F.when(F.col(c).isNotNull(), F.format_string("%.4f", c)).alias(name) for c, name in (("mean_a", "Variant A"), ("mean_b", "Variant B"))],
        percent("%+.2f%%", "lift").alias("Lift %"),
        percent("±%.2f%%", "margin").alias("Confidence Range"),
        F.round("p_value", 4).alias("P-Value"),
        F.col("significant").alias("Significant"),
        F.lit(decision).alias("decision"),
        F.lit(recommendation).alias("recommendation"),
    )
    return with_scalars(sheet, ranges)


def overall_verdict(scorecard: DataFrame, metric: str = "Session CVR") -> DataFrame:
    return scorecard.where(F.col("metric") == metric).select(F.col("significant").alias("overall_significant"))


# Field names of the long-form funnel extract, one per session flag.
EXTRACT_FIELDS = {f"has_{s}": "Has " + " ".join(w.capitalize() for w in s.split("_")) for s in FUNNEL_STEPS}


def funnel_extract(fact_sessions: DataFrame) -> DataFrame:
    """The session mart unpivoted on its five flags: one row per session and flag."""
    flags = list(EXTRACT_FIELDS)
    ids = [c for c in fact_sessions.columns if c not in flags]
    renamed = fact_sessions.select(*ids, *[F.col(f).alias(EXTRACT_FIELDS[f]) for f in flags])
    return renamed.unpivot(ids, list(EXTRACT_FIELDS.values()), "pivot_field_names", "pivot_field_values")


def tiles(df: DataFrame, section: str, keys: Sequence[str], values: Sequence[str] = (), texts: Sequence[str] = ()) -> DataFrame:
    """A result as page tiles: one row per result row and value field."""
    item = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("")
    structs = [
        F.struct(F.lit(v).alias("field"), F.col(v).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
        for v in values
    ] + [
        F.struct(F.lit(t).alias("field"), F.lit(None).cast("double").alias("value"), F.col(t).cast("string").alias("text"))
        for t in texts
    ]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*structs)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def members_filter(df: DataFrame, members: Mapping[str, Sequence] | None) -> DataFrame:
    from checkoutlens.operators.kpis import slice_by

    return slice_by(df, members) if members else df
