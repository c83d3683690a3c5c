"""Segment sizes, per-segment A/B tests and their rankings.

Every dimension is handled in the same pass: session rows are expanded to one
row per (dimension, value) and a single grouped aggregate computes sizes,
guards and both arms' statistics for every segment at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import as_column, with_scalars
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.operators.experiment import ARM_A, ARM_B, CONTINUOUS, MIN_ARM_SIZE, RATE, arm_stats, arm_test, relative_lift

# Dimensions of the segment deep dive: display name and value expression.
DEEP_DIVE_DIMENSIONS = (
    ("Device x Channel", "concat(device, ' x ', channel)"),
    ("User Type", "CAST(is_new_user AS STRING)"),
    ("City Tier", "CAST(city_tier AS STRING)"),
    ("User Segment", "segment"),
    ("Product Category", "top_category"),
)
# Dimensions of the heterogeneous-effect check.
HTE_DIMENSIONS = (
    ("Channel", "channel"),
    ("User Type", "CAST(is_new_user AS STRING)"),
    ("City Tier", "CAST(city_tier AS STRING)"),
)
# Days of visits that each arm of the follow-up test gets: half of its 14 days.
FOLLOWUP_ARM_DAYS = 7
# Normal quantiles of 0.975 and 0.8 added: a two-sided test at 5 % with 80 % power.
DETECTION_Z = 2.801585


def expand_segments(df: DataFrame, dims: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per input row and dimension with a non-null value."""
    structs = [F.struct(F.lit(name).alias("dimension"), as_column(expr).cast("string").alias("segment")) for name, expr in dims]
    return df.select(*keep, F.inline(F.array(*structs))).where(F.col("segment").isNotNull())


def segment_sizes(master: DataFrame, dims=DEEP_DIVE_DIMENSIONS) -> DataFrame:
    """Sessions per dimension value, with the pooled median of those counts as threshold."""
    sizes = expand_segments(master, dims, []).groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions")
    )
    threshold = percentiles(sizes, "sessions", {"threshold": 0.5}).select("threshold")
    return with_scalars(sizes, threshold)


def segment_deep_dive(master: DataFrame, dims=DEEP_DIVE_DIMENSIONS) -> DataFrame:
    """Conversion and revenue-per-session tests of B against A in every segment
    at least as large as the threshold, with two or more arm labels and a
    varying conversion flag.  The revenue test needs varying revenue too."""
    keep = ["variant", "variant_label", "has_purchase", "net_amount"]
    long = expand_segments(master, dims, keep)
    extra = {
        "sessions": F.count(F.lit(1)),
        "_lab_min": F.min("variant_label"),
        "_lab_max": F.max("variant_label"),
        "_hp_min": F.min("has_purchase"),
        "_hp_max": F.max("has_purchase"),
        "_net_min": F.min("net_amount"),
        "_net_max": F.max("net_amount"),
    }
    metrics = (("cvr", F.col("has_purchase"), RATE), ("rpes", F.col("net_amount"), CONTINUOUS))
    tested = arm_test(arm_stats(long, metrics, ["dimension", "segment"], extra=extra))
    wide = tested.groupBy("dimension", "segment").agg(
        F.first("sessions").alias("sessions"),
        F.first("_lab_min").alias("_lab_min"), F.first("_lab_max").alias("_lab_max"),
        F.first("_hp_min").alias("_hp_min"), F.first("_hp_max").alias("_hp_max"),
        F.first("_net_min").alias("_net_min"), F.first("_net_max").alias("_net_max"),
        *[
            F.max(F.when(F.col("metric") == m, F.col(c))).alias(f"{m}_{c}")
            for m in ("cvr", "rpes") for c in ("n_a", "n_b", "lift")
        ],
        *[F.max(F.when(F.col("metric") == m, F.col("significant"))).alias(f"{m}_significant") for m in ("cvr", "rpes")],
    )
    # The aggregate holds every segment, so its sizes give the same pooled
    # threshold as segment_sizes without another pass over the sessions.
    threshold = percentiles(wide, "sessions", {"threshold": 0.5}).select("threshold")
    kept = with_scalars(wide, threshold).where(
        (F.col("sessions") >= F.col("threshold"))
        & (F.col("_lab_min") != F.col("_lab_max"))
        & (F.col("_hp_min") != F.col("_hp_max"))
    )
    net_varies = F.coalesce(F.col("_net_min") != F.col("_net_max"), F.lit(False))
    return kept.select(
        "dimension",
        "segment",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("cvr_n_a").cast("bigint").alias("n_a"),
        F.col("cvr_n_b").cast("bigint").alias("n_b"),
        F.col("cvr_lift").alias("cvr_lift"),
        F.col("cvr_significant").alias("cvr_significant"),
        F.when(net_varies, F.col("rpes_lift")).alias("rpes_lift"),
        F.when(net_varies, F.col("rpes_significant")).alias("rpes_significant"),
    )


def top_segments(deep_dive: DataFrame, k: int = 3) -> DataFrame:
    """The k segments with the highest conversion lift and the k with the highest
    revenue lift; ties by dimension, then segment."""
    from pyspark.sql import Window

    long = deep_dive.select(
        "dimension",
        "segment",
        F.inline(
            F.array(
                F.struct(F.lit("cvr").alias("metric"), F.col("cvr_lift").alias("lift")),
                F.struct(F.lit("rpes").alias("metric"), F.col("rpes_lift").alias("lift")),
            )
        ),
    ).where(F.col("lift").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("lift").desc(), "dimension", "segment")
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("metric", F.col("rank").cast("int"), "dimension", "segment", "lift")
    )


def hte_lift(master: DataFrame, dims=HTE_DIMENSIONS, min_b: int = MIN_ARM_SIZE) -> DataFrame:
    """Conversion lift and verdict of B over A per segment with at least ``min_b``
    B sessions."""
    long = expand_segments(master, dims, ["variant", "has_purchase"])
    extra = {"_b_rows": F.count_if(F.col("variant") == ARM_B)}
    tested = arm_test(arm_stats(long, (("cvr", F.col("has_purchase"), RATE),), ["dimension", "segment"], extra=extra))
    return tested.where(F.col("_b_rows") >= min_b).select(
        "dimension",
        "segment",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "lift",
        "p_value",
        "significant",
    )


def followup_test_plan(master: DataFrame, dims=HTE_DIMENSIONS, arm_days: float = FOLLOWUP_ARM_DAYS) -> DataFrame:
    """Per segment, and for all visits together: the visits that each arm of a follow-up
    test would get at present traffic, the conversion of arm A, the lift of B seen
    so far and the smallest lift that the test could detect.

    Traffic is a segment's visits over the days from the first to the last visit of
    all segments, both included."""
    rows = master.where(F.col("variant").isin(ARM_A, ARM_B) & F.col("start_ts").isNotNull())
    mean = lambda arm: F.avg(F.when(F.col("variant") == arm, F.col("has_purchase")))
    sizes = expand_segments(rows, (("All", "'all'"), *dims), ["variant", "has_purchase"]).groupBy("dimension", "segment").agg(
        F.count("*").alias("sessions"), mean(ARM_A).alias("base_cvr"), mean(ARM_B).alias("cvr_b")
    )
    days = rows.agg((F.date_diff(F.max("start_ts"), F.min("start_ts")) + 1).alias("days"))
    base = F.col("base_cvr")
    plan = with_scalars(sizes, days).withColumn("sessions_per_arm", F.lit(float(arm_days)) * F.col("sessions") / F.col("days"))
    detectable = F.try_divide(F.lit(DETECTION_Z) * F.sqrt(2 * base * (1 - base) / F.col("sessions_per_arm")), base)
    return plan.select("dimension", "segment", "sessions_per_arm", "base_cvr", relative_lift(base, F.col("cvr_b")).alias("observed_lift"), detectable.alias("detectable_lift"))


def best_worst_segment(hte: DataFrame) -> DataFrame:
    """The segment with the largest and the one with the smallest lift; ties go to
    the first by dimension, then segment."""
    payload = F.struct("dimension", "segment", "lift", "significant")
    agg = hte.agg(
        F.min_by(payload, F.struct(-F.col("lift"), F.col("dimension"), F.col("segment"))).alias("best"),
        F.min_by(payload, F.struct(F.col("lift"), F.col("dimension"), F.col("segment"))).alias("worst"),
    ).where(F.col("best").isNotNull())
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("best").alias("position"), *[F.col(f"best.{c}").alias(c) for c in ("dimension", "segment", "lift", "significant")]),
                F.struct(F.lit("worst").alias("position"), *[F.col(f"worst.{c}").alias(c) for c in ("dimension", "segment", "lift", "significant")]),
            )
        )
    )
