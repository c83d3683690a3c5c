"""The five-step checkout funnel: counts, step rates, drop-offs and timings.

Counts come from one aggregate of the session flags per arm label; every
later step (rates, windows, rankings) runs on that handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.operators.marts import FUNNEL_STEPS
from checkoutlens.operators.outliers import box_summary

# Display names of the funnel steps, in step order.
STEP_LABELS = ("Product View", "Add to Cart", "Checkout", "Payment", "Purchase")
# Seconds-from-start column of each step after the first.
STEP_TIMES = {
    2: "time_to_cart_sec",
    3: "time_to_checkout_sec",
    4: "time_to_payment_sec",
    5: "time_to_purchase_sec",
}
# Stages of the timing reports and their seconds-from-start columns.
TIMING_STAGES = (
    ("Add to Cart", "time_to_cart_sec"),
    ("Checkout", "time_to_checkout_sec"),
    ("Purchase", "time_to_purchase_sec"),
)



def funnel_counts(df: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Sessions reaching each step (sum of its flag) per group, one row per step."""
    by = list(by)
    wide = df.groupBy(*by).agg(*[F.sum(f"has_{s}").cast("bigint").alias(s) for s in FUNNEL_STEPS])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step_idx"), F.lit(s).alias("step"), F.col(s).alias("sessions"))
            for i, s in enumerate(FUNNEL_STEPS)
        ]
    )
    return wide.select(*by, F.inline(rows))


def funnel_dropoff(counts: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Step rate (100 * count / previous count, 0 when the previous is 0) and
    drop-off (100 - rate), both rounded to 2 decimals; step 1 is 100 and 0."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy("step_idx")
    rate = F.coalesce(safe_div(F.col("sessions") * 100.0, F.col("_prev")), F.lit(0.0))
    first = F.col("step_idx") == 1
    return counts.withColumn("_prev", F.lag("sessions").over(w)).select(
        *by, "step_idx", "step", "sessions",
        F.when(first, F.lit(100.0)).otherwise(F.round(rate, 2)).alias("step_rate_pct"),
        F.when(first, F.lit(0.0)).otherwise(F.round(100.0 - rate, 2)).alias("drop_off_pct"),
    )


def funnel_pct_of_first(counts: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Each step as a percentage of the group's first step; null when that is 0."""
    by = list(by)
    first = F.first("sessions").over(Window.partitionBy(*by).orderBy("step_idx"))
    return counts.select(
        *by, "step_idx", "step", "sessions", safe_div(F.col("sessions") * 100.0, first).alias("pct_of_first")
    )


def worst_step(dropoff: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Per group, the step with the largest rounded drop-off; the earliest wins ties."""
    by = list(by)
    labels = F.element_at(F.array(*[F.lit(x) for x in STEP_LABELS]), F.col("step_idx"))
    best = F.min_by(F.struct("step", labels.alias("step_label"), F.col("drop_off_pct")),
                    F.struct(-F.col("drop_off_pct"), F.col("step_idx")))
    return dropoff.groupBy(*by).agg(best.alias("_w")).select(
        *by, "_w.step", "_w.step_label", F.col("_w.drop_off_pct").alias("max_drop_off_pct")
    )


def _transition_names():
    return {i: f"{STEP_LABELS[i - 2]} -> {STEP_LABELS[i - 1]}" for i in range(2, 6)}


def dropoff_comparison(master: DataFrame, label_a: str = "Variant A", label_b: str = "Variant B") -> DataFrame:
    """For each transition: unrounded drop-off of A and B, A minus B in points,
    and B's median seconds to the step over sessions that reached it."""
    counts = funnel_counts(master.where(F.col("variant_label").isin(label_a, label_b)))
    w = Window.partitionBy("variant_label").orderBy("step_idx")
    drop = counts.withColumn(
        "_drop", 100.0 * (F.lit(1.0) - safe_div(F.col("sessions"), F.lag("sessions").over(w)))
    )
    wide = drop.where(F.col("step_idx") >= 2).groupBy("step_idx").agg(
        F.max(F.when(F.col("variant_label") == label_a, F.col("_drop"))).alias("drop_off_a_pct"),
        F.max(F.when(F.col("variant_label") == label_b, F.col("_drop"))).alias("drop_off_b_pct"),
    )
    b_rows = master.where(F.col("variant_label") == label_b)
    long = b_rows.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("step_idx"),
                        F.when(F.col(f"has_{FUNNEL_STEPS[i - 1]}") == 1, F.col(c)).cast("double").alias("_v"),
                    )
                    for i, c in STEP_TIMES.items()
                ]
            )
        )
    )
    med = percentiles(long, "_v", {"median_time_b_sec": 0.5}, ["step_idx"]).drop("n")
    names = F.create_map(*[x for i, n in _transition_names().items() for x in (F.lit(i), F.lit(n))])
    spark = master.sparkSession
    steps = spark.range(2, 6).select(F.col("id").cast("int").alias("step_idx"))
    return (
        steps.join(wide, "step_idx", "left")
        .join(med, "step_idx", "left")
        .select(
            "step_idx",
            names[F.col("step_idx")].alias("transition"),
            "drop_off_a_pct",
            "drop_off_b_pct",
            (F.col("drop_off_a_pct") - F.col("drop_off_b_pct")).alias("improvement_pts"),
            "median_time_b_sec",
        )
    )


def top_leaks(comparison: DataFrame, k: int = 2) -> DataFrame:
    """The k transitions with the largest B drop-off (numbers, nulls last, lower step first)."""
    w = Window.orderBy(F.col("drop_off_b_pct").desc_nulls_last(), "step_idx")
    return (
        comparison.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), "step_idx", "transition", "drop_off_b_pct", "improvement_pts", "median_time_b_sec")
    )


def _timing_long(df: DataFrame, by: Sequence[str], positive_only: bool) -> DataFrame:
    structs = []
    for stage, col in TIMING_STAGES:
        v = F.col(col).cast("double")
        if positive_only:
            v = F.when(v > 0, v)
        structs.append(F.struct(F.lit(stage).alias("stage"), v.alias("_value")))
    return df.select(*by, F.inline(F.array(*structs)))


def median_time_to_step(master: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Median seconds from start to cart, checkout and purchase per group and stage;
    null when a stage has no timed session."""
    by = list(by)
    long = _timing_long(master, by, positive_only=False)
    keys = long.select(*by, "stage").distinct()
    med = percentiles(long, "_value", {"median_sec": 0.5}, [*by, "stage"]).drop("n")
    return keys.join(med, [*by, "stage"], "left").select(*by, "stage", "median_sec")


def time_to_step_distribution(master: DataFrame, by: Sequence[str] = ("variant_label",)) -> DataFrame:
    """Box-plot summary of positive seconds to each stage per group."""
    by = list(by)
    return box_summary(_timing_long(master, by, positive_only=True), [*by, "stage"])


def stage_durations(sessions: DataFrame, by: Sequence[str] = ("variant",)) -> DataFrame:
    """Median time to cart, then differences of medians between later steps."""
    by = list(by)
    cols = ("time_to_cart_sec", "time_to_checkout_sec", "time_to_purchase_sec")
    long = sessions.select(
        *by, F.inline(F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v")) for c in cols]))
    )
    med = percentiles(long, "_v", {"m": 0.5}, [*by, "_c"])
    wide = med.groupBy(*by).agg(*[F.max(F.when(F.col("_c") == c, F.col("m"))).alias(c) for c in cols])
    keys = sessions.select(*by).distinct()
    return keys.join(wide, by, "left").select(
        *by,
        F.col("time_to_cart_sec").alias("median_to_cart_sec"),
        (F.col("time_to_checkout_sec") - F.col("time_to_cart_sec")).alias("cart_to_checkout_sec"),
        (F.col("time_to_purchase_sec") - F.col("time_to_checkout_sec")).alias("checkout_to_purchase_sec"),
    )


def speed_penalty(sessions: DataFrame, arms=("a", "b")) -> DataFrame:
    """B's median seconds to purchase minus A's, and B over A minus one."""
    rows = sessions.where(F.col("variant").isin(*arms))
    med = percentiles(rows, "time_to_purchase_sec", {"m": 0.5}, ["variant"])
    wide = med.agg(
        F.max(F.when(F.col("variant") == arms[0], F.col("m"))).alias("median_a"),
        F.max(F.when(F.col("variant") == arms[1], F.col("m"))).alias("median_b"),
    )
    return wide.select(
        "median_a",
        "median_b",
        (F.col("median_b") - F.col("median_a")).alias("penalty_sec"),
        (safe_div(F.col("median_b"), F.col("median_a")) - 1.0).alias("penalty_pct"),
    )


def funnel_step_lift(sessions: DataFrame, arms=("a", "b")) -> DataFrame:
    """Per step: raw session counts of A and B and count_b / count_a - 1."""
    aggs = []
    for s in FUNNEL_STEPS:
        aggs += [
            F.sum(F.when(F.col("variant") == arms[0], F.col(f"has_{s}"))).alias(f"{s}_a"),
            F.sum(F.when(F.col("variant") == arms[1], F.col(f"has_{s}"))).alias(f"{s}_b"),
        ]
    wide = sessions.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step_idx"),
                F.lit(s).alias("step"),
                F.coalesce(F.col(f"{s}_a"), F.lit(0)).cast("bigint").alias("count_a"),
                F.coalesce(F.col(f"{s}_b"), F.lit(0)).cast("bigint").alias("count_b"),
            )
            for i, s in enumerate(FUNNEL_STEPS)
        ]
    )
    return wide.select(F.inline(rows)).withColumn(
        "count_lift", safe_div(F.col("count_b"), F.col("count_a")) - 1.0
    )
