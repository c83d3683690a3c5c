"""Weekly and whole-period KPIs, scorecards and segment conversion rates.

All totals of a grouping come from one aggregate; the rates are columns over
it, and the median time to purchase joins in from the distributed percentile
helper on the same grouping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkoutlens.functions.columns import as_column, safe_div, sum0
from checkoutlens.functions.quantiles import approx_percentiles, percentiles

LABELS = ("Baseline", "Variant A", "Variant B")

KPI_COLUMNS = (
    "total_sessions", "total_purchases", "total_carts", "total_checkouts", "total_payment_attempts",
    "gross_revenue", "net_revenue", "total_margin_proxy", "total_discount", "median_time",
    "total_users", "repeat_users", "ccr_pct", "cvr_pct", "rpes", "aov", "cart_to_checkout_pct",
    "payment_failure_pct", "gross_margin", "discount_rate_pct", "repeat_purchase_pct",
)

# Saved member filters of the dashboard's supporting-measures table.
DEFAULT_SLICE = {
    "channel": ("email", "organic", "paid_social", "referral", "search"),
    "city_tier": (1, 2, 3),
    "is_new_user": (0, 1),
    "segment": ("premium", "regular", "value"),
}


def kpi_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The twelve totals per group (``by`` non-empty), plus distinct repeat users
    for the scorecard."""
    by = list(by)
    sums = {
        "total_purchases": "has_purchase", "total_carts": "has_add_to_cart", "total_checkouts": "has_begin_checkout",
        "total_payment_attempts": "has_payment_attempt", "gross_revenue": "gross_amount", "net_revenue": "net_amount",
        "total_margin_proxy": "margin_proxy", "total_discount": "discount_amount", "repeat_users": "repeat_rate_flag",
    }
    kinds = {k: "double" if "amount" in c or "margin" in c else "bigint" for k, c in sums.items()}
    # One row per user first: users are then counted without a distinct pass.
    users = df.groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"), *[F.sum(c).alias(k) for k, c in sums.items()], F.max("repeat_rate_flag").alias("_repeats")
    )
    totals = users.groupBy(*by).agg(
        F.sum("total_sessions").cast("bigint").alias("total_sessions"),
        *[sum0(k).cast(kind).alias(k) for k, kind in kinds.items()],
        F.count("user_id").cast("bigint").alias("total_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("_repeats") == 1)).cast("bigint").alias("repeat_distinct_users"),
    )
    med = percentiles(df, "time_to_purchase_sec", {"median_time": 0.5}, by).drop("n")
    return totals.join(med, by, "left")


def kpi_rates(totals: DataFrame) -> DataFrame:
    """Add the ten rates; null on division by zero; percentages scaled by 100."""
    c = F.col
    return totals.withColumns(
        {
            "ccr_pct": 100.0 * safe_div(c("total_purchases"), c("total_checkouts")),
            "cvr_pct": 100.0 * safe_div(c("total_purchases"), c("total_sessions")),
            "rpes": safe_div(c("net_revenue"), c("total_sessions")),
            "aov": safe_div(c("net_revenue"), c("total_purchases")),
            "cart_to_checkout_pct": 100.0 * safe_div(c("total_checkouts"), c("total_carts")),
            "payment_failure_pct": 100.0 * safe_div(c("total_payment_attempts") - c("total_purchases"), c("total_payment_attempts")),
            "gross_margin": safe_div(c("total_margin_proxy"), c("net_revenue")),
            "discount_rate_pct": 100.0 * safe_div(c("total_discount"), c("gross_revenue")),
            "repeat_purchase_pct": 100.0 * safe_div(c("repeat_users"), c("total_users")),
        }
    )


def weekly_kpis(master: DataFrame) -> DataFrame:
    """Totals and rates per week and arm label; sessions without a week are left out."""
    rows = master.where(F.col("week").isNotNull())
    return kpi_rates(kpi_totals(rows, ["week", "variant_label"])).select("week", "variant_label", *KPI_COLUMNS)


def variant_kpis(master: DataFrame) -> DataFrame:
    """The same totals and rates over the whole period, one row per arm label."""
    return kpi_rates(kpi_totals(master, ["variant_label"])).select("variant_label", *KPI_COLUMNS)


# Measures of the supporting table, as SQL over the per-label totals and rates;
# a ratio is null when its denominator is 0.
SCORECARD_MEASURES = (
    ("AOV", "aov"),
    ("Funnel Efficiency", "try_divide(CAST(total_checkouts AS DOUBLE), CAST(total_carts AS DOUBLE))"),
    (
        "Payment Failure Rate",
        "try_divide(CAST(total_payment_attempts - total_purchases AS DOUBLE), CAST(total_payment_attempts AS DOUBLE))",
    ),
    ("Gross Margin", "gross_margin"),
    ("Discount Rate", "try_divide(CAST(total_discount AS DOUBLE), CAST(gross_revenue AS DOUBLE))"),
    ("Median Time to Purchase", "median_time"),
    ("Repeat Purchase Rate", "try_divide(CAST(repeat_distinct_users AS DOUBLE), CAST(total_users AS DOUBLE))"),
)


def kpi_scorecard(master: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Seven supporting measures as rows, one column per arm label, as fractions."""
    per_label = kpi_rates(kpi_totals(master, ["variant_label"]))
    long = per_label.select(
        "variant_label",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), F.lit(name).alias("measure"), as_column(expr).cast("double").alias("_v"))
                    for i, (name, expr) in enumerate(SCORECARD_MEASURES)
                ]
            )
        ),
    )
    cols = ["baseline", "variant_a", "variant_b"]
    wide = long.groupBy("_i", "measure").agg(
        *[F.max(F.when(F.col("variant_label") == lab, F.col("_v"))).alias(col) for lab, col in zip(labels, cols)]
    )
    spark = master.sparkSession
    measures = spark.createDataFrame(
        [(i, name) for i, (name, _) in enumerate(SCORECARD_MEASURES)], "_i int, measure string"
    )
    return measures.join(wide, ["_i", "measure"], "left").orderBy("_i").select("measure", *cols)


def slice_by(df: DataFrame, members: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows whose value is in every given member list; null is in no list."""
    cond = F.lit(True)
    for col, values in members.items():
        cond = cond & F.coalesce(F.col(col).isin(*values), F.lit(False))
    return df.where(cond)


def sliced_kpi_scorecard(master: DataFrame, members: Mapping[str, Sequence] = DEFAULT_SLICE) -> DataFrame:
    return kpi_scorecard(slice_by(master, members))


def ccr_lift_vs_previous_week(weekly: DataFrame) -> DataFrame:
    """Checkout completion rate per label and week and its lift over the label's
    previous reported week: (ccr - prev) / |prev|, null ccr read as 0, null when
    prev is 0 or null."""
    ccr = safe_div(F.col("total_purchases"), F.col("total_checkouts"))
    w = Window.partitionBy("variant_label").orderBy("week")
    df = weekly.select("variant_label", "week", ccr.alias("ccr")).withColumn("_prev", F.lag("ccr").over(w))
    lift = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None).cast("double")).otherwise(
        (F.coalesce(F.col("ccr"), F.lit(0.0)) - F.col("_prev")) / F.abs(F.col("_prev"))
    )
    return df.select("variant_label", "week", "ccr", lift.alias("ccr_lift"))


def repeat_purchase_rates(master: DataFrame) -> DataFrame:
    """Repeat rate per label counted per session (flags summed over rows) and per user."""
    agg = master.groupBy("variant_label").agg(
        F.count_distinct("user_id").cast("bigint").alias("total_users"),
        sum0("repeat_rate_flag").alias("_flags"),
        F.count_distinct(F.when(F.col("repeat_rate_flag") == 1, F.col("user_id"))).alias("_repeaters"),
    )
    return agg.select(
        "variant_label",
        "total_users",
        safe_div(F.col("_flags"), F.col("total_users")).alias("repeat_sessions_per_user"),
        safe_div(F.col("_repeaters"), F.col("total_users")).alias("repeat_user_rate"),
    )


def segment_cvr(master: DataFrame, dims: Sequence[str] = ("device", "channel")) -> DataFrame:
    """Conversion rate per value of each dimension and arm label; null values left out."""
    long = master.select(
        "variant_label",
        "has_purchase",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dims])),
    ).where(F.col("segment").isNotNull())
    return long.groupBy("dimension", "segment", "variant_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.avg("has_purchase").alias("cvr"),
    )


def payment_success_by_method(master: DataFrame) -> DataFrame:
    """Among sessions with a payment attempt, purchase rate by the order's method
    ('unknown' when the session has no order or no method) and arm label."""
    rows = master.where(F.col("has_payment_attempt") == 1).withColumn(
        "payment_method", F.coalesce(F.col("payment_method"), F.lit("unknown"))
    )
    return rows.groupBy("payment_method", "variant_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.avg("has_purchase").alias("success_rate"),
    )


def approx_weekly_median_time(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact sessions and an approximate median time to purchase per week and label."""
    rows = master.where(F.col("week").isNotNull())
    counts = rows.groupBy("week", "variant_label").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))
    med = approx_percentiles(rows, "time_to_purchase_sec", {"median_time": 0.5}, ["week", "variant_label"], accuracy)
    return counts.join(med.drop("n"), ["week", "variant_label"], "left").select("week", "variant_label", "sessions", "median_time")
