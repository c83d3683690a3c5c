"""A/B experiment statistics as grouped aggregates.

One aggregate yields, for every metric and group, each arm's count, sum,
mean, sample variance and range; each test is then a column expression over
those rows.  Raw values never leave the executors, and adding metrics or
segments adds columns or groups to the same pass rather than more scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import as_column
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.functions.stats import (
    Z_975,
    chi2_1df_upper,
    normal_two_sided_p,
    t_quantile_975,
    t_two_sided_p,
)

ARM_A, ARM_B = "a", "b"
MIN_ARM_SIZE = 30
ALPHA = 0.05
SRM_ALPHA = 0.01
RATE, CONTINUOUS = "rate", "continuous"

# Metrics of the per-arm summary table, in report order.
SUMMARY_METRICS = (
    "has_add_to_cart", "has_begin_checkout", "has_payment_attempt", "has_purchase",
    "net_amount", "gross_amount", "time_to_checkout_sec", "time_to_purchase_sec",
)

# The three headline tests: name, value expression (SQL), kind.
SCORECARD_METRICS = (
    ("Session CVR", "has_purchase", RATE),
    ("Revenue Per Session (RPES)", "net_amount", CONTINUOUS),
    ("Checkout-to-Purchase", "CASE WHEN has_begin_checkout = 1 THEN has_purchase END", RATE),
)


def _arm_value(value: Column, arm: str, variant: str) -> Column:
    return F.when(F.col(variant) == arm, value.cast("double"))


def arm_stats(
    df: DataFrame,
    metrics: Sequence[tuple[str, Column, str]],
    by: Sequence[str] = (),
    variant: str = "variant",
    arms: tuple[str, str] = (ARM_A, ARM_B),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group and metric, each arm's n, sum, mean, sample variance, min and max
    over non-null values: one aggregate for all metrics, reshaped to one row
    per metric.  ``extra`` aggregates (name -> aggregate) ride along in the same pass and
    are repeated on every metric row of their group."""
    by = list(by)
    extra = dict(extra or {})
    extra_names = list(extra)
    aggs = [agg.alias(name) for name, agg in extra.items()]
    for i, (_, value, _) in enumerate(metrics):
        for tag, arm in zip(("a", "b"), arms):
            x = _arm_value(as_column(value), arm, variant)
            aggs += [
                F.count(x).alias(f"m{i}_n_{tag}"),
                F.sum(x).alias(f"m{i}_s_{tag}"),
                F.avg(x).alias(f"m{i}_mean_{tag}"),
                F.var_samp(x).alias(f"m{i}_var_{tag}"),
                F.min(x).alias(f"m{i}_min_{tag}"),
                F.max(x).alias(f"m{i}_max_{tag}"),
            ]
    wide = df.groupBy(*by).agg(*aggs)
    fields = ("n", "s", "mean", "var", "min", "max")
    rows = [
        F.struct(
            F.lit(i).alias("metric_idx"),
            F.lit(name).alias("metric"),
            F.lit(kind).alias("kind"),
            *[F.col(f"m{i}_{f}_{t}").alias(f"{f}_{t}") for f in fields for t in ("a", "b")],
        )
        for i, (name, _, kind) in enumerate(metrics)
    ]
    return wide.select(*by, *extra_names, F.inline(F.array(*rows)))


def relative_lift(mean_a: Column, mean_b: Column) -> Column:
    """(mean_b - mean_a) / mean_a; 0 when mean_a is 0; null when either is null."""
    return F.when(mean_a == 0, F.when(mean_b.isNotNull(), F.lit(0.0))).otherwise(
        F.try_divide(mean_b - mean_a, mean_a)
    )


def arm_test(stats: DataFrame, min_n: int = MIN_ARM_SIZE, alpha: float = ALPHA) -> DataFrame:
    """Add lift, p_value, ci_b_low, ci_b_high and significant to ``arm_stats`` rows.

    Guards, first match wins: an arm under ``min_n`` values gives lift 0, p 1,
    interval (0, 0), 'No (Low Volume)'; a rate where either arm has no success
    gives p 1, interval (mean_b, mean_b), 'No (No Successes)'; a continuous
    metric whose B values do not vary gives the same with 'No (No Variance)'.
    Otherwise rates take a pooled two-sided z-test and a clipped Wald interval
    of B's rate; continuous metrics a two-sided Welch t-test and a t interval
    of B's mean.  A p-value that is undefined (both arms always succeed) is
    null and not significant.
    """
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    ma, mb = F.col("mean_a"), F.col("mean_b")
    va, vb = F.col("var_a"), F.col("var_b")
    is_rate = F.col("kind") == RATE
    low_volume = (F.col("n_a") < min_n) | (F.col("n_b") < min_n)
    no_success = is_rate & ((F.col("s_a") == 0) | (F.col("s_b") == 0))
    no_variance = ~is_rate & (vb.isNull() | (vb == 0) | (F.col("min_b") == F.col("max_b")))

    pooled = (F.col("s_a") + F.col("s_b")) / (na + nb)
    se_z = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    z = F.try_divide(ma - mb, se_z)
    p_rate = normal_two_sided_p(z)
    half_rate = F.lit(Z_975) * F.sqrt(mb * (F.lit(1.0) - mb) / nb)

    ua, ub = va / na, vb / nb
    t = F.try_divide(ma - mb, F.sqrt(ua + ub))
    dof = F.try_divide((ua + ub) * (ua + ub), ua * ua / (na - 1) + ub * ub / (nb - 1))
    p_cont = t_two_sided_p(t, dof)
    half_cont = t_quantile_975(nb - 1) * F.sqrt(ub)

    lift = relative_lift(ma, mb)
    p_value = (
        F.when(low_volume | no_success | no_variance, F.lit(1.0))
        .when(is_rate, p_rate)
        .otherwise(p_cont)
    )
    low = (
        F.when(low_volume, F.lit(0.0))
        .when(no_success | no_variance, mb)
        .when(is_rate, F.greatest(F.lit(0.0), mb - half_rate))
        .otherwise(mb - half_cont)
    )
    high = (
        F.when(low_volume, F.lit(0.0))
        .when(no_success | no_variance, mb)
        .when(is_rate, F.least(F.lit(1.0), mb + half_rate))
        .otherwise(mb + half_cont)
    )
    verdict = (
        F.when(low_volume, F.lit("No (Low Volume)"))
        .when(no_success, F.lit("No (No Successes)"))
        .when(no_variance, F.lit("No (No Variance)"))
        .when(p_value < alpha, F.lit("Yes"))
        .otherwise(F.lit("No"))
    )
    return stats.withColumns(
        {
            "lift": F.when(low_volume, F.lit(0.0)).otherwise(lift),
            "p_value": p_value,
            "ci_b_low": low,
            "ci_b_high": high,
            "significant": verdict,
        }
    )


def arm_summary(master: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS) -> DataFrame:
    """Per metric: each arm's count, mean and sample variance, and B's lift over A."""
    specs = [(m, F.col(m), CONTINUOUS) for m in metrics]
    s = arm_stats(master, specs)
    return s.select(
        "metric",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        "mean_a", "mean_b", "var_a", "var_b",
        relative_lift(F.col("mean_a"), F.col("mean_b")).alias("lift"),
    )


def srm_check(df: DataFrame, variant: str = "variant", alpha: float = SRM_ALPHA) -> DataFrame:
    """Sample ratio mismatch: chi-square of the two arms' session counts against
    an even split; an absent arm counts 0."""
    counts = df.agg(
        F.count_if(F.col(variant) == ARM_A).cast("bigint").alias("n_a"),
        F.count_if(F.col(variant) == ARM_B).cast("bigint").alias("n_b"),
    )
    diff = (F.col("n_a") - F.col("n_b")).cast("double")
    chi2 = F.try_divide(diff * diff, (F.col("n_a") + F.col("n_b")).cast("double"))
    p = chi2_1df_upper(chi2)
    return counts.select("n_a", "n_b", chi2.alias("chi2"), p.alias("p_value"), (p < alpha).alias("srm"))


def balance_crosstab(master: DataFrame) -> DataFrame:
    """Sessions of each arm per device and channel; null where a pair lacks an arm."""
    rows = master.where(F.col("variant").isin(ARM_A, ARM_B) & F.col("device").isNotNull() & F.col("channel").isNotNull())
    out = rows.groupBy("device", "channel").agg(
        F.count_if(F.col("variant") == ARM_A).alias("_a"), F.count_if(F.col("variant") == ARM_B).alias("_b")
    )
    return out.select(
        "device", "channel",
        F.when(F.col("_a") > 0, F.col("_a")).cast("bigint").alias("sessions_a"),
        F.when(F.col("_b") > 0, F.col("_b")).cast("bigint").alias("sessions_b"),
    )


def users_per_variant(sessions: DataFrame) -> DataFrame:
    """Distinct users (all guests are one user) and sessions per variant value."""
    return sessions.groupBy("variant").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
    )


def approx_users_per_variant(sessions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Sessions per variant, exact, and distinct users from a HyperLogLog++ sketch."""
    return sessions.groupBy("variant").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
    )


def ab_scorecard(master: DataFrame, metrics=SCORECARD_METRICS) -> DataFrame:
    """The headline tests with lift, p-value, B's interval, verdict and margin
    (half the interval; relative to B's mean for continuous metrics)."""
    tested = arm_test(arm_stats(master, metrics))
    half = (F.col("ci_b_high") - F.col("ci_b_low")) / F.lit(2.0)
    margin = F.when(F.col("kind") == RATE, half).otherwise(
        F.when(F.col("mean_b") <= 0, F.lit(0.0)).otherwise(F.try_divide(half, F.col("mean_b")))
    )
    return tested.select(
        "metric", "mean_a", "mean_b", "lift", "p_value", "ci_b_low", "ci_b_high", "significant",
        margin.alias("margin"),
    )


TIME_TESTS = (("Time To Checkout", "time_to_checkout_sec"), ("Time To Purchase", "time_to_purchase_sec"))


def time_to_step_test(master: DataFrame, tests=TIME_TESTS) -> DataFrame:
    """Median seconds per arm beside a Welch test of the means."""
    specs = [(name, F.col(col), CONTINUOUS) for name, col in tests]
    tested = arm_test(arm_stats(master, specs)).select("metric", "p_value", "significant")
    long = master.where(F.col("variant").isin(ARM_A, ARM_B)).select(
        "variant",
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(c).cast("double").alias("_v")) for n, c in tests])),
    )
    med = percentiles(long, "_v", {"median": 0.5}, ["metric", "variant"])
    wide = med.groupBy("metric").agg(
        F.max(F.when(F.col("variant") == ARM_A, F.col("median"))).alias("median_a"),
        F.max(F.when(F.col("variant") == ARM_B, F.col("median"))).alias("median_b"),
    )
    return tested.join(wide, "metric", "left").select("metric", "median_a", "median_b", "p_value", "significant")
