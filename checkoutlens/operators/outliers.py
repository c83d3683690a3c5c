"""Interquartile fences, outlier flags, capping and box-plot summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import inline_scalars
from checkoutlens.functions.quantiles import approx_percentiles, percentiles

AMOUNT_COLUMNS = ("net_amount", "gross_amount", "discount_amount")
IQR_K = 1.5


def _long_amounts(df: DataFrame, cols: Sequence[str], name: str = "amount") -> DataFrame:
    return df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("_value")) for c in cols])
        )
    )


def _fences_from_quartiles(q: DataFrame, k: float, key: str = "amount") -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        F.col(key),
        F.col("q1"),
        F.col("q3"),
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def iqr_fences(df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS, k: float = IQR_K) -> DataFrame:
    """One row per column: exact q1, q3, iqr and the fences q1 - k*iqr, q3 + k*iqr."""
    q = percentiles(_long_amounts(df, cols), "_value", {"q1": 0.25, "q3": 0.75}, by=["amount"])
    return _fences_from_quartiles(q, k)


def approx_iqr_fences(
    df: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS, k: float = IQR_K, accuracy: int = 10_000
) -> DataFrame:
    """Fences from approximate quartiles: one bounded sketch per column."""
    q = approx_percentiles(_long_amounts(df, cols), "_value", {"q1": 0.25, "q3": 0.75}, ["amount"], accuracy)
    return _fences_from_quartiles(q, k)


def _fence_row(fences: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The long fence table as one row: <col>_lo and <col>_hi per column."""
    aggs = []
    for c in cols:
        aggs += [
            F.max(F.when(F.col("amount") == c, F.col("lower_fence"))).alias(f"{c}_lo"),
            F.max(F.when(F.col("amount") == c, F.col("upper_fence"))).alias(f"{c}_hi"),
        ]
    return fences.agg(*aggs)


def flag_and_cap(
    df: DataFrame, fences: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Add ``is_outlier`` (any column strictly outside its fences before capping;
    nulls never count), then clip each column into its own fences.  Every row
    is kept and a null amount stays null."""
    row = _fence_row(fences, cols)
    joined = inline_scalars(df, row)
    outside = [
        (F.col(c) < F.col(f"{c}_lo")) | (F.col(c) > F.col(f"{c}_hi")) for c in cols
    ]
    flag = F.lit(False)
    for o in outside:
        flag = flag | F.coalesce(o, F.lit(False))
    capped = {
        c: F.when(F.col(c) < F.col(f"{c}_lo"), F.col(f"{c}_lo"))
        .when(F.col(c) > F.col(f"{c}_hi"), F.col(f"{c}_hi"))
        .otherwise(F.col(c))
        for c in cols
    }
    out = joined.withColumn("is_outlier", flag).withColumns(capped)
    return out.select(*df.columns, "is_outlier")


def cap_order_outliers(orders: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS, k: float = IQR_K) -> DataFrame:
    """Clean orders with ``is_outlier`` and amounts capped at exact IQR fences."""
    return flag_and_cap(orders, iqr_fences(orders, cols, k), cols)


def box_summary(long: DataFrame, by: Sequence[str], value: str = "_value", k: float = IQR_K) -> DataFrame:
    """Box-plot numbers per group: n, q1, median, q3, whiskers (extreme values
    within k*IQR of the quartiles) and the count of values beyond them."""
    by = list(by)
    q = percentiles(long, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lf": F.col("q1") - F.lit(k) * iqr, "_uf": F.col("q3") + F.lit(k) * iqr})
    v = F.col(value)
    vals = long.where(v.isNotNull())
    tails = vals.join(F.broadcast(q.select(*by, "_lf", "_uf")), by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers"),
    )
    return q.join(tails, by).select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def capping_audit(before: DataFrame, after: DataFrame, cols: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Box summaries of the amounts before and after capping, one row per stage and column."""
    long = (
        _long_amounts(before, cols)
        .withColumn("stage", F.lit("before"))
        .unionByName(_long_amounts(after, cols).withColumn("stage", F.lit("after")))
    )
    return box_summary(long, ["stage", "amount"])
