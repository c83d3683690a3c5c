"""Exact and approximate percentiles that never gather a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one hash
map and merges those maps in a single task per group, which breaks when one
group (an arm, a week) holds a third of a very large table.  ``percentiles``
gives the same linearly interpolated answer in two distributed passes:

1. per group, the count ``n`` and a bounded quantile sketch
   (``percentile_approx``) that brackets each needed order statistic between
   two data values ``lo`` and ``hi``;
2. per group, the count of values below ``lo`` and the distinct values inside
   ``[lo, hi]`` with their counts, from which the order statistics are read
   exactly.  Repeats add nothing to this slice; distinct values add at most
   ``2 * slack * n``, a fiftieth of a percent of the group.

Groups with fewer than ``sketch_accuracy`` values use their minimum and maximum
as the bracket, so the slice is the whole group and is bounded by that
accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import with_scalars

SKETCH_ACCURACY = 100_000
# Bracket half-width, as a fraction of the group, around each target rank.
# The sketch guarantees a rank error of at most n / accuracy; ten times that
# leaves a wide margin for merged sketches.
BRACKET_SLACK = 10.0 / SKETCH_ACCURACY
# Names of the columns that the computation adds beside those of the caller.
HELPER = "_percentile_"


def percentiles(
    df: DataFrame,
    value: str | Column,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    For each name -> p of ``probs``, the value at 0-based rank p*(n-1) over the
    non-null values of ``value`` in each group of ``by``; null is a group of its
    own.  Returns one row per group that has at least one non-null value: ``by``
    columns, ``n`` and one double column per name.
    """
    by = list(by)
    if clash := [c for c in by if c.startswith(HELPER)]:
        raise ValueError(f"group columns may not start with {HELPER}: {clash}")
    col = lambda name: F.col(HELPER + name)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*by, v.cast("double").alias(HELPER + "v")).where(col("v").isNotNull() & ~F.isnan(col("v")))
    slack = max(BRACKET_SLACK, 10.0 / accuracy)
    sketch_probs = [q for p in probs.values() for q in (max(0.0, p - slack), min(1.0, p + slack))]

    stats = vals.groupBy(*by).agg(
        F.count("*").alias(HELPER + "n"),
        F.min(col("v")).alias(HELPER + "min"),
        F.max(col("v")).alias(HELPER + "max"),
        F.percentile_approx(col("v"), sketch_probs, accuracy).alias(HELPER + "sketch"),
    )
    small = col("n") < F.lit(accuracy)
    brackets = [col("n")]
    for j, p in enumerate(probs.values()):
        rank = F.lit(p) * (col("n") - 1).cast("double")
        brackets += [
            F.when(small, col("min")).otherwise(col("sketch")[2 * j]).alias(f"{HELPER}lo{j}"),
            F.when(small, col("max")).otherwise(col("sketch")[2 * j + 1]).alias(f"{HELPER}hi{j}"),
            F.floor(rank).cast("long").alias(f"{HELPER}rank{j}"),
            (rank - F.floor(rank)).alias(f"{HELPER}part{j}"),
        ]

    # Equal values meet before they are gathered, so a value that fills half of
    # a group is one entry.
    distinct = vals.groupBy(*by, col("v")).agg(F.count("*").alias(HELPER + "c"))
    if by:
        keys = {c: f"{HELPER}by{i}" for i, c in enumerate(by)}
        ranges = stats.select(*[F.col(c).alias(k) for c, k in keys.items()], *brackets)
        joined = distinct.join(ranges, [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]).drop(*keys.values())
    else:
        joined = with_scalars(distinct, stats.select(*brackets))
    aggs = [F.first(col("n")).alias("n")]
    for j in range(len(probs)):
        lo, hi, held = col(f"lo{j}"), col(f"hi{j}"), F.struct(col("v").alias("v"), col("c").alias("c"))
        aggs += [
            F.first(col(f"rank{j}")).alias(f"{HELPER}rank{j}"),
            F.first(col(f"part{j}")).alias(f"{HELPER}part{j}"),
            F.coalesce(F.sum(F.when(col("v") < lo, col("c"))), F.lit(0)).alias(f"{HELPER}below{j}"),
            F.array_sort(F.collect_list(F.when(col("v").between(lo, hi), held))).alias(f"{HELPER}slice{j}"),
        ]
    picked = joined.groupBy(*by).agg(*aggs)

    out = [*[F.col(b) for b in by], F.col("n")]
    for j, name in enumerate(probs):
        at = f"{HELPER}rank{j} - {HELPER}below{j}"
        first = _at_rank(f"{HELPER}slice{j}", at)
        missed = F.expr(f"{at} < 0") | first.isNull()
        first = F.when(missed, F.raise_error(F.lit(f"the sketch missed the rank of {name}")).cast("double")).otherwise(first)
        second = F.coalesce(_at_rank(f"{HELPER}slice{j}", at + " + 1"), first)
        out.append((first + col(f"part{j}") * (second - first)).alias(name))
    return picked.select(*out)


def _at_rank(counts: str, rank: str) -> Column:
    """The value at a 0-based rank of a sorted array of values and their counts."""
    return F.expr(f"""
        aggregate({counts}, named_struct('seen', 0L, 'v', cast(null as double)),
            (a, x) -> named_struct('seen', a.seen + x.c, 'v', if(a.v is null and a.seen + x.c > {rank}, x.v, a.v)), a -> a.v)""")


def median(df: DataFrame, value: str | Column, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values when even)."""
    return percentiles(df, value, {name: 0.5}, by).drop("n")


def approx_percentiles(
    df: DataFrame,
    value: str | Column,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles from one bounded sketch per group.

    Each result is a data value whose rank is within n / accuracy of the exact
    rank.  One pass, bounded memory per group.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    names = list(probs)
    vals = df.select(*by, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    agg = vals.groupBy(*by).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [probs[n] for n in names], accuracy).alias("_q"),
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
