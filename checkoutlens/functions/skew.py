"""Joins and running values that hold up when one key owns much of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys with more than one in this many rows are joined apart; there are fewer of them.
SHARE = 10_000


def join_uneven(rows: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` (a stored table) with ``small``, which has a few rows a key.

    Fewer than ``SHARE`` keys can each hold over one in ``SHARE`` of the rows.  Their
    rows of ``small`` are broadcast, so no task gets all rows of such a key."""
    hot = F.broadcast(rows.groupBy(key).count().where(F.col("count") > rows.count() / SHARE).select(key))
    common = rows.join(F.broadcast(small.join(hot, key, "left_semi")), key)
    return common.unionByName(rows.join(hot, key, "left_anti").join(small, key))


def attach_latest(rows: DataFrame, at: str, values: DataFrame, since: str, value: Column, key: str, unit: str = "week") -> DataFrame:
    """``rows`` with ``latest``: the greatest ``value`` among the ``values`` of their ``key`` whose
    time ``since`` is not after their own time ``at``; null where a side is missing.

    An as-of join without pairs: both sides are sorted together within a key and a
    ``unit`` of time, and only the greatest value so far passes from one unit to
    the next, so the rows of a busy key are spread over tasks."""
    cut = lambda c: F.date_trunc(unit, c)
    seen = values.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), value.alias("latest"), F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("_row")
    )
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(timed).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(None).cast(seen.schema["latest"].dataType).alias("latest"), F.struct("*").alias("_row"))
    both = seen.unionByName(asked).withColumn("_unit", cut(F.col("_at")))
    before = Window.partitionBy("_key").orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_unit").agg(F.max("latest").alias("latest")).withColumn("latest", F.max("latest").over(before))
    carried = carried.where("latest is not null").select("_key", F.col("_unit").alias("_at"), "latest", F.lit(None).cast(seen.schema["_row"].dataType).alias("_row"), "_unit")
    so_far = Window.partitionBy("_key", "_unit").orderBy("_at")
    found = both.unionByName(carried).withColumn("latest", F.max("latest").over(so_far)).where("_row is not null")
    rest = rows.where(~F.coalesce(timed, F.lit(False))).withColumn("latest", F.lit(None).cast(seen.schema["latest"].dataType))
    return found.select("_row.*", "latest").unionByName(rest)


def attach_next(rows: DataFrame, at: str, values: DataFrame, since: str, key: str, unit: str = "week") -> DataFrame:
    """``rows`` with ``next``: the earliest time ``since`` among the ``values`` of their ``key``
    that is later than their own time ``at``; null where there is none.

    With time running backwards this is the latest value before, less a microsecond
    because an equal time is not later."""
    mirrored = lambda c: f"timestamp_ntz'2000-01-01' + (timestamp_ntz'2000-01-01' - {c})"
    asked = rows.withColumn("_mirrored", F.expr(f"{mirrored(at)} - interval 1 microsecond"))
    known = values.select(key, F.expr(mirrored(since)).alias("_since"))
    found = attach_latest(asked, "_mirrored", known, "_since", F.col("_since"), key, unit)
    return found.withColumn("next", F.expr(mirrored("latest"))).drop("_mirrored", "latest")
