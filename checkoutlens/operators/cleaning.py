"""Cleaning of the raw shop tables.

Every table goes through the same steps, in this order: exact duplicate rows
are dropped (before any normalization, so rows that differ only in case or
spacing survive), then every string column -- ids included -- is trimmed of
Unicode white space and lower-cased.  Sessions and orders then get their
defaults: guest shoppers, unknown devices, the not-eligible arm, and web as
the device of every test-arm visit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import with_scalars
from checkoutlens.functions.text import normalize_string_columns

GUEST = "guest"
UNKNOWN_DEVICE = "unknown"
NOT_ELIGIBLE = "not-eligible"
TEST_ARMS = ("a", "b")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (nulls equal)."""
    return df.dropDuplicates()


def normalize(df: DataFrame) -> DataFrame:
    """Drop exact copies, then trim and lower-case every string column."""
    return normalize_string_columns(drop_exact_duplicates(df))


def clean_sessions(raw: DataFrame, arms: tuple[str, ...] = TEST_ARMS) -> DataFrame:
    """Visits: null user -> guest, null variant -> not-eligible; device is web
    for test-arm visits, and a remaining null device becomes unknown."""
    df = normalize(raw)
    variant = F.coalesce(F.col("variant"), F.lit(NOT_ELIGIBLE))
    device = F.when(variant.isin(*arms), F.lit("web")).otherwise(
        F.coalesce(F.col("device"), F.lit(UNKNOWN_DEVICE))
    )
    return df.withColumns(
        {
            "user_id": F.coalesce(F.col("user_id"), F.lit(GUEST)),
            "device": device,
            "variant": variant,
        }
    ).select(*raw.columns)


def clean_session_events(raw: DataFrame) -> DataFrame:
    """Tracked actions: copies dropped, ids and event types normalized."""
    return normalize(raw)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders: copies dropped, text normalized, null user -> guest."""
    return normalize(raw).withColumn("user_id", F.coalesce(F.col("user_id"), F.lit(GUEST)))


def clean_order_items(raw: DataFrame) -> DataFrame:
    return normalize(raw)


def clean_products(raw: DataFrame) -> DataFrame:
    return normalize(raw)


def clean_shoppers(raw: DataFrame) -> DataFrame:
    return normalize(raw)


def clean_campaigns(raw: DataFrame) -> DataFrame:
    return normalize(raw)


CLEANERS = {
    "web_sessions": clean_sessions,
    "session_events": clean_session_events,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "products": clean_products,
    "shoppers": clean_shoppers,
    "campaigns": clean_campaigns,
}


def clean_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every raw table present in ``raw``."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}


def table_profile(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: duplicates removed, rows, columns and null cells of a cleaned table."""
    null_cells = sum(
        (F.count_if(F.col(c).isNull()) for c in clean.columns), F.lit(0).cast("bigint")
    )
    clean_stats = clean.agg(F.count(F.lit(1)).alias("rows"), null_cells.alias("null_cells"))
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    return with_scalars(raw_rows, clean_stats).select(
        F.lit(name).alias("table"),
        (F.col("raw_rows") - F.col("rows")).alias("duplicates_removed"),
        F.col("rows"),
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        F.col("null_cells").cast("bigint").alias("null_cells"),
    )


def quality_profile(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: exact copies removed, and rows, columns and null cells left."""
    frames = [table_profile(name, raw[name], clean[name]) for name in raw]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
