"""References between the cleaned tables that name nothing or too much."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import sum0
from checkoutlens.operators.cleaning import GUEST

# Referring table, its column, and the table with a column of the same name.
REFERENCES = (
    ("web_sessions", "user_id", "shoppers"), ("web_sessions", "campaign_id", "campaigns"),
    ("session_events", "session_id", "web_sessions"), ("session_events", "product_id", "products"),
    ("shop_orders", "session_id", "web_sessions"), ("shop_orders", "user_id", "shoppers"),
    ("order_items", "order_id", "shop_orders"), ("order_items", "product_id", "products"),
)
# Most keys that are sent to every task.
BROADCAST_KEYS = 200_000
_NAMES = ("table", "column_name", "target")


def reference_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference and value, the rows that refer to it and the rows it names
    (``found``).  A missing key has a null value."""

    def one(table: str, column: str, target: str) -> DataFrame:
        value = F.when(F.lit(column != "user_id") | (F.col(column) != GUEST), F.col(column))
        used = tables[table].groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
        named = tables[target].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("found"))
        names = [F.lit(v).alias(name) for name, v in zip(_NAMES, (table, column, target))]
        return used.join(named, "value", "left").select(*names, "value", "rows", F.coalesce("found", F.lit(0)).alias("found"))

    return reduce(DataFrame.unionByName, [one(*r) for r in REFERENCES])


def relationship_audit(values: DataFrame) -> DataFrame:
    """Per reference: rows, and those whose key is missing, names nothing, or names
    several rows and would multiply in a join.  ``values`` is from ``reference_values``."""
    known = F.col("value").isNotNull()
    rows = lambda condition: sum0(F.when(condition, F.col("rows"))).cast("bigint")
    found = values.groupBy(*_NAMES).agg(
        rows(F.lit(True)).alias("rows"), rows(~known).alias("missing"), rows(known & (F.col("found") == 0)).alias("unmatched"),
        F.count_if(known & (F.col("found") == 0)).alias("unmatched_values"), rows(known & (F.col("found") > 1)).alias("ambiguous"),
    )
    listed = values.sparkSession.createDataFrame(REFERENCES, "table string, column_name string, target string")
    return listed.join(found, list(_NAMES), "left").fillna(0)


def unmatched_rows(tables: Mapping[str, DataFrame], values: DataFrame) -> DataFrame:
    """The rows whose key names nothing, as JSON, with the reference that failed."""
    lost = values.where("value is not null and found = 0")
    # Mostly few keys are lost, and the tables need not be shuffled to find their rows.
    join = "broadcast" if lost.count() <= BROADCAST_KEYS else "merge"

    def one(table: str, column: str, target: str) -> DataFrame:
        keys = lost.where((F.col("table") == table) & (F.col("column_name") == column)).select(F.col("value").alias(column))
        names = [F.lit(v).alias(name) for name, v in zip(_NAMES, (table, column, target))]
        return tables[table].join(keys.hint(join), column, "left_semi").select(*names, F.to_json(F.struct("*")).alias("row"))

    return reduce(DataFrame.unionByName, [one(*r) for r in REFERENCES])
