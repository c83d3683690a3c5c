"""Raw tables -> cleaned tables -> capped orders -> marts -> wide session table.

``ShopPipeline`` builds each stage lazily once and hands the same DataFrame to
every consumer.  ``materialize`` cuts the lineage of a stage that later
stages read more than once (capped orders, the three marts, the wide session
table) by writing it as Parquet under the session's checkpoint folder; later
scans read only the columns they need, and a lost executor costs a re-read of
the written stage instead of a recompute from the raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from checkoutlens.operators import cleaning, marts, outliers
from checkoutlens.sources.raw import read_raw_tables
from checkoutlens.sources.stages import materialize
from checkoutlens.sources.schemas import DIM_USERS, FACT_SESSIONS, RAW_TABLES

# Columns of the wide session table by the tables that they come from.
AMOUNTS = {"net_amount", "gross_amount", "discount_amount"}
STEP_COLUMNS = {c for c in FACT_SESSIONS.fieldNames() if c.startswith(("has_", "time_to_"))} | {"session_duration_sec"}
ORDER_DETAILS = {"order_id", "order_ts", "payment_method"}
BASKET_COLUMNS = (set(marts.ORDER_COLUMNS) - ORDER_DETAILS) | {"margin_proxy"}
USER_COLUMNS = set(DIM_USERS.fieldNames()) - {"user_id"}


class ShopPipeline:
    """Lazily built stages of the shop data for one folder of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize_master: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize_master = materialize_master

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.data_dir, RAW_TABLES)

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        return cleaning.clean_tables(self.raw)

    @cached_property
    def fences(self) -> DataFrame:
        return outliers.iqr_fences(self.clean["shop_orders"])

    @cached_property
    def capped_orders(self) -> DataFrame:
        return self._stage(outliers.flag_and_cap(self.clean["shop_orders"], self.fences), "capped-orders")

    @cached_property
    def fact_sessions(self) -> DataFrame:
        df = marts.fact_sessions(self.clean["web_sessions"], self.mart_events, self.capped_orders)
        return self._stage(df, "fact-sessions")

    @cached_property
    def mart_events(self) -> DataFrame:
        """The actions the session mart reads: the three columns it needs, text
        normalized.  Exact copies are kept: the mart takes only first and last
        times from them, which copies cannot change, so the largest table is
        never shuffled just to drop them."""
        return marts.step_events(self.raw["session_events"])

    @cached_property
    def fact_orders(self) -> DataFrame:
        df = marts.fact_orders(self.capped_orders, self.clean["order_items"], self.clean["products"])
        return self._stage(df, "fact-orders")

    @cached_property
    def dim_users(self) -> DataFrame:
        return self._stage(marts.dim_users(self.clean["shoppers"], self.fact_sessions, self.fact_orders), "dim-users")

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """A mart read by several later stages is written once, so the
        percentile passes beneath it (fences, value bands) run once."""
        return materialize(df, name) if self.materialize_master else df

    @cached_property
    def master(self) -> DataFrame:
        df = marts.master_sessions(self.fact_sessions, self.dim_users, self.fact_orders)
        return materialize(df, "master-sessions") if self.materialize_master else df

    def session_facts(self, *columns: str) -> DataFrame:
        """The session mart with ``columns`` only.  A table that none of them needs is
        left empty, and Spark drops the join with it."""
        needed = set(columns)
        events = self.mart_events if needed & STEP_COLUMNS else self.mart_events.where("false")
        orders = self.capped_orders if needed & AMOUNTS else self.clean["shop_orders"].where("false")
        return marts.fact_sessions(self.clean["web_sessions"], events, orders).select(*columns)

    def session_table(self, *columns: str) -> DataFrame:
        """The wide session table with ``columns`` only, built from no more than the
        tables that they come from."""
        needed = set(columns)
        facts = {"session_id", "user_id", "variant", "start_ts"} | (needed & set(FACT_SESSIONS.fieldNames()))
        df = self.session_facts(*sorted(facts))
        df = marts.attach_users(df, self._users(needed)) if needed & USER_COLUMNS else marts.repeat_listed(df, self.clean["shoppers"])
        if needed & BASKET_COLUMNS:
            categories = bool(needed & {"top_category", "category_mix"})
            orders = marts.fact_orders(self.capped_orders, self.clean["order_items"], self.clean["products"], categories)
            df = df.join(marts.session_orders(orders), "session_id", "left")
        elif needed & ORDER_DETAILS:
            df = df.join(marts.session_orders(marts.bare_orders(self.clean["shop_orders"])), "session_id", "left")
        return marts.with_labels(df).select(*columns)

    def _users(self, needed: set[str]) -> DataFrame:
        """The user dimension as far as the ``needed`` columns go."""
        if "user_value_band" in needed:
            users = self.dim_users
        else:
            visits, orders = self.clean["web_sessions"], self.clean["shop_orders"]
            users = marts.user_totals(
                self.clean["shoppers"], visits if "lifetime_sessions" in needed else visits.where("false"),
                orders if needed & {"lifetime_orders", "first_order_date", "last_order_date", "repeat_rate_flag"} else orders.where("false"),
            )
        return users.select("user_id", *sorted(needed & USER_COLUMNS))

    @cached_property
    def lines(self) -> DataFrame:
        return marts.basket_lines(self.clean["order_items"], self.clean["products"])
