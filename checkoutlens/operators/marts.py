"""Session, order and user marts, and the wide session table.

Each mart aggregates before it joins, so every join is one-to-one or
many-to-one on its key: events are reduced to one row per visit, baskets to
one row per order, and orders to one row per visit or user before they meet
the table they enrich.  Hot keys (a crawler visit owning many events, the
shared ``guest`` user) are absorbed by partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import inline_scalars, sum0
from checkoutlens.functions.quantiles import percentiles
from checkoutlens.functions.text import normalize_string_columns
from checkoutlens.operators.cleaning import GUEST
from checkoutlens.sources.schemas import DIM_USERS, FACT_ORDERS, FACT_SESSIONS, conform

FUNNEL_STEPS = ("product_view", "add_to_cart", "begin_checkout", "payment_attempt", "purchase")
# Seconds-to-step columns of the session mart and the step each one times.
STEP_TIME_COLUMNS = {
    "time_to_cart_sec": "add_to_cart",
    "time_to_checkout_sec": "begin_checkout",
    "time_to_purchase_sec": "purchase",
    "time_to_payment_sec": "payment_attempt",
}
VALUE_BANDS = ("no_spend", "low", "medium", "high")


def step_events(raw_events: DataFrame) -> DataFrame:
    """Raw tracked actions reduced to what the session mart reads (visit,
    step, time), text normalized as cleaning does; exact copies are left in,
    since first and last times ignore them."""
    return normalize_string_columns(raw_events.select("session_id", "event_type", "event_ts"))


def session_step_times(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per visit with a timed action: first time of each step and time of the last action.

    One aggregate over the cleaned events: conditional minima for the steps
    and an overall maximum, so the events are scanned and shuffled once.
    """
    timed = events.where(F.col("event_ts").isNotNull())
    aggs = [
        F.min(F.when(F.col("event_type") == s, F.col("event_ts"))).alias(f"first_{s}_ts") for s in steps
    ]
    return timed.groupBy("session_id").agg(*aggs, F.max("event_ts").alias("last_event_ts"))


def merge_step_times(parts: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """``session_step_times`` of all actions from those of parts of them."""
    firsts = [f"first_{s}_ts" for s in steps]
    return parts.groupBy("session_id").agg(*[F.min(c).alias(c) for c in firsts], F.max("last_event_ts").alias("last_event_ts"))


def _seconds_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def session_revenue(capped_orders: DataFrame) -> DataFrame:
    """Capped amounts summed per visit (nulls ignored)."""
    return capped_orders.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        *[sum0(c).cast("double").alias(c) for c in ("net_amount", "gross_amount", "discount_amount")]
    )


def fact_sessions(sessions: DataFrame, events: DataFrame, capped_orders: DataFrame) -> DataFrame:
    """Session mart: one row per cleaned visit row with funnel flags, seconds to
    each step, duration and the visit's capped order amounts (0 without orders)."""
    return assemble_fact_sessions(sessions, session_step_times(events), session_revenue(capped_orders))


def assemble_fact_sessions(sessions: DataFrame, times: DataFrame, revenue: DataFrame) -> DataFrame:
    """The session mart from cleaned visits, per-visit step times (as
    ``session_step_times`` returns them) and per-visit capped revenue."""
    df = sessions.withColumnRenamed("session_start_ts", "start_ts").join(times, "session_id", "left")
    start = F.col("start_ts")
    secs = {
        col: _seconds_between(start, F.col(f"first_{step}_ts")) for col, step in STEP_TIME_COLUMNS.items()
    }
    flags = {f"has_{s}": F.col(f"first_{s}_ts").isNotNull().cast("int") for s in FUNNEL_STEPS}
    df = df.withColumns({**secs, **flags})
    last = _seconds_between(start, F.col("last_event_ts"))
    duration = F.greatest(last, F.col("time_to_cart_sec"), F.col("time_to_checkout_sec"), F.col("time_to_purchase_sec"))
    df = df.withColumn(
        "session_duration_sec",
        F.when(duration.isNull() | (duration < 0), F.lit(0.0)).otherwise(duration),
    )
    df = df.join(revenue, "session_id", "left").fillna(0.0, subset=["net_amount", "gross_amount", "discount_amount"])
    return conform(df, FACT_SESSIONS)


def basket_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product cost, category and rating; unknown products keep
    one line with nulls.  The catalogue does not grow with the data, so Spark
    may broadcast it when its measured size allows."""
    prod = products.select("product_id", "category", "cost", "rating")
    return items.join(prod, "product_id", "left")


def order_basket_summary(lines: DataFrame) -> DataFrame:
    """Per order with lines: units, distinct products, product cost and the plain
    mean rating of its joined lines."""
    cost = F.when(F.col("quantity").isNotNull() & F.col("cost").isNotNull(), F.col("quantity") * F.col("cost"))
    return lines.groupBy("order_id").agg(
        sum0("quantity").cast("bigint").alias("total_items"),
        F.count_distinct("product_id").cast("bigint").alias("distinct_products"),
        sum0(cost).cast("double").alias("total_product_cost"),
        F.avg("rating").alias("average_rating"),
    )


def _top_category_and_mix(lines: DataFrame) -> DataFrame:
    """Per order with at least one categorized line: top category and raw mix entries."""
    per_cat = (
        lines.where(F.col("category").isNotNull())
        .groupBy("order_id", "category")
        .agg(
            sum0(F.coalesce(F.col("quantity") * F.col("cost"), F.lit(0.0))).cast("double").alias("cat_cost"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    return per_cat.groupBy("order_id").agg(
        F.min_by("category", F.struct(-F.col("cat_cost"), F.col("category"))).alias("top_category"),
        F.collect_list(F.when(F.col("units") > 0, F.struct("category", "units"))).alias("_mix"),
    )


def _mix_json():
    return F.coalesce(F.to_json(F.map_from_entries(F.array_sort(F.col("_mix")))), F.lit("{}"))


def order_category_mix(lines: DataFrame) -> DataFrame:
    """Per order with lines: the category with the highest product cost (ties to
    the alphabetically first) and units per category as compact JSON with
    sorted keys and positive units only ('{}' when none)."""
    orders = lines.select("order_id").distinct()
    return orders.join(_top_category_and_mix(lines), "order_id", "left").select(
        "order_id", "top_category", _mix_json().alias("category_mix")
    )


def fact_orders(capped_orders: DataFrame, items: DataFrame, products: DataFrame, categories: bool = True) -> DataFrame:
    """Order mart: capped net amount, basket measures, margin proxy, top category
    and category mix.  Orders without lines keep their row with null basket
    columns.  Without ``categories`` the last two are left empty."""
    lines = basket_lines(items, products)
    basket = (
        order_basket_summary(lines)
        .join(_top_category_and_mix(lines if categories else lines.where("false")), "order_id", "left")
        .withColumn("category_mix", _mix_json())
    )
    df = capped_orders.join(basket, "order_id", "left")
    margin = F.col("net_amount") - F.col("total_product_cost") - F.col("shipping_amount")
    df = df.withColumn("margin_proxy", margin)
    return conform(df, FACT_ORDERS)


def user_order_totals(orders_mart: DataFrame) -> DataFrame:
    """Per user: order count, first and last order time and capped net revenue."""
    return orders_mart.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lifetime_orders"),
        F.min("order_ts").alias("first_order_date"),
        F.max("order_ts").alias("last_order_date"),
        F.sum("net_amount").alias("_net"),
    )


def user_value_bands(shoppers: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Per shopper row: lifetime capped net revenue truncated to whole rupees, and
    its band: no_spend at or below 0, else low / medium / high by the revenue
    tertiles of spending users (right-closed edges, lowest band on ties)."""
    totals = user_order_totals(orders_mart).select("user_id", "_net")
    users = shoppers.select("user_id").join(totals, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_net").cast("bigint"), F.lit(0).cast("bigint")).alias("total_net_revenue")
    )
    return assign_value_bands(users, "total_net_revenue")


def assign_value_bands(users: DataFrame, revenue: str) -> DataFrame:
    edges = percentiles(
        users.where(F.col(revenue) > 0), revenue, {"e1": 1.0 / 3.0, "e2": 2.0 / 3.0}
    ).select("e1", "e2")
    r = F.col(revenue)
    band = (
        F.when(r <= 0, F.lit("no_spend"))
        .when(r <= F.col("e1"), F.lit("low"))
        .when(r <= F.col("e2"), F.lit("medium"))
        .otherwise(F.lit("high"))
    )
    return inline_scalars(users, edges).withColumn("user_value_band", band).drop("e1", "e2")


def user_totals(shoppers: DataFrame, sessions_mart: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """Per shopper row: its attributes, lifetime sessions and orders, first and last
    order, repeat flag and ``total_net_revenue`` in whole rupees.  Guests have no row."""
    sess = sessions_mart.groupBy("user_id").agg(F.count(F.lit(1)).alias("lifetime_sessions"))
    orders = user_order_totals(orders_mart)
    df = shoppers.join(sess, "user_id", "left").join(orders, "user_id", "left")
    return df.withColumns(
        {
            "lifetime_sessions": F.coalesce(F.col("lifetime_sessions"), F.lit(0)).cast("bigint"),
            "lifetime_orders": F.coalesce(F.col("lifetime_orders"), F.lit(0)).cast("bigint"),
            "total_net_revenue": F.coalesce(F.col("_net").cast("bigint"), F.lit(0).cast("bigint")),
        }
    ).withColumn("repeat_rate_flag", (F.col("lifetime_orders") >= 2).cast("int"))


def dim_users(shoppers: DataFrame, sessions_mart: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """User dimension: ``user_totals`` with the value band."""
    return conform(assign_value_bands(user_totals(shoppers, sessions_mart, orders_mart), "total_net_revenue"), DIM_USERS)


VARIANT_LABELS = {"not-eligible": "Baseline", "a": "Variant A", "b": "Variant B"}


def variant_label(col="variant"):
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for value, label in VARIANT_LABELS.items():
        expr = (F.when(c == value, F.lit(label)) if expr is None else expr.when(c == value, F.lit(label)))
    return expr.otherwise(c)


def week_start(col="start_ts"):
    """The Monday that starts the calendar week of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


ORDER_COLUMNS = (
    "order_id", "order_ts", "payment_method", "total_items", "distinct_products",
    "average_rating", "top_category", "category_mix",
)


def bare_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders in the columns of the order mart, those of the basket null."""
    return orders.select(*[F.col(f.name) if f.name in orders.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields])


def session_orders(orders_mart: DataFrame) -> DataFrame:
    """One row per visit with orders: the first order's attributes by
    (order_ts, order_id), nulls last, and the sum of non-null margins.  Of an order
    listed twice with different payment methods, the first in the alphabet counts."""
    first_key = F.struct(
        F.col("order_ts").isNull().alias("_ts_null"),
        F.col("order_ts"),
        F.col("order_id").isNull().alias("_id_null"),
        F.col("order_id"),
        F.col("payment_method").isNull().alias("_method_null"),
        F.col("payment_method"),
    )
    payload = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (
        orders_mart.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min_by(payload, first_key).alias("_first"), F.sum("margin_proxy").alias("margin_proxy"))
        .select("session_id", *[F.col(f"_first.{c}").alias(c) for c in ORDER_COLUMNS], "margin_proxy")
    )


MASTER_COLUMNS = (
    list(FACT_SESSIONS.fieldNames())
    + ["signup_date", "segment", "city_tier", "preferred_device", "lifetime_sessions",
       "lifetime_orders", "first_order_date", "last_order_date", "repeat_rate_flag", "user_value_band",
       "order_id", "order_ts", "payment_method", "total_items", "distinct_products", "average_rating",
       "margin_proxy", "top_category", "category_mix", "variant_label", "week"]
)


# Tasks that share the visits of guests in a join by user.
GUEST_TASKS = 64


def attach_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """``sessions`` with the columns of their user's rows, null without one.  Guests
    share one id and a tenth of the visits, so their key is spread over tasks."""
    guest = F.col("user_id") == GUEST
    part = F.when(guest, F.pmod(F.hash("session_id"), F.lit(GUEST_TASKS))).otherwise(0)
    parts = F.explode(F.sequence(F.lit(0), F.when(guest, GUEST_TASKS - 1).otherwise(0)))
    joined = sessions.withColumn("_part", part).join(users.withColumn("_part", parts), ["user_id", "_part"], "left")
    return joined.drop("_part")


def repeat_listed(sessions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """``sessions`` with each row as often as its user is listed, once if it isn't:
    the rows of ``attach_users`` without its columns.  Few users are listed twice."""
    twice = shoppers.groupBy("user_id").agg(F.count("*").cast("int").alias("_listed")).where("_listed > 1")
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce("_listed", F.lit(1))))
    return attach_users(sessions, twice).withColumn("_copy", copies).drop("_copy", "_listed")


def with_labels(sessions: DataFrame) -> DataFrame:
    """``sessions`` with their arm label and the week they started in."""
    return sessions.withColumns({"variant_label": variant_label("variant"), "week": week_start("start_ts")})


def master_sessions(sessions_mart: DataFrame, users_mart: DataFrame, orders_mart: DataFrame) -> DataFrame:
    """The wide session table: sessions with their user's attributes, their first
    order's basket, summed margin, arm label and week.

    Orders are reduced to one row per visit first, so the session grain holds.
    """
    df = attach_users(sessions_mart, users_mart).join(session_orders(orders_mart), "session_id", "left")
    return with_labels(df).select(*MASTER_COLUMNS)
