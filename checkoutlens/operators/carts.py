"""Products that shoppers left in the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.operators.cleaning import GUEST


def abandoned_carts(shoppers: DataFrame, sessions: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registered shopper and product left in the cart: when it was last added, and
    whether a checkout was begun since.

    A product is left if its latest cart action, over all visits, adds it and
    nothing was bought since; any purchase or order empties the whole cart.
    Actions are reduced to the latest of a kind per visit before they meet the
    shoppers, so a visit of many actions is small by then."""
    known = shoppers.where(F.col("user_id") != GUEST).select("user_id").distinct()
    visits = sessions.select("session_id", "user_id").distinct().join(known, "user_id")
    kinds = ("add_to_cart", "remove_from_cart", "begin_checkout", "purchase")
    latest = events.where(F.col("event_type").isin(*kinds)).groupBy("session_id", "event_type", "product_id").agg(F.max("event_ts").alias("at"))
    acts = latest.where("at is not null").join(visits, "session_id")
    last = lambda kind: F.max(F.when(F.col("event_type") == kind, F.col("at")))

    placed = orders.where("order_ts is not null")
    bought = placed.select("user_id", F.col("order_ts").alias("at")).union(
        placed.groupBy("session_id").agg(F.max("order_ts").alias("at")).join(visits, "session_id").select("user_id", "at")
    )
    since = acts.select("user_id", "event_type", "at").unionByName(bought.withColumn("event_type", F.lit("purchase"))).groupBy("user_id").agg(
        last("purchase").alias("bought"), last("begin_checkout").alias("checkout")
    )
    products = acts.where("product_id is not null").groupBy("user_id", "product_id").agg(last("add_to_cart").alias("added_ts"), last("remove_from_cart").alias("removed"))
    after = lambda c: F.coalesce(F.col(c) >= F.col("added_ts"), F.lit(False))
    left = products.where(F.col("added_ts").isNotNull() & ~after("removed")).join(since, "user_id").where(~after("bought"))
    return left.select("user_id", "product_id", "added_ts", after("checkout").alias("checkout_begun"))
