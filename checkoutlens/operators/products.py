"""How often products are viewed, put in the cart and ordered, alone and together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkoutlens.functions.columns import safe_div, sum0, with_scalars

COUNTS = ("viewing_visits", "carting_visits", "ordering_visits", "units")
# Products of an order that one task pairs with all others of the order.
PAIRED_AT_ONCE = 500


def product_funnel(products: DataFrame, events: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product of any of the tables: its category, the visits that viewed, carted
    and ordered it, units sold and the rates between the steps.

    Actions and orders are first reduced to one row per product and visit, then
    all sources are added up together, so a product in great demand costs no
    more than its partial sums."""

    def part(df: DataFrame, **given) -> DataFrame:
        return df.select("product_id", *[F.coalesce(given.get(c, F.lit(0)), F.lit(0)).cast("bigint").alias(c) for c in COUNTS], given.get("category", F.lit(None).cast("string")).alias("category"))

    did = lambda kind: F.max(((F.col("event_type") == kind) & F.col("event_ts").isNotNull()).cast("int"))
    visits = events.where("product_id is not null").groupBy("product_id", "session_id").agg(did("product_view").alias("viewed"), did("add_to_cart").alias("carted"))
    lines = items.where("product_id is not null")
    placed = orders.where("session_id is not null").select("order_id", "session_id").distinct()
    bought = lines.select("order_id", "product_id").distinct().join(placed, "order_id").select("product_id", "session_id").distinct()
    parts = [
        part(products, category=F.col("category")),
        part(visits, viewing_visits=F.col("viewed"), carting_visits=F.col("carted")),
        part(bought, ordering_visits=F.lit(1)),
        part(lines, units=F.col("quantity")),
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy("product_id").agg(F.min("category").alias("category"), *[sum0(c).cast("bigint").alias(c) for c in COUNTS])
    return totals.select(
        "product_id", "category", *COUNTS, safe_div("carting_visits", "viewing_visits").alias("cart_rate"), safe_div("ordering_visits", "carting_visits").alias("order_rate")
    )


def order_products(items: DataFrame) -> DataFrame:
    """The different products of each order."""
    return items.where("order_id is not null").select("order_id", "product_id").distinct()


def products_bought_together(contents: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Per pair of products that share an order of ``contents`` (as ``order_products`` returns
    them): the orders with both and with each, and the lift over chance.

    The products of a large order are dealt into blocks, and each block meets the
    whole order in a task of its own, so a wholesale order does not hold one up."""
    held = contents.where("product_id is not null")
    large = held.groupBy("order_id").agg(F.ceil(F.count("*") / at_once).cast("int").alias("blocks")).where("blocks > 1")
    dealt = held.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "blocks").alias("block"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = a.join(b, ["order_id", "block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    sold = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    both = pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    both = with_scalars(both, contents.agg(F.count_distinct("order_id").alias("orders")))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", (F.col("orders_both").cast("double") * F.col("orders") / chance).alias("lift"))
