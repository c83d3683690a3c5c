"""Declared schemas of the raw shop tables and of the three marts."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column types the tables use, by the names the column lists below give them.
_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _fields(columns: str) -> StructType:
    """A schema from "name type, name type, ..." with the types above; needs
    no Spark session, so the schemas exist as soon as the module is imported."""
    out = []
    for item in columns.split(","):
        name, type_name = item.split()
        out.append(StructField(name, _TYPES[type_name], True))
    return StructType(out)

RAW_SCHEMAS: dict[str, StructType] = {
    "web_sessions": _fields(
        "session_id string, user_id string, session_start_ts timestamp_ntz, device string, "
        "channel string, campaign_id string, is_new_user int, variant string, landing_page string"
    ),
    "session_events": _fields(
        "event_id bigint, session_id string, event_type string, event_ts timestamp_ntz, "
        "received_ts timestamp_ntz, product_id string"
    ),
    "shop_orders": _fields(
        "order_id string, session_id string, user_id string, order_ts timestamp_ntz, "
        "payment_method string, gross_amount double, discount_amount double, "
        "shipping_amount double, net_amount double"
    ),
    "order_items": _fields("order_id string, product_id string, quantity int"),
    "products": _fields(
        "product_id string, category string, cost double, rating double, title string"
    ),
    "shoppers": _fields(
        "user_id string, signup_date date, segment string, city_tier int, preferred_device string"
    ),
    "campaigns": _fields(
        "campaign_id string, campaign_name string, channel string, start_date date, "
        "end_date date, daily_budget double"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

FACT_SESSIONS = _fields(
    "session_id string, user_id string, start_ts timestamp_ntz, device string, channel string, "
    "campaign_id string, is_new_user int, variant string, has_product_view int, "
    "has_add_to_cart int, has_begin_checkout int, has_payment_attempt int, has_purchase int, "
    "session_duration_sec double, time_to_cart_sec double, time_to_checkout_sec double, "
    "time_to_purchase_sec double, time_to_payment_sec double, net_amount double, "
    "gross_amount double, discount_amount double"
)

FACT_ORDERS = _fields(
    "order_id string, session_id string, user_id string, order_ts timestamp_ntz, "
    "payment_method string, net_amount double, total_items bigint, distinct_products bigint, "
    "average_rating double, margin_proxy double, top_category string, category_mix string"
)

DIM_USERS = _fields(
    "user_id string, signup_date date, segment string, city_tier int, preferred_device string, "
    "lifetime_sessions bigint, lifetime_orders bigint, first_order_date timestamp_ntz, "
    "last_order_date timestamp_ntz, repeat_rate_flag int, user_value_band string"
)

MART_SCHEMAS: dict[str, StructType] = {
    "fact_sessions": FACT_SESSIONS,
    "fact_orders": FACT_ORDERS,
    "dim_users_enriched": DIM_USERS,
}


def conform(df, schema: StructType):
    """Select and cast ``df`` to exactly the columns of ``schema``, in order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
