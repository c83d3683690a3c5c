"""Session and order marts on small hand-built rows."""

import datetime as dt
import json

import pytest

from checkoutlens.operators import marts, outliers
from checkoutlens.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def _t(sec):
    return T0 + dt.timedelta(seconds=sec)


def test_fact_sessions_times_flags_and_revenue(spark):
    sessions = spark.createDataFrame(
        [
            ("s1", "u1", T0, "web", "ads", None, 1, "a", None),
            ("s2", "guest", T0, "web", "ads", None, 0, "b", None),  # no actions, no orders
            ("s3", "u3", T0, "web", "ads", None, 0, "a", None),  # actions before the start
        ],
        RAW_SCHEMAS["web_sessions"],
    )
    events = spark.createDataFrame(
        [
            (1, "s1", "product_view", _t(5), _t(5), None),
            (2, "s1", "add_to_cart", _t(30), _t(30), None),
            (3, "s1", "add_to_cart", _t(20), _t(31), None),  # earlier time arrives later
            (4, "s1", "purchase", _t(90), _t(90), None),
            (5, "s1", "search", _t(120), _t(120), None),
            (6, "s1", "begin_checkout", None, _t(50), None),  # untimed: ignored
            (7, "s3", "product_view", _t(-60), _t(1), None),
            (8, "s9", "purchase", _t(3), _t(3), None),  # unknown visit
        ],
        RAW_SCHEMAS["session_events"],
    )
    orders = spark.createDataFrame(
        [
            ("o1", "s1", "u1", _t(90), "card", 100.0, 10.0, 0.0, 90.0),
            ("o2", "s1", "u1", _t(95), "card", 50.0, None, 0.0, 50.0),
        ],
        RAW_SCHEMAS["shop_orders"],
    )
    capped = outliers.cap_order_outliers(orders)
    out = {r.session_id: r for r in marts.fact_sessions(sessions, events, capped).collect()}
    assert set(out) == {"s1", "s2", "s3"}
    s1 = out["s1"]
    assert (s1.has_product_view, s1.has_add_to_cart, s1.has_begin_checkout, s1.has_purchase) == (1, 1, 0, 1)
    assert s1.time_to_cart_sec == 20.0 and s1.time_to_purchase_sec == 90.0
    assert s1.time_to_checkout_sec is None
    assert s1.session_duration_sec == 120.0
    assert s1.net_amount == pytest.approx(140.0) and s1.discount_amount == pytest.approx(10.0)
    s2 = out["s2"]
    assert (s2.has_product_view, s2.session_duration_sec, s2.net_amount) == (0, 0.0, 0.0)
    assert out["s3"].session_duration_sec == 0.0  # negative duration becomes 0


def test_category_mix_and_top_category(spark):
    items = spark.createDataFrame(
        [("o1", "p1", 2), ("o1", "p2", 1), ("o1", "p3", 0), ("o2", "p9", 1), ("o3", "p2", 1), ("o3", "p4", 1)],
        RAW_SCHEMAS["order_items"],
    )
    products = spark.createDataFrame(
        [
            ("p1", "shoes", 10.0, 4.0, "t1"),
            ("p2", "bags", 20.0, 5.0, "t2"),
            ("p3", "toys", 99.0, None, "t3"),
            ("p4", "art", 20.0, 3.0, "t4"),
        ],
        RAW_SCHEMAS["products"],
    )
    lines = marts.basket_lines(items, products)
    mix = {r.order_id: r for r in marts.order_category_mix(lines).collect()}
    # o1: shoes 20, bags 20 -> tie to the alphabetically first; toys has 0 units.
    assert mix["o1"].top_category == "bags"
    assert json.loads(mix["o1"].category_mix) == {"bags": 1, "shoes": 2}
    assert mix["o1"].category_mix == '{"bags":1,"shoes":2}'
    assert mix["o2"].top_category is None and mix["o2"].category_mix == "{}"  # unknown product
    assert mix["o3"].top_category == "art"
    basket = {r.order_id: r for r in marts.order_basket_summary(lines).collect()}
    assert (basket["o1"].total_items, basket["o1"].distinct_products) == (3, 3)
    assert basket["o1"].total_product_cost == pytest.approx(40.0)
    assert basket["o1"].average_rating == pytest.approx(4.5)
