"""Visits won back later, products bought together and the follow-up plan by hand-worked rows."""

from datetime import datetime, timedelta

import pytest

from checkoutlens.operators import products, recovery, segments
from checkoutlens.operators.marts import FUNNEL_STEPS

START = datetime(2025, 3, 3, 12)
VISITS = "variant string, user_id string, start_ts timestamp_ntz, " + ", ".join(f"has_{s} int" for s in FUNNEL_STEPS)


def _visit(variant, user, day, *steps):
    return (variant, user, day if day is None else START + timedelta(days=day), *[int(s in steps) for s in FUNNEL_STEPS])


def test_a_purchase_wins_back_all_earlier_visits_and_none_at_its_own_time(spark):
    rows = [
        _visit("a", "u1", 0, "product_view"), _visit("a", "u1", 1, "payment_attempt"), _visit("a", "u1", 40, "product_view"),
        _visit("b", "u1", 40, "purchase"), _visit("b", "u1", 41.5, "purchase"), _visit("a", "u1", 50, "product_view"),
        _visit("a", "guest", 0), _visit("a", "guest", 1, "purchase"), _visit("a", "u2", None), _visit("b", "u2", 3), _visit("b", None, 3),
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in recovery.dropoff_recovery(recovery.lost_visits(spark.createDataFrame(rows, VISITS))).collect()}
    assert got == {
        ("a", "product_view"): (3, 2, pytest.approx(2 / 3), pytest.approx((40 + 1.5) / 2)),
        ("a", "payment_attempt"): (1, 1, 1.0, pytest.approx(39.0)),
        ("b", "none"): (1, 0, 0.0, None),
    }


def test_a_large_order_in_blocks_gives_the_pairs_of_one_task(spark):
    lines = [("big", f"p{i:02}") for i in range(40)] + [("o1", "p00"), ("o1", "p01"), ("o1", "p01"), ("o2", None), ("o3", "p00"), (None, "p05")]
    contents = products.order_products(spark.createDataFrame(lines, "order_id string, product_id string"))
    got = sorted(map(tuple, products.products_bought_together(contents, at_once=7).collect()))
    assert got == sorted(map(tuple, products.products_bought_together(contents).collect()))
    assert len(got) == 40 * 39 // 2
    assert got[0] == ("p00", "p01", 2, 3, 2, pytest.approx(2 * 4 / (3 * 2)))


def test_the_plan_of_a_segment_without_an_arm_or_a_purchase(spark):
    rows = [("a", START, "seo", 1), ("a", START, "seo", 0), ("b", START + timedelta(days=9), "seo", 1), ("a", START, "ads", 0), ("b", START, "ads", 1), ("b", START, "mail", 1), ("a", None, "seo", 1), ("web", START + timedelta(days=99), "seo", 1)]
    df = spark.createDataFrame(rows, "variant string, start_ts timestamp_ntz, channel string, has_purchase int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in segments.followup_test_plan(df, (("Channel", "channel"),)).collect()}
    assert got[("Channel", "seo")] == (pytest.approx(2.1), 0.5, 1.0, pytest.approx(2.801585 * (0.5 / 2.1) ** 0.5 / 0.5))
    assert got[("Channel", "ads")] == (pytest.approx(1.4), 0.0, 0.0, None)
    assert got[("Channel", "mail")] == (pytest.approx(0.7), None, None, None)
    assert got[("All", "all")][0] == pytest.approx(4.2) and len(got) == 4
