"""Stage timing by hand-worked medians."""

from checkoutlens.operators import dashboard, funnel, pages
from checkoutlens.sources.schemas import FACT_SESSIONS


def _sessions(spark, rows):
    """Session mart rows from (variant, seconds to cart, checkout, purchase); null where a step was not reached."""
    full = []
    for i, (variant, cart, checkout, purchase) in enumerate(rows):
        row = dict.fromkeys(FACT_SESSIONS.fieldNames())
        row |= {"session_id": f"s{i}", "variant": variant, "has_product_view": 1, "has_payment_attempt": int(purchase is not None)}
        for step, seconds in (("cart", cart), ("checkout", checkout), ("purchase", purchase)):
            row[f"time_to_{step}_sec"] = seconds
        row |= {"has_add_to_cart": int(cart is not None), "has_begin_checkout": int(checkout is not None), "has_purchase": int(purchase is not None)}
        full.append(tuple(row.values()))
    return spark.createDataFrame(full, FACT_SESSIONS)


ROWS = [
    ("a", 10.0, 30.0, 100.0), ("a", 20.0, 50.0, None), ("a", 60.0, None, None),
    ("b", 5.0, 45.0, 50.0), ("b", 15.0, 25.0, 90.0),
    ("not-eligible", None, None, None),
]


def test_stage_durations_are_differences_of_medians(spark):
    got = {r.variant: tuple(r)[1:] for r in funnel.stage_durations(_sessions(spark, ROWS)).collect()}
    assert got == {"a": (20.0, 20.0, 60.0), "b": (10.0, 25.0, 35.0), "not-eligible": (None, None, None)}


def test_funnel_page_holds_the_funnel_and_the_timings(spark):
    sessions = _sessions(spark, ROWS)
    page = pages.funnel_dashboard(dashboard.funnel_extract(sessions), sessions)
    got = {(r.section, r.item, r.field): r.value for r in page.collect()}
    assert got["funnel", "a | 3 | Has Begin Checkout", "sessions"] == 2
    assert got["funnel", "a | 3 | Has Begin Checkout", "drop_off_pct"] == 33.33
    assert got["stage_timing", "a", "checkout_to_purchase_sec"] == 60.0
    assert got["stage_timing", "b", "cart_to_checkout_sec"] == 25.0
