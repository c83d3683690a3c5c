"""Cleaning: exact copies, text normalization and session defaults."""

import datetime as dt

from checkoutlens.operators import cleaning
from checkoutlens.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def _sessions(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["web_sessions"])


def test_copies_dropped_before_normalizing(spark):
    rows = [
        ("S1", "u1", T0, "mobile", "Email", "c1", 1, None, "home"),
        ("S1", "u1", T0, "mobile", "Email", "c1", 1, None, "home"),  # exact copy
        ("s1 ", "U1", T0, "MOBILE", "email", "c1", 1, None, "home"),  # equal only after cleaning
    ]
    out = cleaning.clean_sessions(_sessions(spark, rows)).collect()
    assert len(out) == 2
    assert {r.session_id for r in out} == {"s1"}
    assert all(r.user_id == "u1" and r.channel == "email" for r in out)


def test_session_defaults(spark):
    rows = [
        ("s1", None, T0, None, "ads", None, 0, None, None),  # guest, not eligible, unknown device
        ("s2", "u2", T0, "mobile", "ads", None, 0, " A ", None),  # test arm -> web
        ("s3", "u3", T0, None, "ads", None, 0, "b", None),  # test arm, null device -> web
        ("s4", "u4", T0, "Tablet ", "ads", None, 0, "holdout", None),  # no-break space trimmed
    ]
    out = {r.session_id: r for r in cleaning.clean_sessions(_sessions(spark, rows)).collect()}
    assert (out["s1"].user_id, out["s1"].variant, out["s1"].device) == ("guest", "not-eligible", "unknown")
    assert (out["s2"].variant, out["s2"].device) == ("a", "web")
    assert out["s3"].device == "web"
    assert (out["s4"].variant, out["s4"].device) == ("holdout", "tablet")


def test_orders_guest_and_columns_kept(spark):
    rows = [
        ("O1", "S1", None, T0, " UPI ", 100.0, 10.0, 0.0, 90.0),
        ("o2", None, "U9", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])
    out = {r.order_id: r for r in cleaning.clean_orders(df).collect()}
    assert out["o1"].user_id == "guest" and out["o1"].payment_method == "upi"
    assert out["o2"].user_id == "u9" and out["o2"].session_id is None
    assert cleaning.clean_orders(df).columns == df.columns


def test_quality_profile_counts(spark):
    raw = {
        "web_sessions": _sessions(
            spark,
            [
                ("s1", None, T0, None, "ads", None, 0, None, None),
                ("s1", None, T0, None, "ads", None, 0, None, None),
                ("s2", "u2", T0, "web", "ads", "c", 1, "a", "home"),
            ],
        ),
        "order_items": spark.createDataFrame([("o1", "p1", 2), ("o1", "p1", None)], RAW_SCHEMAS["order_items"]),
    }
    clean = cleaning.clean_tables(raw)
    prof = {r.table: r for r in cleaning.quality_profile(raw, clean).collect()}
    s = prof["web_sessions"]
    assert (s.duplicates_removed, s.rows, s.columns) == (1, 2, 9)
    # s1 after defaults: campaign_id and landing_page stay null.
    assert s.null_cells == 2
    i = prof["order_items"]
    assert (i.duplicates_removed, i.rows, i.null_cells) == (0, 2, 1)
