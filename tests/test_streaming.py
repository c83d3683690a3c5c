"""Streaming jobs: results after a stop and restart equal the batch results."""

import datetime as dt
import os

from checkoutlens.operators import cleaning, marts, outliers
from checkoutlens.sources.schemas import RAW_SCHEMAS
from checkoutlens.streaming.funnel_counts import read_funnel_counts, start_funnel_counts
from checkoutlens.streaming.session_mart import SessionMartStream, arrived_times

T0 = dt.datetime(2024, 5, 6, 9, 0, 0)


def _t(sec):
    return T0 + dt.timedelta(seconds=sec)


SESSIONS = [
    ("s1", "u1", T0, "web", "ads", None, 1, "a", None),
    ("s2", None, T0, None, "email", None, 0, "B", None),
    ("s3", "u3", T0, "mobile", "ads", None, 0, None, None),
    ("s3", "u3", T0, "mobile", "ads", None, 0, None, None),  # exact copy
]
EVENTS_FIRST = [
    (1, "s1", "product_view", _t(5), _t(5), None),
    (2, "s1", "add_to_cart", _t(30), _t(31), None),
    (3, "S2 ", "product_view", _t(7), _t(8), None),
    (4, "s3", "purchase", None, _t(9), None),  # untimed
]
EVENTS_SECOND = [
    (2, "s1", "add_to_cart", _t(30), _t(31), None),  # redelivered copy
    (5, "s1", "add_to_cart", _t(12), _t(300), None),  # late, earlier time
    (6, "s2", "Purchase", _t(60), _t(301), None),
    (7, "s3", "product_view", _t(2), _t(302), None),
    (8, "zz", "purchase", _t(2), _t(303), None),  # unknown visit
]
ORDERS_FIRST = [("o1", "s1", "u1", _t(40), "card", 120.0, 20.0, 0.0, 100.0)]
ORDERS_SECOND = [
    ("o1", "s1", "u1", _t(40), "card", 120.0, 20.0, 0.0, 100.0),  # redelivered copy
    ("o2", "s2", None, _t(61), "upi", 5000.0, 0.0, 0.0, 5000.0),
    ("o3", None, "u9", _t(62), "upi", 50.0, 0.0, 0.0, 50.0),
    ("o4", "s3", "u3", _t(63), "cod", 80.0, 5.0, 0.0, 75.0),
]


def _drop(spark, rows, schema, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, RAW_SCHEMAS[schema]).coalesce(1).write.parquet(path + "-tmp")
    part = [f for f in os.listdir(path + "-tmp") if f.endswith(".parquet")][0]
    dst = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(path + "-tmp", part), dst)
    os.utime(dst, (stamp, stamp))


def _stream(spark, folder, schema):
    return spark.readStream.schema(RAW_SCHEMAS[schema]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_funnel_counts_survive_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    sessions = cleaning.clean_sessions(spark.createDataFrame(SESSIONS, RAW_SCHEMAS["web_sessions"]))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    _drop(spark, EVENTS_FIRST, "session_events", feed, "e1", 1_000_000)
    start_funnel_counts(_stream(spark, feed, "session_events"), sessions, out, ckpt).awaitTermination()
    mid = {(r.variant, r.step): r.sessions for r in read_funnel_counts(spark, sessions, out).collect()}
    assert mid[("a", "add_to_cart")] == 1 and mid[("b", "product_view")] == 1
    assert mid[("not-eligible", "purchase")] == 0

    _drop(spark, EVENTS_SECOND, "session_events", feed, "e2", 2_000_000)
    start_funnel_counts(_stream(spark, feed, "session_events"), sessions, out, ckpt).awaitTermination()
    got = {(r.variant, r.step_idx, r.step): r.sessions for r in read_funnel_counts(spark, sessions, out).collect()}

    events = cleaning.clean_session_events(
        spark.createDataFrame(EVENTS_FIRST + EVENTS_SECOND, RAW_SCHEMAS["session_events"])
    )
    times = marts.session_step_times(events)
    expected = {}
    for s in sessions.select("session_id", "variant").distinct().collect():
        for i, step in enumerate(marts.FUNNEL_STEPS, 1):
            expected.setdefault((s.variant, i, step), 0)
    for row in sessions.select("session_id", "variant").distinct().join(times, "session_id").collect():
        for i, step in enumerate(marts.FUNNEL_STEPS, 1):
            if row[f"first_{step}_ts"] is not None:
                expected[(row.variant, i, step)] += 1
    assert got == expected
    assert got[("b", 5, "purchase")] == 1 and got[("a", 2, "add_to_cart")] == 1


def test_session_mart_stream_equals_batch_mart(spark, scratch):
    ev_feed, od_feed = os.path.join(scratch, "events"), os.path.join(scratch, "orders")
    os.makedirs(ev_feed)
    os.makedirs(od_feed)
    sessions = cleaning.clean_sessions(spark.createDataFrame(SESSIONS, RAW_SCHEMAS["web_sessions"]))
    mart = SessionMartStream(spark, sessions, os.path.join(scratch, "out"), buckets=4)
    ckpt = os.path.join(scratch, "ckpt")

    _drop(spark, EVENTS_FIRST, "session_events", ev_feed, "e1", 1_000_000)
    _drop(spark, ORDERS_FIRST, "shop_orders", od_feed, "o1", 1_000_000)
    mart.start(_stream(spark, ev_feed, "session_events"), _stream(spark, od_feed, "shop_orders"), ckpt).awaitTermination()
    assert mart.read().count() == 3

    # A new stream object over the same folders resumes from the checkpoint.
    mart = SessionMartStream(spark, sessions, os.path.join(scratch, "out"), buckets=4)
    _drop(spark, EVENTS_SECOND, "session_events", ev_feed, "e2", 2_000_000)
    _drop(spark, ORDERS_SECOND, "shop_orders", od_feed, "o2", 2_000_000)
    mart.start(_stream(spark, ev_feed, "session_events"), _stream(spark, od_feed, "shop_orders"), ckpt).awaitTermination()

    events = cleaning.clean_session_events(
        spark.createDataFrame(EVENTS_FIRST + EVENTS_SECOND, RAW_SCHEMAS["session_events"])
    )
    orders = cleaning.clean_orders(spark.createDataFrame(ORDERS_FIRST + ORDERS_SECOND, RAW_SCHEMAS["shop_orders"]))
    batch = marts.fact_sessions(sessions, events, outliers.cap_order_outliers(orders))
    streamed = mart.read()
    assert streamed.count() == batch.count() == 3
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_actions_land_as_one_row_per_visit_and_batch(spark, scratch):
    ev_feed, od_feed = os.path.join(scratch, "events"), os.path.join(scratch, "orders")
    os.makedirs(ev_feed)
    os.makedirs(od_feed)
    _drop(spark, EVENTS_FIRST, "session_events", ev_feed, "e1", 1_000_000)
    _drop(spark, EVENTS_SECOND, "session_events", ev_feed, "e2", 2_000_000)
    sessions = cleaning.clean_sessions(spark.createDataFrame(SESSIONS, RAW_SCHEMAS["web_sessions"]))
    mart = SessionMartStream(spark, sessions, os.path.join(scratch, "out"), buckets=4)
    mart.start(_stream(spark, ev_feed, "session_events"), _stream(spark, od_feed, "shop_orders"), os.path.join(scratch, "ckpt")).awaitTermination()
    landed = mart.landed_times(9)
    assert sorted((r.batch_id, r.session_id) for r in landed.collect()) == [(0, "s1"), (0, "s2"), (1, "s1"), (1, "s2"), (1, "s3"), (1, "zz")]
    whole = marts.session_step_times(cleaning.clean_session_events(spark.createDataFrame(EVENTS_FIRST + EVENTS_SECOND, RAW_SCHEMAS["session_events"])))
    assert sorted(map(tuple, marts.merge_step_times(landed).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_ids_are_normalized_once_per_visit(spark):
    rows = [("event", "S1 ", "Purchase", _t(9)), ("event", "s1", "purchase ", _t(5)), ("event", "s1", None, _t(20)), ("event", None, "search", _t(1)), ("event", "s2", "purchase", None), ("order", None, None, None)]
    times = arrived_times(spark.createDataFrame(rows, "kind string, session_id string, event_type string, event_ts timestamp_ntz"))
    merged = {r.session_id: (r.first_purchase_ts, r.last_event_ts) for r in marts.merge_step_times(times).collect()}
    assert merged == {"s1": (_t(5), _t(20)), None: (None, _t(1))}
    # The plan's first line is the aggregate with its result; what is done to each action stands below.
    result, *per_action = times._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert result.startswith("Aggregate") and "regexp_replace(session_id" in result
    assert "regexp_replace(session_id" not in "".join(per_action)
