"""Steps from one tracked action to the next."""

import datetime as dt

from checkoutlens.operators import paths

T0 = dt.datetime(2024, 5, 6, 9, 50, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _events(spark):
    rows = [
        ("v1", 1, "view", _t(0)),
        ("v1", 1, "view", _t(0)),  # redelivered copy
        ("v1", 2, "view", _t(0)),  # another action of the same type and time
        ("v1", 3, "cart", _t(5)),
        ("v1", 4, "buy", _t(75)),  # two hours of the clock later
        ("v1", 4, "buy", _t(75)),
        ("v2", None, "view", _t(1)),  # without an id, twice
        ("v2", None, "view", _t(1)),
        ("v2", 5, None, _t(2)),
        ("v2", 6, "cart", None),
        ("v3", 7, None, None),
    ]
    return spark.createDataFrame(rows, "session_id string, event_id bigint, event_type string, event_ts timestamp_ntz")


def test_copies_are_one_action(spark):
    assert sorted(map(tuple, paths.next_actions(_events(spark)).collect()), key=str) == sorted([
        ("v1", "start", "view", None), ("v1", "view", "view", 0.0), ("v1", "view", "cart", 300.0), ("v1", "cart", "buy", 4200.0), ("v1", "buy", "exit", None),
        ("v2", "start", "view", None), ("v2", "view", "exit", None),
    ], key=str)


def test_actions_are_read_and_shuffled_once(spark):
    steps = paths.next_actions(_events(spark))
    steps.collect()
    final = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Scan ExistingRDD") == 1 and "ReusedExchange" in final


def test_no_actions_give_no_steps(spark):
    assert paths.next_actions(_events(spark).where("session_id = 'v3'")).count() == 0
