"""Sources and sinks: CSV and JSON inputs, and exact round trips of the marts."""

import datetime as dt
import json
import os

from checkoutlens.plans import jobs
from checkoutlens.sources import marts_io, raw


def test_raw_csv_by_column_name(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    # Columns out of declared order, upper-case names, a bad number and a
    # quoted comma; made up for the test.
    with open(path, "w") as f:
        f.write("NET_AMOUNT,order_id, Session_ID ,order_ts,payment_method\n")
        f.write('90.5,o1,s1,2024-01-02 03:04:05,"card, debit"\n')
        f.write("oops,o2,,not a time,upi\n")
    df = raw.read_raw_csv(spark, path, "shop_orders")
    rows = {r.order_id: r for r in df.collect()}
    assert df.columns[0] == "order_id" and "gross_amount" in df.columns
    assert rows["o1"].net_amount == 90.5 and rows["o1"].payment_method == "card, debit"
    assert rows["o1"].order_ts.year == 2024
    assert rows["o2"].net_amount is None and rows["o2"].order_ts is None and rows["o2"].gross_amount is None


def test_products_json_array_and_lines(spark, scratch):
    records = [
        {"product_id": "p1", "category": "shoes", "cost": 10.0, "rating": 4.5, "title": "Runner"},
        {"product_id": "p2", "category": None, "cost": 3.0, "rating": None, "title": "Sock"},
    ]
    arr, lines = os.path.join(scratch, "p.json"), os.path.join(scratch, "p.jsonl")
    with open(arr, "w") as f:
        json.dump(records, f, indent=2)
    with open(lines, "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    for path in (arr, lines):
        got = sorted(tuple(r) for r in raw.read_products_json(spark, path).collect())
        assert got == [("p1", "shoes", 10.0, 4.5, "Runner"), ("p2", None, 3.0, None, "Sock")]


def test_marts_round_trip_parquet_and_csv(spark, small_dir, scratch):
    for fmt in ("parquet", "csv"):
        out = os.path.join(scratch, fmt)
        counts = {r.table: r.rows for r in jobs.raw_to_marts(spark, small_dir, out, fmt).collect()}
        written = marts_io.read_marts(spark, out, fmt)
        assert counts["fact_sessions"] == written["fact_sessions"].count()
        batch = jobs.build_fact_sessions(spark, small_dir)
        back = written["fact_sessions"]
        assert back.schema == batch.schema
        assert back.exceptAll(batch).count() == 0 and batch.exceptAll(back).count() == 0
        users = jobs.build_dim_users(spark, small_dir)
        assert written["dim_users_enriched"].exceptAll(users).count() == 0


def test_csv_values_survive_whatever_they_hold(spark, scratch):
    path = os.path.join(scratch, "campaigns.csv")
    # Made up for the test: a line break, doubled quotes, a backslash before a quote, outer spaces, NaN and no value.
    names = ['two\nlines, "quoted"', 'C:\\dir\\', ' padded\u00a0', "na\u00efve \u2713"]
    with open(path, "w", newline="") as f:
        f.write(" Campaign_ID ,CAMPAIGN_NAME,daily_budget,start_date\n")
        for i, name in enumerate(names):
            f.write(f'c{i},"{name.replace(chr(34), chr(34) * 2)}",{["nan", "1.5", "", "x"][i]},{"2025-02-30" if i else "2025-02-28"}\n')
    rows = sorted(raw.read_raw_csv(spark, path, "campaigns").collect())
    assert [r.campaign_name for r in rows] == names
    assert [r.daily_budget for r in rows] == [None, 1.5, None, None]
    assert [str(r.start_date) for r in rows] == ["2025-02-28", "None", "None", "None"]


def test_profile_counts_each_column_by_itself(spark):
    df = spark.createDataFrame([("x", 0.0), ("x", -0.0), (None, None)], "a string, b double")
    profile = raw.column_profile("t", df)
    assert [tuple(r) for r in profile.collect()] == [("t", "a", 3, 1, 1), ("t", "b", 3, 1, 1)]
    # Cells of several columns in one list would meet in the memory of a task.
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in raw.column_profile("t", df.where("false")).collect()] == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


def test_profile_groups_values_in_their_own_type(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, 0, 0, 1), 1.0, 7), (dt.datetime(2025, 1, 1, 0, 0, 0, 2), float("nan"), 7), (None, float("nan"), None)]
    profile = raw.column_profile("t", spark.createDataFrame(rows, "a timestamp_ntz, b double, c bigint"))
    assert [tuple(r) for r in profile.collect()] == [("t", "a", 3, 1, 2), ("t", "b", 3, 0, 2), ("t", "c", 3, 1, 1)]
    # As text, times and numbers take more memory and shuffle.
    assert "as string" not in profile._jdf.queryExecution().optimizedPlan().toString()
