"""Measures at the grain of their own table, by SQL over the written marts and by hand."""

import duckdb

from checkoutlens.operators import references, relations
from checkoutlens.plans import jobs
from checkoutlens.plans.pipeline import ShopPipeline
from checkoutlens.sources.schemas import DIM_USERS, FACT_ORDERS, FACT_SESSIONS


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple({**dict.fromkeys(schema.fieldNames()), **r}.values()) for r in rows], schema)


def test_a_user_counts_once_an_arm_and_an_absent_arm_has_zeros(spark):
    sessions = _rows(spark, FACT_SESSIONS, *[{"session_id": s, "user_id": u, "variant": v} for s, u, v in (("s1", "u1", "a"), ("s2", "u1", "a"), ("s3", "u1", "a"), ("s4", "u1", "not-eligible"), ("s5", "guest", "a"))])
    users = _rows(spark, DIM_USERS, {"user_id": "u1", "lifetime_sessions": 4, "repeat_rate_flag": 1}, {"user_id": "u2", "lifetime_sessions": 9, "repeat_rate_flag": 1})
    orders = _rows(spark, FACT_ORDERS, {"order_id": "o1", "session_id": "s1", "net_amount": 5.0}, {"order_id": "o2", "session_id": "s1", "net_amount": None}, {"order_id": "o3", "net_amount": 7.0})
    got = [tuple(r) for r in relations.related_measures(sessions, users, orders).collect()]
    assert got == [
        (1, "Baseline", 1, 1, 4, 1, 0, 0.0, 0.0),
        (2, "Variant A", 4, 1, 4, 1, 2, 5.0, 0.0),
        (3, "Variant B", 0, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_measures_match_sql_over_the_written_marts(spark, odd_dir, scratch):
    jobs.raw_to_marts(spark, odd_dir, scratch).collect()
    con = duckdb.connect()
    for name, view in (("fact_sessions", "s"), ("dim_users_enriched", "u"), ("fact_orders", "o")):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM '{scratch}/{name}/*.parquet'")
    for r in jobs.related_measures(spark, odd_dir, scratch).collect():
        arm = {"Baseline": "not-eligible", "Variant A": "a", "Variant B": "b"}[r.variant_label]
        sessions = con.execute(f"SELECT count(*) FROM s WHERE variant = '{arm}'").fetchall()[0]
        users = con.execute(f"SELECT count(DISTINCT user_id), sum(lifetime_sessions), sum(repeat_rate_flag) FROM u WHERE user_id IN (SELECT user_id FROM s WHERE variant = '{arm}')").fetchall()[0]
        orders = con.execute(f"SELECT count(*), round(sum(net_amount), 4), round(sum(margin_proxy), 4) FROM o WHERE session_id IN (SELECT session_id FROM s WHERE variant = '{arm}')").fetchall()[0]
        assert (*sessions, *users, *orders) == (r.sessions, r.users, r.lifetime_sessions, r.repeat_users, r.orders, round(r.net_revenue, 4), round(r.margin, 4))
    want = con.execute("""
        WITH t AS (SELECT * FROM s WHERE variant IN ('a', 'b') AND user_id <> 'guest'),
        e AS (SELECT user_id, CASE WHEN count(DISTINCT variant) > 1 THEN '*' ELSE min(variant) END AS exposure FROM t GROUP BY user_id)
        SELECT exposure, variant, count(DISTINCT user_id), count(*), sum(has_purchase), round(avg(has_purchase), 9), round(sum(net_amount) / count(*), 6)
        FROM t JOIN e USING (user_id) GROUP BY exposure, variant""").fetchall()
    got = [(*tuple(r)[:5], round(r.session_cvr, 9), round(r.rpes, 6)) for r in jobs.arm_exposure(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want) and len(got) == 4


def test_a_second_run_replaces_the_tables_of_the_first(spark, small_dir, odd_dir):
    first = {r.table: r.rows for r in jobs.raw_to_marts(spark, small_dir).collect()}
    second = {r.table: r.rows for r in jobs.raw_to_marts(spark, odd_dir).collect()}
    assert first != second and second["fact_sessions"] == jobs.build_fact_sessions(spark, odd_dir).count()


def test_tables_are_known_by_name_and_replaced(spark, small_dir, odd_dir, scratch):
    first, second = jobs.abandoned_carts(spark, small_dir), jobs.abandoned_carts(spark, odd_dir)
    assert spark.table("abandoned_carts").count() == second.count() != first.count() > 0
    for folder in (small_dir, odd_dir):
        audit = jobs.relationship_audit(spark, folder, scratch)
        quarantine = spark.read.parquet(f"{scratch}/unmatched_references")
        assert quarantine.count() == audit.agg({"unmatched": "sum"}).first()[0] > 0


def test_rows_of_few_lost_keys_are_found_without_a_shuffle_of_the_tables(spark, small_dir, monkeypatch):
    tables = ShopPipeline(spark, small_dir).clean
    values = references.reference_values(tables).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = references.unmatched_rows(tables, values)
        assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(references, "BROADCAST_KEYS", 0)
        many = references.unmatched_rows(tables, values)
        assert "SortMergeJoin" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(few.collect()) == sorted(many.collect()) != []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
