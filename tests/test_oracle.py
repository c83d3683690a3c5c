"""Spark jobs against their DuckDB reference SQL over the raw tables."""

import os

import duckdb
import pytest

from checkoutlens.plans import jobs, oracle

TABLES = ("web_sessions", "session_events", "shop_orders", "order_items", "products", "shoppers", "campaigns")


def _norm(row):
    return tuple(float(f"{v:.11g}") if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.oracle_queries()))
def test_job_matches_reference_sql(spark, data_root, data, name):
    folder = os.path.join(data_root, data)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    expected = sorted((_norm(r) for r in con.execute(oracle.oracle_queries()[name]).fetchall()), key=repr)
    df = getattr(jobs, name)(spark, folder)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    assert got == expected
