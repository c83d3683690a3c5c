"""Campaign performance against a pandas brute force on the smallest tables."""

import os

import pandas as pd
import pytest

from checkoutlens.plans import jobs


def test_campaign_performance(spark, small_dir):
    got = {r.campaign_id: r for r in jobs.campaign_performance(spark, small_dir).collect()}
    fs = jobs.build_fact_sessions(spark, small_dir).select("campaign_id", "has_purchase", "net_amount").toPandas()
    camps = pd.read_parquet(os.path.join(small_dir, "campaigns.parquet"))
    assert len(got) == len(camps)
    for cid, r in got.items():
        rows = fs[fs.campaign_id == cid]
        assert r.sessions == len(rows)
        assert r.purchases == int(rows.has_purchase.sum())
        assert r.net_revenue == pytest.approx(float(rows.net_amount.sum()))
        if r.sessions:
            assert r.conversion_rate == pytest.approx(r.purchases / r.sessions)
        else:
            assert r.conversion_rate is None
        if r.days_live is not None and r.purchases:
            assert r.cost_per_purchase == pytest.approx(r.total_budget / r.purchases)
