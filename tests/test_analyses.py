"""Funnel and experiment jobs on the smallest tables against plain pandas."""

import math
import os

import pandas as pd
import pytest

from checkoutlens.plans import jobs

LABELS = {"not-eligible": "Baseline", "a": "Variant A", "b": "Variant B"}
STEPS = ["product_view", "add_to_cart", "begin_checkout", "payment_attempt", "purchase"]


def _norm(s: pd.Series) -> pd.Series:
    return s.map(lambda x: x.strip().lower() if isinstance(x, str) else x)


@pytest.fixture(scope="module")
def clean_frames(small_dir):
    ws = pd.read_parquet(os.path.join(small_dir, "web_sessions.parquet")).drop_duplicates()
    ws = ws.apply(lambda c: _norm(c) if c.dtype == object else c)
    ws["variant"] = ws["variant"].fillna("not-eligible")
    ws["user_id"] = ws["user_id"].fillna("guest")
    ev = pd.read_parquet(os.path.join(small_dir, "session_events.parquet"))
    ev = ev[ev.event_ts.notna()]
    ev = pd.DataFrame({"session_id": _norm(ev.session_id), "step": _norm(ev.event_type)}).drop_duplicates()
    return ws, ev


def _master_weight(small_dir, user_ids: pd.Series) -> pd.Series:
    """Rows of the wide table per visit row: it joins every visit row to each
    user row with its user_id, so a visit of a user listed twice counts twice."""
    users = pd.read_parquet(os.path.join(small_dir, "shoppers.parquet")).drop_duplicates()
    listed = _norm(users.user_id).value_counts()
    return user_ids.map(listed).fillna(1).clip(lower=1)


def test_funnel_counts_match_brute_force(spark, small_dir, clean_frames):
    ws, ev = clean_frames
    got = {(r.variant_label, r.step): r.sessions for r in jobs.funnel_counts(spark, small_dir).collect()}
    rows = ws[["session_id", "variant", "user_id"]].merge(ev, on="session_id")
    rows["weight"] = _master_weight(small_dir, rows.user_id)
    expected = rows.groupby(["variant", "step"]).weight.sum()
    checked = 0
    for (variant, step), n in expected.items():
        if step in STEPS:
            assert got[(LABELS.get(variant, variant), step)] == n, (variant, step)
            checked += 1
    assert checked == 15


def test_srm_check_matches_formula(spark, small_dir, clean_frames):
    ws, _ = clean_frames
    w = _master_weight(small_dir, ws.user_id)
    n_a, n_b = int(w[ws.variant == "a"].sum()), int(w[ws.variant == "b"].sum())
    r = jobs.srm_check(spark, small_dir).collect()[0]
    assert (r.n_a, r.n_b) == (n_a, n_b)
    chi2 = (n_a - n_b) ** 2 / (n_a + n_b)
    assert r.chi2 == pytest.approx(chi2)
    assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-9)


def test_users_per_variant(spark, small_dir, clean_frames):
    ws, _ = clean_frames
    got = {r.variant: (r.users, r.sessions) for r in jobs.users_per_variant(spark, small_dir).collect()}
    for v, g in ws.groupby("variant"):
        assert got[v] == (g.user_id.nunique(), len(g))


def test_funnel_dropoff_from_counts(spark, small_dir):
    counts = {(r.variant_label, r.step_idx): r.sessions for r in jobs.funnel_counts(spark, small_dir).collect()}
    rows = jobs.funnel_dropoff(spark, small_dir).collect()
    assert len(rows) == len(counts)
    for r in rows:
        if r.step_idx == 1:
            assert (r.step_rate_pct, r.drop_off_pct) == (100.0, 0.0)
            continue
        prev = counts[(r.variant_label, r.step_idx - 1)]
        rate = 100.0 * r.sessions / prev if prev else 0.0
        assert r.step_rate_pct == pytest.approx(round(rate, 2))
        assert r.drop_off_pct == pytest.approx(round(100.0 - rate, 2))
