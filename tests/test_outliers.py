"""Exact percentiles, IQR fences and capping against numpy."""

import numpy as np
import pytest

from checkoutlens.functions.quantiles import percentiles
from checkoutlens.operators import outliers
from checkoutlens.sources.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1001])
def test_percentiles_match_numpy_linear(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.lognormal(3, 1, n).round(2)
    vals[: n // 3] = vals[0]  # repeated values
    rows = [(int(i % 2), float(v)) for i, v in enumerate(vals)] + [(0, None), (1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in percentiles(df, "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, by=["g"]).collect()}
    for g in (0, 1):
        sub = vals[np.arange(n) % 2 == g]
        if len(sub) == 0:
            assert g not in got
            continue
        assert got[g].n == len(sub)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert getattr(got[g], name) == pytest.approx(float(np.percentile(sub, p * 100)), rel=1e-12, abs=1e-9)


def _orders(spark, amounts):
    rows = [(f"o{i}", f"s{i}", "u", None, "card", g, d, 0.0, n) for i, (n, g, d) in enumerate(amounts)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def test_fences_and_capping(spark):
    net = [10.0, 12.0, 11.0, 13.0, 500.0, None, -300.0, 12.5]
    amounts = [(n, (n or 0.0) + 5, 1.0) for n in net]
    df = _orders(spark, amounts)
    fences = {r.amount: r for r in outliers.iqr_fences(df).collect()}
    clean = np.array([v for v in net if v is not None])
    q1, q3 = np.percentile(clean, 25), np.percentile(clean, 75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert fences["net_amount"].lower_fence == pytest.approx(lo)
    assert fences["net_amount"].upper_fence == pytest.approx(hi)

    capped = {r.order_id: r for r in outliers.cap_order_outliers(df).collect()}
    assert len(capped) == len(net)  # every order kept
    for i, v in enumerate(net):
        r = capped[f"o{i}"]
        if v is None:
            assert r.net_amount is None
        else:
            assert r.net_amount == pytest.approx(min(max(v, lo), hi))
    assert capped["o4"].is_outlier and capped["o6"].is_outlier and not capped["o0"].is_outlier
    assert capped["o5"].is_outlier is False  # a null amount never counts


def test_capping_audit_after_has_no_outliers(spark):
    df = _orders(spark, [(float(v), float(v) * 2, 1.0) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 1000]])
    audit = outliers.capping_audit(df, outliers.cap_order_outliers(df))
    rows = {(r.stage, r.amount): r for r in audit.collect()}
    assert rows[("before", "net_amount")].outliers == 1
    assert rows[("after", "net_amount")].outliers == 0
    assert rows[("after", "net_amount")].n == 10


def test_percentiles_of_a_million_values_half_of_them_equal(spark):
    n = 1_000_000
    df = spark.range(n).selectExpr("'g' as g", "if(id % 2 = 0, 0.0, double(id)) as v")
    got = percentiles(df, "v", {"q1": 0.25, "mid": 0.5, "q3": 0.75}, by=["g"]).first()
    values = np.where(np.arange(n) % 2 == 0, 0.0, np.arange(n, dtype=float))
    assert (got.q1, got.mid, got.q3) == tuple(np.quantile(values, [0.25, 0.5, 0.75]))


def test_percentiles_keep_a_null_group_and_refuse_clashing_names(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 4.0), ("x", 2.0)], "_v string, v double")
    got = {r._v: r.mid for r in percentiles(df, "v", {"mid": 0.5}, by=["_v"]).collect()}
    assert got == {None: 2.5, "x": 2.0}
    with pytest.raises(ValueError):
        percentiles(df.withColumnRenamed("_v", "_percentile_v"), "v", {"mid": 0.5}, by=["_percentile_v"])
