"""The headline tests and the exported result sheet on hand-worked rows."""

import csv
import glob

import pytest

from checkoutlens.operators import dashboard, experiment, impact
from checkoutlens.sources.marts_io import write_results

ARMS = "metric string, kind string, n_a long, n_b long, s_a double, s_b double, mean_a double, mean_b double, var_a double, var_b double, min_b double, max_b double"


def test_arm_test_by_hand(spark):
    rows = [
        # Pooled rate 0.125, standard error 0.0147902, z = 3.380617.
        ("rate", experiment.RATE, 1000, 1000, 100.0, 150.0, 0.10, 0.15, None, None, 0.0, 1.0),
        # Equal means: t = 0; B's standard error is 0.2 and the t quantile at 99 degrees 1.984217.
        ("mean", experiment.CONTINUOUS, 100, 100, 0.0, 0.0, 5.0, 5.0, 4.0, 4.0, 1.0, 9.0),
        ("none", experiment.RATE, 1000, 1000, 0.0, 150.0, 0.0, 0.15, None, None, 0.0, 1.0),
        ("flat", experiment.CONTINUOUS, 100, 100, 0.0, 0.0, 4.0, 5.0, 4.0, 0.0, 5.0, 5.0),
        ("few", experiment.RATE, 1, 1000, 1.0, 150.0, 1.0, 0.15, None, None, 0.0, 1.0),
    ]
    got = {r.metric: (r.lift, r.p_value, r.ci_b_low, r.ci_b_high, r.significant) for r in experiment.arm_test(spark.createDataFrame(rows, ARMS)).collect()}
    assert got["rate"] == (pytest.approx(0.5), pytest.approx(0.000723241, rel=1e-4), pytest.approx(0.1278689, abs=1e-6), pytest.approx(0.1721311, abs=1e-6), "Yes")
    assert got["mean"] == (0.0, pytest.approx(1.0), pytest.approx(4.6031566, abs=1e-5), pytest.approx(5.3968434, abs=1e-5), "No")
    assert got["none"] == (0.0, 1.0, 0.15, 0.15, "No (No Successes)")
    assert got["flat"] == (0.25, 1.0, 5.0, 5.0, "No (No Variance)")
    assert got["few"] == (0.0, 1.0, 0.0, 0.0, "No (Low Volume)")


def test_result_sheet_and_its_export(spark, scratch):
    scorecard = spark.createDataFrame(
        [("Session CVR", 0.08, 0.1, 0.25, 0.13704, "No", 0.0153), ("Revenue Per Session (RPES)", 600.0, 660.0, 0.1, None, "No", 0.2),
         ("Checkout-to-Purchase", 0.75, 0.72, -0.04, 0.5, "No", None)],
        "metric string, mean_a double, mean_b double, lift double, p_value double, significant string, margin double",
    )
    baseline = spark.createDataFrame([(200, 1_000_000.0, 0.2)], "base_orders long, base_revenue double, avg_margin double")
    sheet = dashboard.experiment_results(scorecard, impact.impact_scenarios(baseline, scorecard), "SHIP", "Start small, then grow.")
    ranges = ["₹-90,000 — ₹10,000", "₹50,000 — ₹150,000", "₹200,000 — ₹300,000"]
    same = ["SHIP", "Start small, then grow.", *ranges]
    want = {
        "Session CVR": ["0.0800", "0.1000", "+25.00%", "±1.53%", 0.137, "No", *same],
        "Revenue Per Session (RPES)": ["600.0000", "660.0000", "+10.00%", "±20.00%", None, "No", *same],
        "Checkout-to-Purchase": ["0.7500", "0.7200", "-4.00%", None, 0.5, "No", *same],
    }
    assert {r[0]: list(r)[1:] for r in sheet.collect()} == want
    write_results(sheet, f"{scratch}/results")
    (path,) = glob.glob(f"{scratch}/results/*.csv")
    with open(path, encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["Metric", "Variant A", "Variant B", "Lift %", "Confidence Range", "P-Value", "Significant", "decision", "recommendation",
                       "impact_Worst_Case", "impact_Base_Case", "impact_Best_Case"]
    assert {r[0]: r[-3:] for r in rows[1:]} == dict.fromkeys(want, ranges)
