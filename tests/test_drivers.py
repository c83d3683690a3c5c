"""The purchase regression against one fitted visit by visit, and its edge cases."""

import numpy as np
import pandas as pd
import pytest

from checkoutlens.operators import drivers
from checkoutlens.plans import jobs
from checkoutlens.plans.pipeline import ShopPipeline

SCHEMA = "variant string, channel string, is_new_user int, city_tier int, has_purchase int"


def _by_visit(rows: pd.DataFrame) -> dict:
    """The same model from one row per visit, by plain Newton steps on dummy columns."""
    rows = rows[rows.variant.isin(["a", "b"])]
    named = pd.DataFrame({f: rows[f].map(lambda v: "unknown" if pd.isna(v) else v if isinstance(v, str) else str(int(v))) for f in drivers.FACTORS})
    x = pd.get_dummies(named, prefix_sep="=", drop_first=True, dtype=float)
    names, y = list(x.columns), rows.has_purchase.to_numpy(float)
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[0, 0] = 0
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        second = x.T @ (x * (p * (1 - p))[:, None]) + ridge
        beta += np.linalg.solve(second, x.T @ (y - p) - ridge @ beta)
    error = np.sqrt(np.diag(np.linalg.inv(second)))
    return {tuple(name.split("=")): (int(x[:, i].sum()), *np.exp([beta[i], beta[i] - 1.959964 * error[i], beta[i] + 1.959964 * error[i]])) for i, name in enumerate(names, 1)}


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_effects_equal_a_fit_of_single_visits(spark, data, request):
    folder = request.getfixturevalue(data)
    want = _by_visit(ShopPipeline(spark, folder).session_table(*SCHEMA.replace(" string", "").replace(" int", "").split(", ")).toPandas())
    got = {(r.factor, r.value): tuple(r)[2:] for r in jobs.conversion_drivers(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for key, effect in want.items():
        assert got[key] == pytest.approx(effect, rel=1e-6), key


def test_a_value_whose_visits_all_buy_has_a_finite_effect(spark):
    rows = [("a", "seo", 1, None, i % 2) for i in range(20)] + [("b", "seo", 1, None, 1)] * 20 + [("web", "ads", 0, 1, 0)]
    (r,) = drivers.conversion_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r.factor, r.value, r.sessions) == ("variant", "b", 20)
    assert 1 < r.odds_low < r.odds_ratio < r.odds_high < float("inf")


@pytest.mark.parametrize("rows", [[], [("a", "seo", 1, 1, 0), ("b", "ads", 0, 2, 0)], [("a", "seo", 1, 1, 1), ("b", "ads", 0, 2, 1)]])
def test_one_outcome_gives_no_row(spark, rows):
    assert drivers.conversion_drivers(spark.createDataFrame(rows, SCHEMA)).isEmpty()
