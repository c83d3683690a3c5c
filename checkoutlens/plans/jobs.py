"""Named jobs over a folder of raw shop tables.

Each function takes a SparkSession and the folder holding the raw tables
(``web_sessions``, ``session_events``, ``shop_orders``, ``order_items``,
``products``, ``shoppers``, ``campaigns``, one Parquet each) and returns a
DataFrame.  Every call starts from the raw tables.  Stages that it reads more
than once, such as the wide session table, are written under the session's
checkpoint folder when one is set, so a call may already run Spark jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from checkoutlens.functions.text import normalize_string_columns
from checkoutlens.operators import (
    campaigns, carts, cleaning, cohorts, dashboard, drivers, experiment, funnel, impact, kpis, marts, outliers, pages, paths, products, reconciliation, recovery,
    references, relations, segments,
)
from checkoutlens.plans.pipeline import ShopPipeline
from checkoutlens.sources import marts_io
from checkoutlens.sources.raw import column_profile, read_exports, read_raw_table
from checkoutlens.sources.schemas import FACT_SESSIONS
from checkoutlens.sources.stages import materialize, replace_table, tables_folder

# Columns of the wide session table that each analysis reads.
FLAGS = tuple(f"has_{step}" for step in marts.FUNNEL_STEPS)
TIMES = ("time_to_cart_sec", "time_to_checkout_sec", "time_to_payment_sec", "time_to_purchase_sec")
HEADLINE = ("variant", "has_purchase", "net_amount", "has_begin_checkout")
SEGMENTS = ("device", "channel", "is_new_user", "city_tier", "segment", "top_category")
HTE = ("variant", "has_purchase", "channel", "is_new_user", "city_tier")
KPIS = (
    "week", "variant_label", "user_id", *FLAGS, "gross_amount", "net_amount", "discount_amount", "margin_proxy",
    "repeat_rate_flag", "time_to_purchase_sec",
)
CELLS = ("session_id", "device", "channel", "variant", "has_purchase", "net_amount")
MEMBERS = ("channel", "city_tier", "is_new_user", "segment")


def _p(spark: SparkSession, data_dir: str) -> ShopPipeline:
    return ShopPipeline(spark, data_dir)


def _sessions(spark: SparkSession, data_dir: str, *columns: str, passes: int = 1) -> DataFrame:
    """``columns`` of the wide session table, written first if read in several ``passes``."""
    df = _p(spark, data_dir).session_table(*dict.fromkeys(columns))
    return materialize(df, "sessions") if passes > 1 else df


def _facts(spark: SparkSession, data_dir: str, *columns: str, passes: int = 1) -> DataFrame:
    """The same of the session mart."""
    df = _p(spark, data_dir).session_facts(*dict.fromkeys(columns))
    return materialize(df, "facts") if passes > 1 else df


# ----------------------------------------------------------------- cleaning
def _clean_one(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return cleaning.CLEANERS[name](read_raw_table(spark, data_dir, name))

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"The cleaned ``{name}`` table."
    return job


clean_sessions = _clean_one("web_sessions")
clean_session_events = _clean_one("session_events")
clean_orders = _clean_one("shop_orders")
clean_order_items = _clean_one("order_items")
clean_products = _clean_one("products")
clean_shoppers = _clean_one("shoppers")
clean_campaigns = _clean_one("campaigns")


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return cleaning.quality_profile(p.raw, p.clean)


# ----------------------------------------------------------------- outliers
def order_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).fences


def approx_order_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_iqr_fences(_p(spark, data_dir).clean["shop_orders"])


def cap_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).capped_orders


def capping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return outliers.capping_audit(p.clean["shop_orders"], p.capped_orders)


# -------------------------------------------------------------------- marts
def session_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.session_step_times(_p(spark, data_dir).mart_events)


def build_fact_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The session mart, written as ``fact_sessions`` in place of the earlier one."""
    return replace_table(ShopPipeline(spark, data_dir, materialize_master=False).fact_sessions, "fact_sessions", out_dir)


def order_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_basket_summary(_p(spark, data_dir).lines)


def order_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_category_mix(_p(spark, data_dir).lines)


def build_fact_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The order mart, written as ``fact_orders`` in place of the earlier one."""
    return replace_table(ShopPipeline(spark, data_dir, materialize_master=False).fact_orders, "fact_orders", out_dir)


def user_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    return marts.user_value_bands(p.clean["shoppers"], p.fact_orders)


def build_dim_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The user dimension, written as ``dim_users_enriched`` in place of the earlier one."""
    p = _p(spark, data_dir)
    # Sessions are only counted here, and orders need no basket.
    orders = marts.bare_orders(p.capped_orders)
    return replace_table(marts.dim_users(p.clean["shoppers"], p.clean["web_sessions"], orders), "dim_users_enriched", out_dir)


def build_master_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).master


def raw_to_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Batch job: read and clean the raw tables, cap order outliers and write
    fact_sessions, fact_orders and dim_users_enriched to ``out_dir``, replacing
    earlier copies, with the cleaned ``campaigns`` beside them.  Returns the
    written row count of each mart."""
    out_dir = tables_folder(spark, out_dir)
    p = ShopPipeline(spark, data_dir, materialize_master=False)
    # Capped orders feed both facts: write them once.  The user dimension is
    # built from the written facts, so no mart is computed twice.
    capped = materialize(p.capped_orders, "capped-orders")
    facts = {
        "fact_sessions": marts.fact_sessions(p.clean["web_sessions"], p.mart_events, capped),
        "fact_orders": marts.fact_orders(capped, p.clean["order_items"], p.clean["products"]),
    }
    marts_io.write_marts({**facts, "campaigns": p.clean["campaigns"]}, out_dir, fmt)
    written = {name: marts_io.read_mart(spark, out_dir, name, fmt) for name in facts}
    users = marts.dim_users(p.clean["shoppers"], written["fact_sessions"], written["fact_orders"])
    marts_io.write_marts({"dim_users_enriched": users}, out_dir, fmt)
    return marts_io.mart_row_counts(spark, out_dir, fmt)


def dashboard_extract(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Dashboard entry job: the long-form funnel extract of the written session
    mart.  Writes the marts first when no folder of written marts is given."""
    return dashboard.funnel_extract(_written_marts(spark, data_dir, marts_dir)["fact_sessions"])


def _written_marts(spark: SparkSession, data_dir: str, marts_dir: str | None) -> dict[str, DataFrame]:
    """The marts in ``marts_dir``; without one, those of ``data_dir`` written first."""
    if marts_dir is None:
        raw_to_marts(spark, data_dir).collect()
    return marts_io.read_marts(spark, tables_folder(spark, marts_dir))


def related_measures(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Dashboard measures per arm from the three written marts, related by user and visit."""
    m = _written_marts(spark, data_dir, marts_dir)
    return relations.related_measures(m["fact_sessions"], m["dim_users_enriched"], m["fact_orders"])


def arm_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users who saw one test arm or both."""
    return relations.arm_exposure(_facts(spark, data_dir, "variant", "user_id", "has_purchase", "net_amount"))


def load_raw_exports(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lands the shop's export files as seven typed tables, in place of the earlier
    ones, and returns rows, nulls and distinct values of each of their columns."""
    landed = {name: replace_table(df, f"landed_{name}", out_dir) for name, df in read_exports(spark, export_dir).items()}
    return reduce(DataFrame.unionByName, [column_profile(name, df) for name, df in landed.items()])


# --------------------------------------------------------------- experiment
def arm_summary(spark, data_dir):
    return experiment.arm_summary(_sessions(spark, data_dir, "variant", *experiment.SUMMARY_METRICS))


def srm_check(spark, data_dir):
    return experiment.srm_check(_sessions(spark, data_dir, "variant"))


def balance_crosstab(spark, data_dir):
    return experiment.balance_crosstab(_sessions(spark, data_dir, "variant", "device", "channel"))


def users_per_variant(spark, data_dir):
    return experiment.users_per_variant(_facts(spark, data_dir, "variant", "user_id"))


def approx_users_per_variant(spark, data_dir):
    return experiment.approx_users_per_variant(_facts(spark, data_dir, "variant", "user_id"))


def ab_scorecard(spark, data_dir):
    return experiment.ab_scorecard(_sessions(spark, data_dir, *HEADLINE))


def time_to_step_test(spark, data_dir):
    return experiment.time_to_step_test(_sessions(spark, data_dir, "variant", *TIMES, passes=2))


# ----------------------------------------------------------------- segments
def segment_sizes(spark, data_dir):
    return segments.segment_sizes(_sessions(spark, data_dir, *SEGMENTS))


def segment_deep_dive(spark, data_dir):
    return segments.segment_deep_dive(_sessions(spark, data_dir, *SEGMENTS, *HEADLINE, "variant_label"))


def top_segments(spark, data_dir):
    return segments.top_segments(segments.segment_deep_dive(_sessions(spark, data_dir, *SEGMENTS, *HEADLINE, "variant_label")))


def hte_lift(spark, data_dir):
    return segments.hte_lift(_sessions(spark, data_dir, *HTE))


def best_worst_segment(spark, data_dir):
    return segments.best_worst_segment(segments.hte_lift(_sessions(spark, data_dir, *HTE)))


def followup_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest lift that a 14-day follow-up test could detect in each segment."""
    return segments.followup_test_plan(_sessions(spark, data_dir, *HTE, "start_ts", passes=2))


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effect of arm, channel, user type and city tier on purchases, each with the others held equal."""
    return drivers.conversion_drivers(_sessions(spark, data_dir, *HTE))


# ------------------------------------------------------------------- funnel
def funnel_counts(spark, data_dir):
    return funnel.funnel_counts(_sessions(spark, data_dir, "variant_label", *FLAGS))


def funnel_dropoff(spark, data_dir):
    return funnel.funnel_dropoff(funnel.funnel_counts(_sessions(spark, data_dir, "variant_label", *FLAGS)))


def funnel_pct_of_first(spark, data_dir):
    return funnel.funnel_pct_of_first(funnel.funnel_counts(_sessions(spark, data_dir, "variant_label", *FLAGS)))


def worst_funnel_step(spark, data_dir):
    return funnel.worst_step(funnel.funnel_dropoff(funnel.funnel_counts(_sessions(spark, data_dir, "variant_label", *FLAGS))))


def dropoff_comparison(spark, data_dir):
    return funnel.dropoff_comparison(_sessions(spark, data_dir, "variant_label", *FLAGS, *TIMES, passes=2))


def top_conversion_leaks(spark, data_dir):
    return funnel.top_leaks(funnel.dropoff_comparison(_sessions(spark, data_dir, "variant_label", *FLAGS, *TIMES, passes=2)))


def median_time_to_step(spark, data_dir):
    return funnel.median_time_to_step(_sessions(spark, data_dir, "variant_label", *TIMES, passes=2))


def time_to_step_distribution(spark, data_dir):
    return funnel.time_to_step_distribution(_sessions(spark, data_dir, "variant_label", *TIMES, passes=2))


def stage_durations(spark, data_dir):
    return funnel.stage_durations(_facts(spark, data_dir, "variant", *TIMES, passes=2))


def speed_penalty(spark, data_dir):
    return funnel.speed_penalty(_facts(spark, data_dir, "variant", *TIMES, passes=2))


def funnel_step_lift(spark, data_dir):
    return funnel.funnel_step_lift(_facts(spark, data_dir, "variant", *FLAGS))


def dropoff_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits without a purchase whose user buys in a later one, by arm and furthest step."""
    lost = recovery.lost_visits(_facts(spark, data_dir, "variant", "user_id", "start_ts", *FLAGS, passes=2))
    return recovery.dropoff_recovery(materialize(lost, "lost-visits"))


# --------------------------------------------------------------------- KPIs
def segment_cvr(spark, data_dir):
    return kpis.segment_cvr(_sessions(spark, data_dir, "variant_label", "has_purchase", "device", "channel"))


def payment_success_by_method(spark, data_dir):
    return kpis.payment_success_by_method(_sessions(spark, data_dir, "variant_label", "has_purchase", "has_payment_attempt", "payment_method"))


def weekly_kpis(spark, data_dir):
    return kpis.weekly_kpis(_sessions(spark, data_dir, *KPIS, passes=2))


def variant_kpis(spark, data_dir):
    return kpis.variant_kpis(_sessions(spark, data_dir, *KPIS, passes=2))


def kpi_scorecard(spark, data_dir):
    return kpis.kpi_scorecard(_sessions(spark, data_dir, *KPIS, passes=2))


def sliced_kpi_scorecard(spark, data_dir, members=kpis.DEFAULT_SLICE):
    return kpis.sliced_kpi_scorecard(_sessions(spark, data_dir, *KPIS, *members, passes=2), members)


def ccr_lift_vs_previous_week(spark, data_dir):
    return kpis.ccr_lift_vs_previous_week(kpis.weekly_kpis(_sessions(spark, data_dir, *KPIS, passes=2)))


def repeat_purchase_rates(spark, data_dir):
    return kpis.repeat_purchase_rates(_sessions(spark, data_dir, "variant_label", "user_id", "repeat_rate_flag"))


def approx_weekly_median_time(spark, data_dir):
    return kpis.approx_weekly_median_time(_sessions(spark, data_dir, "week", "variant_label", "time_to_purchase_sec", passes=2))


# ---------------------------------------------------------------- dashboard
def segment_heatmap(spark, data_dir):
    p = _p(spark, data_dir)
    facts = materialize(p.session_facts(*dict.fromkeys((*CELLS, *HEADLINE, "user_id"))), "facts")
    verdict = dashboard.overall_verdict(experiment.ab_scorecard(marts.repeat_listed(facts, p.clean["shoppers"])))
    return dashboard.segment_heatmap(facts, verdict)


def segment_rpes_lift(spark, data_dir):
    return dashboard.segment_rpes_lift(_facts(spark, data_dir, *CELLS))


def rpes_percent_of_total(spark, data_dir):
    return dashboard.rpes_percent_of_total(_facts(spark, data_dir, *CELLS))


def lift_band(spark, data_dir):
    return dashboard.lift_band(experiment.ab_scorecard(_sessions(spark, data_dir, *HEADLINE)))


def result_tiles(spark, data_dir, decision: str = "ITERATE", recommendation: str = ""):
    return dashboard.result_tiles(experiment.ab_scorecard(_sessions(spark, data_dir, *HEADLINE)), decision, recommendation)


def experiment_results(spark, data_dir, decision: str = "ITERATE", recommendation: str = "", csv_dir: str | None = None):
    """The result sheet of the experiment, also exported as CSV to ``csv_dir`` if given."""
    m = _sessions(spark, data_dir, *HEADLINE, "margin_proxy", passes=2)
    scorecard = materialize(experiment.ab_scorecard(m), "scorecard")
    sheet = dashboard.experiment_results(scorecard, impact.impact_scenarios(impact.impact_baseline(m), scorecard), decision, recommendation)
    if csv_dir:
        marts_io.write_results(sheet, csv_dir)
    return sheet


# ------------------------------------------------------------------- impact
def impact_baseline(spark, data_dir):
    return impact.impact_baseline(_sessions(spark, data_dir, *HEADLINE, "margin_proxy"))


def impact_scenarios(spark, data_dir):
    m = _sessions(spark, data_dir, *HEADLINE, "margin_proxy", passes=2)
    return impact.impact_scenarios(impact.impact_baseline(m), experiment.ab_scorecard(m))


def seasonal_projection(spark, data_dir):
    m = _sessions(spark, data_dir, *HEADLINE, *KPIS, passes=2)
    scen = impact.impact_scenarios(impact.impact_baseline(m), experiment.ab_scorecard(m))
    return impact.seasonal_projection(kpis.weekly_kpis(m), scen)


# -------------------------------------------------------------------- pages
def executive_summary(spark, data_dir, decision: str = "ITERATE", recommendation: str = ""):
    return pages.executive_summary(_sessions(spark, data_dir, *HEADLINE, *KPIS, passes=2), decision, recommendation)


def experiment_deep_dive(spark, data_dir, members=pages.PAGE_MEMBERS):
    return pages.experiment_deep_dive(_sessions(spark, data_dir, *HEADLINE, *CELLS, "user_id", *(members or ()), passes=2), members)


def funnel_dashboard(spark, data_dir):
    sessions = _facts(spark, data_dir, *FACT_SESSIONS.fieldNames(), passes=2)
    return pages.funnel_dashboard(dashboard.funnel_extract(sessions), sessions)


def segment_explorer(spark, data_dir, members=pages.PAGE_MEMBERS):
    return pages.segment_explorer(_sessions(spark, data_dir, *CELLS, *(members or ()), passes=2), members)


# ---------------------------------------------------------------- campaigns
def campaign_performance(spark, data_dir):
    p = _p(spark, data_dir)
    return campaigns.campaign_performance(p.session_facts("campaign_id", "has_purchase", "net_amount"), p.clean["campaigns"])


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue credited to the latest campaign visit before them."""
    p = _p(spark, data_dir)
    return campaigns.campaign_attribution(p.capped_orders, p.clean["web_sessions"])


# ------------------------------------------------------- actions and orders
def _actions(p: ShopPipeline, *columns: str) -> DataFrame:
    """``columns`` of the tracked actions, text normalized.  Copies stay: the jobs that
    read this count distinct things."""
    return normalize_string_columns(p.raw["session_events"].select(*columns))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors do next after each action, per arm."""
    p = _p(spark, data_dir)
    return paths.action_transitions(_actions(p, "session_id", "event_id", "event_type", "event_ts"), p.clean["web_sessions"])


def action_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late tracked actions reach the server, per type."""
    p = _p(spark, data_dir)
    return paths.action_arrival_lag(_actions(p, *p.raw["session_events"].columns))


def signup_cohort_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and repeat buyers per sign-up week, arm label and week."""
    p = _p(spark, data_dir)
    return cohorts.signup_cohort_repeat(p.clean["shoppers"], p.clean["web_sessions"], p.clean["shop_orders"])


def purchase_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracked purchases against orders, per arm.  Those without a counterpart are
    written as ``unmatched_purchases``, in place of the earlier ones."""
    p = _p(spark, data_dir)
    orders = p.clean["shop_orders"]
    outcomes = materialize(reconciliation.purchase_outcomes(_actions(p, "session_id", "event_type", "event_ts"), orders), "purchase-outcomes")
    replace_table(reconciliation.unmatched_purchases(outcomes, orders), "unmatched_purchases", out_dir)
    return reconciliation.purchase_reconciliation(outcomes, p.clean["web_sessions"])


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and orders of each product."""
    p = _p(spark, data_dir)
    actions = _actions(p, "product_id", "session_id", "event_type", "event_ts")
    return products.product_funnel(p.clean["products"], actions, p.clean["shop_orders"], p.clean["order_items"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance."""
    lines = normalize_string_columns(_p(spark, data_dir).raw["order_items"].select("order_id", "product_id"))
    return products.products_bought_together(materialize(products.order_products(lines), "order-products"))


def abandoned_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Products left in the carts of registered shoppers, written as ``abandoned_carts``
    in place of the earlier list."""
    p = _p(spark, data_dir)
    actions = _actions(p, "session_id", "event_type", "event_ts", "product_id")
    return replace_table(carts.abandoned_carts(p.clean["shoppers"], p.clean["web_sessions"], actions, p.clean["shop_orders"]), "abandoned_carts", out_dir)


def relationship_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reference between the raw tables.  Rows whose key names nothing are written
    as ``unmatched_references``, in place of the earlier ones."""
    p = _p(spark, data_dir)
    values = materialize(references.reference_values(p.clean), "reference-values")
    replace_table(references.unmatched_rows(p.clean, values), "unmatched_references", out_dir)
    return references.relationship_audit(values)
