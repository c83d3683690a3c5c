"""The parts of the wide session table against the whole."""

from checkoutlens.operators.marts import MASTER_COLUMNS
from checkoutlens.plans.pipeline import ShopPipeline

PARTS = [
    ["variant", "device"], ["variant_label", "week", "has_purchase", "time_to_cart_sec"], ["net_amount", "city_tier"],
    ["payment_method", "order_ts", "lifetime_sessions"], ["margin_proxy", "top_category", "repeat_rate_flag", "user_value_band"],
    MASTER_COLUMNS,
]


def test_parts_equal_the_whole(spark, odd_dir):
    pipeline = ShopPipeline(spark, odd_dir)
    whole = pipeline.master
    for columns in PARTS:
        part, want = pipeline.session_table(*columns), whole.select(*columns)
        assert part.dtypes == want.dtypes
        assert part.exceptAll(want).isEmpty() and want.exceptAll(part).isEmpty(), columns


def test_tables_that_no_column_needs_are_not_read(spark, odd_dir):
    plan = ShopPipeline(spark, odd_dir).session_table("variant", "device")._jdf.queryExecution().optimizedPlan().toString()
    assert "event_ts" not in plan and "net_amount" not in plan and "quantity" not in plan
