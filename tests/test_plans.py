"""Physical plans: JVM-only batch work, per-task group limits, pushed-down scans."""

from __future__ import annotations

import os

import pytest

from eventide.plans import arrival, items, market, pages, payments, quality, shoppers, traffic
from eventide.sources import ingest
from tests.conftest import data_root

BATCH_QUERIES = [
    items.item_window_counts_query, items.hot_items_query, items.hot_items_sql_query,
    items.hot_items_list_query, items.hot_categories_query,
    items.item_daily_behavior_counts_query, ingest.ingest_behavior_log_query,
    ingest.ingest_access_log_query, ingest.access_log_rejects_query,
    quality.input_quality_report_query, arrival.late_behavior_rows_query,
    arrival.hot_pages_late_lines_query, market.channel_stats_query,
    market.channel_unique_devices_query,
    
    
    
    payments.reconcile_payments_query, payments.reconcile_payments_untimed_query,
    payments.reconciliation_by_channel_query, pages.page_window_counts_query,
    pages.hot_pages_query, pages.hot_pages_list_query, pages.hot_ips_query,
    pages.page_unique_ips_approx_query, traffic.page_views_query,
    traffic.unique_visitors_query, traffic.unique_visitors_bitmap_query,
    traffic.unique_visitors_approx_query, traffic.hourly_traffic_summary_query,
    traffic.daily_traffic_summary_query,
]

TOP_N_QUERIES = [items.hot_items_query, items.hot_items_sql_query, items.hot_categories_query,
                 pages.hot_pages_query, pages.hot_ips_query]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, query):
    plan = _plan(query(spark, _data()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


@pytest.mark.parametrize("query", TOP_N_QUERIES, ids=lambda q: q.__name__)
def test_top_n_limits_each_task_before_the_shuffle(spark, query):
    plan = _plan(query(spark, _data()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_page_view_filter_reaches_the_scan(spark):
    plan = _plan(traffic.page_views_query(spark, _data()))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(behavior,pv)" in pushed[:pushed.index("]")]
    assert "ReadSchema: struct<behavior:string,ts_s:bigint>" in plan


def test_sliding_counts_shuffle_pane_rows_not_window_rows(spark):
    plan = _plan(items.item_window_counts_query(spark, _data()))
    # the window fan-out (explode) runs after the routing exchange, never before it
    routing = plan.index("REPARTITION_BY_NUM")
    fan_out = plan.index("explode(sequence")
    assert fan_out < routing


def test_settlement_joins_charges_only(spark):
    plan = payments.order_settlement_query(spark, _data())._jdf.queryExecution().optimizedPlan().toString()
    # creations and payments keep out of the join with receipts, so their times are never sorted for it
    assert "min(" not in plan[plan.index("Join "):]


def test_funnel_never_joins_all_viewers(spark):
    plan = shoppers.purchase_funnel_query(spark, _data())._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "Join LeftOuter" not in plan
    assert "first_cart" in plan[plan.index("Join Inner"):]
