"""Physical plan shape: built-in expressions only, no cartesian products,
top-k instead of full sorts, column pruning and filters at the scan."""

from __future__ import annotations

import os

import pytest

from clicklens import jobs, schemas
from clicklens.sources.loaders import load_visit_actions, raw_date_prefilter
from clicklens.sources.tables import Tables

PLANNED = [
    "parse_task_params", "events_to_actions", "derive_users", "sample_events", "dataset_counts",
    "action_quality_report", "category_touches", "category_counts", "category_stats", "top_categories",
    "shop_top_categories", "daily_top_categories", "category_series", "actions_touching_categories",
    "category_funnel", "brand_revenue", "daily_active_users", "revenue_by_category_day", "repeat_buyers",
    "hourly_traffic_profile", "new_users_per_day", "cart_abandonment", "long_sessions", "page_transitions",
    "page_sessions", "hop_sessions", "page_conversion", "shop_page_conversion", "conversion_report",
    "top_page_paths", "conversion_by_city", "session_metrics", "session_stats", "shop_session_stats",
    "daily_session_stats", "session_stats_by_city", "duration_distribution", "step_distribution",
    "cohort_actions", "matching_sessions", "sample_sessions", "session_summaries", "session_details",
    "user_features", "user_features_from_actions", "user_tiers", "tier_stats", "tier_distribution",
    "tiers_by_city", "action_tier_stats", "purchase_baskets", "bought_together_pairs", "approx_daily_users",
    "approx_category_reach", "approx_duration_quantiles", "approx_top_products", "monthly_user_retention",
    "keyword_conversion", "rebuild_sessions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    assert "RoundRobinPartitioning" not in plan, f"{name} shuffles its input for no key"


@pytest.mark.parametrize("name", ["top_categories", "brand_revenue", "top_page_paths", "sample_sessions"])
def test_top_k_is_not_a_full_sort(spark, tables, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, tables))


def test_only_needed_columns_are_read(spark, tables):
    plan = _plan(jobs.top_categories(spark, tables))
    assert "ReadSchema: struct<click_category_id:string,order_category_ids:string,pay_category_ids:string>" in plan


def test_date_bounds_reach_the_scan(spark, tables):
    df = Tables(spark, tables).visit_actions_between("2024-01-01", "2024-03-31")
    plan = _plan(df)
    assert "Or(GreaterThanOrEqual(date,2024-01-01),LessThan(date,0))" in plan
    assert "LessThan(date,2024-03" in plan


def test_date_prefilter_keeps_padded_and_edge_dates(spark):
    # Made-up raw dates: padded, trailing text, bounds and outside values.
    texts = [" 2024-01-01", "2024-01-01", "2024-03-31 ", "2024-03-31", "2023-12-31", "2024-04-01", None, "N/A",
             "\t2024-02-10\r"]
    rows = [(t, 1, "s", 1, "2024-01-01 00:00:00", None, "1", 1, "", "", "", "", 1) for t in texts]
    raw = spark.createDataFrame(rows, schemas.RAW_VISIT_ACTIONS)
    from clicklens.operators.sessions import filter_dates

    exact = filter_dates(load_visit_actions(raw), "2024-01-01", "2024-03-31").count()
    pre = filter_dates(load_visit_actions(raw.where(raw_date_prefilter("2024-01-01", "2024-03-31"))),
                       "2024-01-01", "2024-03-31").count()
    assert exact == pre == 5
