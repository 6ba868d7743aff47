"""DuckDB twins of the jobs in :mod:`clicklens.jobs`, assembled into whole statements.

Each statement runs over the raw tables registered as views under their own
names (``shop_events``, ``visit_actions``, ``user_profiles``,
``analysis_tasks``). The loaders' SQL twins come first as common table
expressions; the per-query SQL lives beside each operator. Jobs whose result
is a seeded choice, a hash assignment, a mined model or an estimate have no
twin here; their tests check them by other means.
"""

from __future__ import annotations

from clicklens import jobs
from clicklens.operators import audiences, baskets, categories, feed, journeys, paths, sessions, shop, tiers
from clicklens.plans import params, tasks
from clicklens.sources import loaders
from clicklens.streaming import jobs as streams

_BASE = ",\n".join([
    loaders.LOADED_SHOP_EVENTS_SQL,
    loaders.LOADED_VISIT_ACTIONS_SQL,
    loaders.LOADED_USER_PROFILES_SQL,
    feed.FEED_ACTIONS_SQL,
    f"params AS ({params.PARSE_TASK_PARAMS_SQL})",
])


def _statement(body: str) -> str:
    return f"WITH {_BASE}\nSELECT * FROM (\n{body}\n) q"


def _touches(source: str) -> str:
    return categories.CATEGORY_TOUCHES_SQL.format(source=source)


def _stats(source: str) -> str:
    return categories.CATEGORY_STATS_SQL.format(touches=_touches(source))


def _top(source: str) -> str:
    return categories.TOP_CATEGORIES_SQL.format(stats=_stats(source))


def _metrics(source: str) -> str:
    return sessions.SESSION_METRICS_SQL.format(source=source)


def _session_stats(source: str) -> str:
    return sessions.SESSION_STATS_SQL.format(metrics=_metrics(source))


def _rows(source: str = "actions") -> str:
    return paths.PATH_ROWS_SQL.format(source=source)


def _features() -> str:
    return tiers.USER_FEATURES_SQL


def _tiers(features: str, vip_spend: str = "AND total_spend >= 100") -> str:
    return tiers.USER_TIERS_SQL.format(features=features, vip_spend=vip_spend)


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB statement."""
    ws = loaders.SQL_WHITESPACE
    watched = ", ".join(f"'{v.strip().lower()}'" for v in jobs.WATCHED_CATEGORIES)
    conversion = paths.page_conversion_sql(jobs.STANDARD_FLOW)
    shop_tiers = _tiers(_features())
    shop_tier_stats = tiers.TIER_STATS_SQL.format(tiers=shop_tiers)
    bodies = {
        "load_shop_events": loaders.LOAD_SHOP_EVENTS_SQL,
        "load_visit_actions": loaders.LOAD_VISIT_ACTIONS_SQL,
        "load_user_profiles": loaders.LOAD_USER_PROFILES_SQL,
        "events_to_actions": feed.EVENTS_TO_ACTIONS_SQL,
        "prepare_feed_tables": feed.EVENTS_TO_ACTIONS_SQL,
        "sample_events": feed.sample_events_sql(jobs.EVENT_SAMPLE_RATE, jobs.SAMPLE_SEED),
        "dataset_counts": feed.DATASET_COUNTS_SQL,
        "dedupe_shop_events": feed.DEDUPE_SHOP_EVENTS_SQL,
        "action_quality_report": feed.ACTION_QUALITY_REPORT_SQL,
        "category_touches": _touches("actions"),
        "category_counts": categories.CATEGORY_COUNTS_SQL.format(touches=_touches("actions")),
        "category_stats": _stats("actions"),
        "top_categories": _top("actions"),
        "shop_top_categories": _top("feed_actions"),
        "daily_top_categories": categories.DAILY_TOP_CATEGORIES_SQL.format(touches=_touches("actions")),
        "category_series": categories.CATEGORY_SERIES_SQL.format(top=_top("actions")),
        "actions_touching_categories": categories.ACTIONS_TOUCHING_CATEGORIES_SQL.format(ws=ws, values=watched),
        "category_funnel": shop.CATEGORY_FUNNEL_SQL,
        "brand_revenue": shop.BRAND_REVENUE_SQL,
        "daily_active_users": shop.DAILY_ACTIVE_USERS_SQL,
        "revenue_by_category_day": shop.REVENUE_BY_CATEGORY_DAY_SQL,
        "repeat_buyers": shop.REPEAT_BUYERS_SQL,
        "hourly_traffic_profile": shop.HOURLY_TRAFFIC_PROFILE_SQL,
        "new_users_per_day": shop.NEW_USERS_PER_DAY_SQL,
        "cart_abandonment": shop.CART_ABANDONMENT_SQL,
        "long_sessions": sessions.LONG_SESSIONS_SQL,
        "page_transitions": paths.PAGE_TRANSITIONS_SQL.format(rows=_rows()),
        "page_sessions": paths.PAGE_SESSIONS_SQL.format(rows=_rows()),
        "hop_sessions": paths.HOP_SESSIONS_SQL.format(transitions=paths.PAGE_TRANSITIONS_SQL.format(rows=_rows())),
        "page_conversion": conversion,
        "shop_page_conversion": paths.page_conversion_sql(jobs.STANDARD_FLOW, "feed_actions"),
        "conversion_report": paths.CONVERSION_REPORT_SQL.format(rates=conversion),
        "top_page_paths": paths.TOP_PAGE_PATHS_SQL.format(rows=_rows()),
        "conversion_by_city": paths.conversion_by_city_sql(jobs.STANDARD_FLOW),
        "session_metrics": _metrics("actions"),
        "session_stats": _session_stats("actions"),
        "shop_session_stats": _session_stats("feed_actions"),
        "daily_session_stats": sessions.DAILY_SESSION_STATS_SQL.format(metrics=_metrics("actions")),
        "session_stats_by_city": sessions.SESSION_STATS_BY_CITY_SQL,
        "duration_distribution": sessions.DURATION_DISTRIBUTION_SQL.format(stats=_session_stats("actions")),
        "step_distribution": sessions.STEP_DISTRIBUTION_SQL.format(stats=_session_stats("actions")),
        "cohort_actions": sessions.COHORT_ACTIONS_SQL.format(ws=ws),
        "matching_sessions": sessions.MATCHING_SESSIONS_SQL,
        "user_features": _features(),
        "user_features_from_actions": tiers.USER_FEATURES_FROM_ACTIONS_SQL,
        "user_tiers": shop_tiers,
        "tier_stats": shop_tier_stats,
        "tier_distribution": tiers.TIER_DISTRIBUTION_SQL.format(stats=shop_tier_stats),
        "action_tier_stats": tiers.TIER_STATS_SQL.format(
            tiers=_tiers(tiers.USER_FEATURES_FROM_ACTIONS_SQL, vip_spend="")),
        "purchase_baskets": baskets.PURCHASE_BASKETS_SQL,
        "related_products": baskets.RELATED_PRODUCTS_SQL,
        "rfm_scores": tiers.RFM_SCORES_SQL.format(features=_features()),
        "session_funnel_by_day": shop.SESSION_FUNNEL_BY_DAY_SQL,
        "brand_funnel": shop.BRAND_FUNNEL_SQL,
        "session_paths_by_tier": paths.SESSION_PATHS_BY_TIER_SQL.format(
            rows=paths.PATH_ROWS_SQL.format(source="actions"),
            tiers=_tiers(tiers.USER_FEATURES_FROM_ACTIONS_SQL, vip_spend="")),
        "stream_top_categories": _top("actions"),
        "category_affinity_by_tier": shop.CATEGORY_AFFINITY_BY_TIER_SQL.format(tiers=shop_tiers),
        "bought_together_pairs": baskets.BOUGHT_TOGETHER_PAIRS_SQL.format(baskets=baskets.PURCHASE_BASKETS_SQL),
    }
    flow = ", ".join(f"({k}, {page})" for k, page in enumerate(jobs.STANDARD_FLOW, 1))
    keys = " AND ".join(f"{c} IS NOT NULL" for c in jobs.ACTION_KEYS)
    bodies.update({
        "drop_missing_keys": f"SELECT * FROM actions WHERE {keys}",
        "page_flow_funnel": journeys.PAGE_FLOW_FUNNEL_SQL.format(steps=flow),
        "attribute_purchases": journeys.ATTRIBUTE_PURCHASES_SQL,
        "return_purchases": journeys.RETURN_PURCHASES_SQL,
        "sales_subtotals": shop.SALES_SUBTOTALS_SQL,
        "audience_overlap": audiences.AUDIENCE_OVERLAP_SQL,
    })
    bodies.update(_task_bodies(ws))
    rules = baskets.association_rules_sql(baskets.PURCHASE_BASKETS_SQL)
    top = baskets.TOP_RULES_SQL.format(rules=rules)
    task_rules = baskets.association_rules_sql(baskets.PURCHASE_BASKETS_SQL, 0.02, 0.3)
    bodies.update({
        "frequent_itemsets": baskets.frequent_itemsets_sql(baskets.PURCHASE_BASKETS_SQL),
        "association_rules": rules,
        "top_rules": top,
        "rule_report": baskets.RULE_REPORT_SQL.format(top=top),
        "run_association_task": f"SELECT CAST({jobs.ASSOCIATION_TASK} AS BIGINT) AS task_id, * FROM ("
                                + baskets.TOP_RULES_SQL.format(rules=task_rules) + ") t",
    })
    bodies.update({
        "stream_ingest_shop_events": loaders.LOAD_SHOP_EVENTS_SQL,
        "stream_dedupe_shop_events": streams.DEDUPE_STREAM_SQL,
        "stream_category_stats": _stats("actions"),
        "stream_session_stats": _session_stats("actions"),
        "stream_hourly_active_users": streams.HOURLY_ACTIVE_USERS_SQL,
        "stream_daily_active_users": streams.DAILY_ACTIVE_USERS_SQL.format(daily=shop.DAILY_ACTIVE_USERS_SQL),
        "stream_cart_outcomes": streams.CART_OUTCOMES_SQL,
        "stream_tier_stats": shop_tier_stats,
    })
    return {name: _statement(body) for name, body in bodies.items()}


def _task_bodies(ws: str) -> dict[str, str]:
    """Twins of the task runs and stored-result jobs with a fixed answer."""
    def dated_top(task_id: int) -> str:
        dated = tasks.dated_actions_sql(task_id)
        touches = categories.CATEGORY_TOUCHES_SQL.format(source=f"({dated})")
        return categories.TOP_CATEGORIES_SQL.format(stats=categories.CATEGORY_STATS_SQL.format(touches=touches))

    session, top10, profile = jobs.SESSION_TASK, jobs.TOP10_TASK, jobs.PROFILE_TASK
    cohort = f"""SELECT * FROM ({tasks.dated_actions_sql(session)}) d WHERE user_id IN (
  SELECT user_id FROM users WHERE age BETWEEN 18 AND 60 AND lower(trim(sex, {ws})) = 'female'
    AND professional IN ('engineer', 'teacher', 'nurse') AND city IN ('Qarvessa', 'Lunmere', 'Vedaro'))"""
    matched = f"""SELECT * FROM ({cohort}) c WHERE session_id IN (
  SELECT session_id FROM ({cohort}) h
  WHERE search_keyword IN ('thermos', 'kettle', 'teapot') OR click_category_id IN ('1', '2', '3', '4', '5'))"""
    stats = sessions.SESSION_STATS_SQL.format(metrics=sessions.SESSION_METRICS_SQL.format(source=f"({matched})"))
    shop_tier_stats = tiers.TIER_STATS_SQL.format(tiers=_tiers(_features()))
    rates = paths.page_conversion_sql(jobs.STANDARD_FLOW, f"({tasks.dated_actions_sql(session)})")
    return {
        "parse_task_params": params.PARSE_TASK_PARAMS_SQL,
        "read_task_results": tasks.READ_TASK_RESULTS_SQL.format(task_id=session),
        "export_results_to_database": "SELECT * FROM top_category_results",
        "run_top10_task": f"SELECT CAST({top10} AS BIGINT) AS task_id, * FROM ({dated_top(top10)}) t",
        "replace_task_results": tasks.REPLACE_TASK_RESULTS_SQL.format(task_id=top10, top=dated_top(top10)),
        "upsert_page_rates": tasks.UPSERT_PAGE_RATES_SQL.format(task_id=session, rates=rates),
        "run_session_task": f"SELECT CAST({session} AS BIGINT) AS task_id, * FROM ({stats}) s",
        "run_profile_task": f"SELECT CAST({profile} AS BIGINT) AS task_id, * FROM ({shop_tier_stats}) s",
        "run_pending_tasks": tasks.TASK_OUTCOMES_SQL.format(state="CREATED"),
        "resume_interrupted_tasks": tasks.TASK_OUTCOMES_SQL.format(state="RUNNING"),
    }
