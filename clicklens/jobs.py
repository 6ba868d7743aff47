"""Ready-to-run jobs over a folder of exported tables.

Each function takes a SparkSession and the folder holding the exported
tables (``<name>.parquet``) and returns the job's result DataFrame. They are
thin compositions of the loaders in :mod:`clicklens.sources` and the
operators in :mod:`clicklens.operators`, with the standard parameters the
shop's analysts use. Jobs that store results write them into a fresh run
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import schemas
from clicklens.operators import (approx, audiences, baskets, categories, feed, journeys, paths, sampling, sessions, shop,
                                 tiers, visits)
from clicklens.plans.params import parse_task_params as _parse_task_params
from clicklens.sources import parts, writers
from clicklens.sources.tables import Tables
from clicklens.sources.workspace import ensure_checkpoint_dir, new_run_dir

# Standard parameters of the shop's recurring analyses.
STANDARD_FLOW = [1, 2, 3, 4, 5, 6, 7]
COHORT = dict(min_age=18, max_age=60, sex="female", professions=["engineer", "teacher", "nurse"],
              cities=["Qarvessa", "Lunmere", "Vedaro"])
MATCH_KEYWORDS = ["thermos", "kettle", "teapot"]
MATCH_CATEGORIES = ["1", "2", "3", "4", "5"]
SAMPLE_SIZE = 1000
SAMPLE_START, SAMPLE_END = "2024-01-01", "2024-06-30"
SAMPLE_SEED = 42
EVENT_SAMPLE_RATE = 0.1
WATCHED_CATEGORIES = ["7", " 12 ", "N/A"]
ACTION_KEYS = ["user_id", "session_id", "page_id", "action_time"]


# ---------------------------------------------------------------- loading

def load_shop_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the raw feed; write clean events and the quarantine in one pass; return the clean table.

    A further run with the same ``target`` folder replaces the table there;
    one that fails leaves it as it was.
    """
    target = target or new_run_dir(spark, "shop_events")
    writers.write_shop_events(Tables(spark, tables_dir).raw_shop_events(), parts.new_part(target))
    return writers.read_clean_shop_events(spark, parts.whole_parts(spark, target)[-1])


def load_visit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw action log, write it and return the written table."""
    out = new_run_dir(spark, "visit_actions")
    writers.write_table(Tables(spark, tables_dir).visit_actions(), out)
    return writers.read_written(spark, out, schemas.VISIT_ACTIONS)


def load_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim and type the user table to one row per user, write it and return it."""
    out = new_run_dir(spark, "user_profiles")
    writers.write_table(Tables(spark, tables_dir).user_profiles(), out)
    return writers.read_written(spark, out, schemas.USER_PROFILES)


def import_csv_exports(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Turn CSV exports into typed tables split by day under ``target``; return what each day holds."""
    from clicklens.plans.deliveries import import_csv

    return import_csv(spark, tables_dir, target or new_run_dir(spark, "imported"))


def merge_event_delivery(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the delivered shop events that the table in ``target`` lacks; return the counts of each day."""
    from clicklens.plans.deliveries import merge_events

    return merge_events(Tables(spark, tables_dir).shop_events(), target or new_run_dir(spark, "event_table"))


def refresh_daily_figures(spark: SparkSession, tables_dir: str, target: str | None = None, store: str | None = None) -> DataFrame:
    """Merge the delivered shop events into the table in ``target`` and bring the figures in ``store`` up to date."""
    from clicklens.plans.figures import merge_and_refresh

    return merge_and_refresh(Tables(spark, tables_dir).shop_events(), target or new_run_dir(spark, "event_table"),
                             store or new_run_dir(spark, "figures"))


def parse_task_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed settings of every task, defaults applied, with the analysis each runs."""
    return _parse_task_params(Tables(spark, tables_dir).analysis_tasks())


def events_to_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_actions()


def derive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_users()


def sample_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.sample_events(Tables(spark, tables_dir).shop_events(), EVENT_SAMPLE_RATE, SAMPLE_SEED)


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.dataset_counts(Tables(spark, tables_dir).raw_shop_events())


def dedupe_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated deliveries with their copy counts; write and return the table."""
    out = new_run_dir(spark, "shop_events_deduped")
    writers.write_table(feed.dedupe_shop_events(Tables(spark, tables_dir).shop_events()), out)
    return spark.read.parquet(out)


def action_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.action_quality_report(Tables(spark, tables_dir).raw_visit_actions())


def prepare_feed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole loader job for the shop feed; returns the action table it wrote."""
    from clicklens.plans.feed import prepare_feed_tables as run

    result = run(spark, Tables(spark, tables_dir).raw_shop_events(), new_run_dir(spark, "feed"))
    return result.actions


# ---------------------------------------------------------------- categories

def category_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_touches(Tables(spark, tables_dir).visit_actions())


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_counts(Tables(spark, tables_dir).visit_actions())


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_stats(Tables(spark, tables_dir).visit_actions())


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.top_categories(categories.category_stats(Tables(spark, tables_dir).visit_actions()))


def shop_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.top_categories(categories.category_stats(Tables(spark, tables_dir).feed_actions()))


def daily_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.daily_top_categories(Tables(spark, tables_dir).visit_actions())


def category_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_series(top_categories(spark, tables_dir))


def actions_touching_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.actions_touching_categories(Tables(spark, tables_dir).visit_actions(), WATCHED_CATEGORIES)


# ---------------------------------------------------------------- shop feed metrics

def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.category_funnel(Tables(spark, tables_dir).shop_events())


def brand_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.brand_revenue(Tables(spark, tables_dir).shop_events())


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.daily_active_users(Tables(spark, tables_dir).shop_events())


def revenue_by_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.revenue_by_category_day(Tables(spark, tables_dir).shop_events())


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.repeat_buyers(Tables(spark, tables_dir).shop_events())


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.hourly_traffic_profile(Tables(spark, tables_dir).shop_events())


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.new_users_per_day(Tables(spark, tables_dir).shop_events())


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop.cart_abandonment(Tables(spark, tables_dir).shop_events())


def long_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.long_sessions(Tables(spark, tables_dir).shop_events())


# ---------------------------------------------------------------- page paths

def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.page_transitions(Tables(spark, tables_dir).visit_actions())


def page_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.page_sessions(Tables(spark, tables_dir).visit_actions())


def hop_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.hop_sessions(Tables(spark, tables_dir).visit_actions())


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.page_conversion(Tables(spark, tables_dir).visit_actions(), STANDARD_FLOW)


def shop_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.page_conversion(Tables(spark, tables_dir).feed_actions(), STANDARD_FLOW)


def conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.conversion_report(page_conversion(spark, tables_dir))


def top_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.top_page_paths(Tables(spark, tables_dir).visit_actions())


def conversion_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.conversion_by_city(Tables(spark, tables_dir).visit_actions(), STANDARD_FLOW)


# ---------------------------------------------------------------- sessions

def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_metrics(Tables(spark, tables_dir).visit_actions())


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_stats(session_metrics(spark, tables_dir))


def shop_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_stats(sessions.session_metrics(Tables(spark, tables_dir).feed_actions()))


def daily_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.daily_session_stats(Tables(spark, tables_dir).visit_actions())


def session_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_stats_by_city(Tables(spark, tables_dir).visit_actions())


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.duration_distribution(session_stats(spark, tables_dir))


def step_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.step_distribution(session_stats(spark, tables_dir))


def cohort_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sessions.cohort_actions(t.visit_actions(), t.user_profiles(), **COHORT)


def matching_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.matching_sessions(Tables(spark, tables_dir).visit_actions(), MATCH_KEYWORDS, MATCH_CATEGORIES)


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actions that session and path analyses can use: with user, session, page and time."""
    return sessions.drop_missing_keys(Tables(spark, tables_dir).visit_actions(), ACTION_KEYS)


# ---------------------------------------------------------------- sampling

def sample_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_sessions(Tables(spark, tables_dir).visit_actions(), SAMPLE_SIZE, SAMPLE_START,
                                    SAMPLE_END, SAMPLE_SEED)


def session_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    actions = Tables(spark, tables_dir).visit_actions()
    chosen = sampling.sample_sessions(actions, SAMPLE_SIZE, SAMPLE_START, SAMPLE_END, SAMPLE_SEED)
    return sampling.session_summaries(actions, chosen, SAMPLE_SIZE)


def session_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    actions = Tables(spark, tables_dir).visit_actions()
    chosen = sampling.sample_sessions(actions, SAMPLE_SIZE, SAMPLE_START, SAMPLE_END, SAMPLE_SEED)
    return sampling.session_details(actions, chosen, SAMPLE_SIZE)


# ---------------------------------------------------------------- tiers

def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.user_features(Tables(spark, tables_dir).shop_events())


def user_features_from_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.user_features_from_actions(Tables(spark, tables_dir).visit_actions())


def user_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.user_tiers(user_features(spark, tables_dir))


def tier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.tier_stats(user_tiers(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.tier_distribution(tier_stats(spark, tables_dir))


def tiers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    events = t.shop_events()
    return tiers.tiers_by_city(tiers.user_tiers(tiers.user_features(events)), feed.derive_users(events))


def action_tier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = user_features_from_actions(spark, tables_dir)
    return tiers.tier_stats(tiers.user_tiers(features, vip_min_spend=None))


# ---------------------------------------------------------------- baskets

def purchase_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.purchase_baskets(Tables(spark, tables_dir).shop_events())


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return baskets.frequent_itemsets(purchase_baskets(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return baskets.association_rules(purchase_baskets(spark, tables_dir))


def top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.top_rules(association_rules(spark, tables_dir))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.rule_report(top_rules(spark, tables_dir))


def bought_together_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.bought_together_pairs(purchase_baskets(spark, tables_dir))


def recommend_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that the mined rules suggest to each buyer."""
    ensure_checkpoint_dir(spark)
    bought = baskets.purchase_baskets(Tables(spark, tables_dir).shop_events(), min_items=1).checkpoint()
    rules = baskets.mined_rules(bought.where(F.size("items") >= 2))
    return baskets.recommend(bought, rules)


# ---------------------------------------------------------------- visits

def monthly_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.monthly_user_retention(Tables(spark, tables_dir).visit_actions())


def keyword_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.keyword_conversion(Tables(spark, tables_dir).visit_actions())


def rebuild_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.rebuild_sessions(Tables(spark, tables_dir).shop_events())


# ---------------------------------------------------------------- estimates

def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_users(Tables(spark, tables_dir).shop_events())


def approx_category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_category_reach(Tables(spark, tables_dir).shop_events())


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(session_metrics(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(Tables(spark, tables_dir).shop_events())


# ---------------------------------------------------------------- task runs

# Task ids of the standard task table, by analysis.
SESSION_TASK, TOP10_TASK, RANDOM_TASK, PROFILE_TASK, ASSOCIATION_TASK = 1, 2, 3, 4, 5
# The task that is run by its id unless another is named.
CHOSEN_TASK = 9
# The shop-feed session run is stored under its own id, outside the task table.
FEED_SESSION_TASK = 0
FEED_SESSION_SETTINGS = dict(start_date="2024-03-01", end_date="2024-03-15", min_age=40, sex="male",
                             category_ids=["7", "8", "9"], page_flow=[1, 2, 3])
DATABASE_URL = "jdbc:derby:memory:clicklens_results;create=true"
# Waiting tasks run this many at a time.
TASK_PARALLELISM = 4


def _task_inputs(spark: SparkSession, tables_dir: str, store_dir: str | None = None):
    """The task runners' inputs, with the result store in ``store_dir`` or a fresh one.

    A new store first gets the delivered results; one that holds results already stays as it is.
    """
    from clicklens.plans.tasks import TaskInputs
    from clicklens.sources.results import ResultStore

    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    store = ResultStore(spark, store_dir or new_run_dir(spark, "results"))
    if not store.holds_results():
        store.seed("top_category_results", t.top_category_results())
        store.seed("page_rate_results", t.page_rate_results())
    return TaskInputs(spark=spark, tasks=t.analysis_tasks(), store=store, actions=t.visit_actions(),
                      users=t.user_profiles(), events=t.shop_events(), actions_between=t.visit_actions_between)


def run_session_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_session_task(_task_inputs(spark, tables_dir), SESSION_TASK)


def run_top10_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_top10_task(_task_inputs(spark, tables_dir), TOP10_TASK)


def run_random_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_random_task(_task_inputs(spark, tables_dir), RANDOM_TASK)


def run_profile_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_profile_task(_task_inputs(spark, tables_dir), PROFILE_TASK)


def run_association_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_association_task(_task_inputs(spark, tables_dir), ASSOCIATION_TASK)


def run_pending_tasks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.run_pending_tasks(_task_inputs(spark, tables_dir, store_dir), TASK_PARALLELISM)


def resume_interrupted_tasks(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    from clicklens.plans import tasks as runners

    return runners.resume_interrupted_tasks(_task_inputs(spark, tables_dir, store_dir), TASK_PARALLELISM)


def run_task_by_id(spark: SparkSession, tables_dir: str, task_id: int = CHOSEN_TASK,
                   store_dir: str | None = None) -> DataFrame:
    """Run any task by its id; its status and results stay in ``store_dir`` for later runs.

    A SESSION task's stored numbers are returned one a row, read through a
    new reader of the store as a later run would; other tasks return their
    main result.
    """
    from clicklens.plans import tasks as runners
    from clicklens.sources.results import ResultStore

    inputs = _task_inputs(spark, tables_dir, store_dir)
    result = runners.run_task(inputs, task_id)
    if "session_count" in result.columns:
        return runners.stored_numbers(ResultStore(spark, inputs.store.root), task_id)
    return result


def refresh_dashboard(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the dashboard's three tasks and build all its charts from what they stored."""
    from clicklens.plans import tasks as runners
    from clicklens.plans.dashboard import charts

    inputs = _task_inputs(spark, tables_dir, store_dir)
    shown = (SESSION_TASK, PROFILE_TASK, ASSOCIATION_TASK)
    for task_id in shown:
        runners.run_task(inputs, task_id)
    return charts(inputs.store, *shown)


def run_feed_session_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.plans import tasks as runners
    from clicklens.plans.params import TaskSettings

    settings = TaskSettings(task_id=FEED_SESSION_TASK, **FEED_SESSION_SETTINGS)
    return runners.run_feed_session_task(_task_inputs(spark, tables_dir), settings)


def replace_task_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace task 2's stored top categories with a fresh run; return the whole store."""
    from clicklens.plans import tasks as runners

    inputs = _task_inputs(spark, tables_dir)
    runners.run_top10_task(inputs, TOP10_TASK)
    return inputs.store.read("top_category_results")


def upsert_page_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge task 1's fresh page rates into the stored rates by key; return the whole store."""
    from clicklens.operators import paths as path_ops

    inputs = _task_inputs(spark, tables_dir)
    s = inputs.settings(SESSION_TASK)
    rates = path_ops.page_conversion(inputs.dated_actions(s), s.page_flow)
    inputs.store.upsert("page_rate_results", SESSION_TASK, rates.select("page_flow", "convert_rate"),
                        ["page_flow"])
    return inputs.store.read("page_rate_results")


def read_task_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1's stored top categories in rank order, selected at the scan."""
    from clicklens.plans import tasks as runners

    return runners.read_task_results(Tables(spark, tables_dir).top_category_results(), SESSION_TASK)


def export_results_to_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored top categories into a keyed database table and read it back.

    Uses an in-process Derby database; a deployment passes its own JDBC URL
    to :func:`clicklens.sources.jdbc.export_top_categories`.
    """
    from clicklens.sources.jdbc import export_top_categories

    return export_top_categories(Tables(spark, tables_dir).top_category_results(), DATABASE_URL)


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    from clicklens.streaming.jobs import use_disk_backed_state

    use_disk_backed_state(spark)
    run = new_run_dir(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def _shop_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming.jobs import read_stream

    return read_stream(spark, Tables(spark, tables_dir).path("shop_events"), schemas.RAW_SHOP_EVENTS)


def _action_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming.jobs import read_stream

    return read_stream(spark, Tables(spark, tables_dir).path("visit_actions"), schemas.RAW_VISIT_ACTIONS)


def stream_ingest_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw feed into clean events and the quarantine; return the clean events."""
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_ingest")
    return streams.ingest_shop_events(_shop_stream(spark, tables_dir), out, ck).finish()


def stream_dedupe_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_dedupe")
    return streams.dedupe_shop_events(_shop_stream(spark, tables_dir), out, ck).finish()


def stream_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_category_stats")
    return streams.category_stats(_action_stream(spark, tables_dir), out, ck).finish()


def stream_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_session_stats")
    return streams.session_stats(_action_stream(spark, tables_dir), out, ck).finish()


def stream_hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_hourly_active_users")
    return streams.hourly_active_users(_shop_stream(spark, tables_dir), out, ck).finish()


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_daily_active_users")
    return streams.daily_active_users(_shop_stream(spark, tables_dir), out, ck).finish()


def stream_cart_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart with the purchase made within a day, kept current as the shop feed streams in."""
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_cart_outcomes")
    return streams.cart_outcomes(_shop_stream(spark, tables_dir), out, ck).finish()


def stream_tier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_tier_stats")
    return streams.tier_stats(_shop_stream(spark, tables_dir), out, ck).finish()


# ---------------------------------------------------------------- further shop analyses

def session_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions of the shop feed that viewed, carted and bought, with step rates."""
    return shop.session_funnel_by_day(Tables(spark, tables_dir).shop_events())


def brand_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct viewers, carters and buyers per brand, with step rates."""
    return shop.brand_funnel(Tables(spark, tables_dir).shop_events())


def stream_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten leading categories, kept current from the streamed action log."""
    from clicklens.streaming import jobs as streams

    out, ck = _stream_dirs(spark, "stream_top_categories")
    counts = streams.category_stats(_action_stream(spark, tables_dir), out, ck).finish()
    return categories.top_categories(counts)


def session_paths_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most common three-page paths of each value tier of the action log."""
    actions = Tables(spark, tables_dir).visit_actions()
    user_levels = tiers.user_tiers(tiers.user_features_from_actions(actions), vip_min_spend=None)
    return paths.session_paths_by_tier(actions, user_levels)


def category_affinity_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five categories bought by most shoppers of each value tier."""
    events = Tables(spark, tables_dir).shop_events()
    return shop.category_affinity_by_tier(events, tiers.user_tiers(tiers.user_features(events)))


# ---------------------------------------------------------------- journeys and audiences

def page_flow_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions get how far along the page flow within half an hour."""
    return journeys.page_flow_funnel(Tables(spark, tables_dir).visit_actions(), STANDARD_FLOW)


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the view that led to it."""
    return journeys.attribute_purchases(Tables(spark, tables_dir).shop_events())


def return_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per category, and those by shoppers who came back after a view."""
    return journeys.return_purchases(Tables(spark, tables_dir).shop_events())


def category_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that shoppers often buy one after another."""
    return journeys.category_sequences(Tables(spark, tables_dir).shop_events())


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by day, category and brand with all subtotals."""
    return shop.sales_subtotals(Tables(spark, tables_dir).shop_events())


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often viewed together with each product."""
    return baskets.related_products(Tables(spark, tables_dir).shop_events())


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buyer."""
    ensure_checkpoint_dir(spark)
    return tiers.rfm_scores(Tables(spark, tables_dir).shop_events())


def erase_shoppers(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Load all tables and erase the shoppers in ``requests(user_id)`` from them; return what each table lost."""
    from clicklens.plans.erasure import LoadedTables

    return LoadedTables(Tables(spark, tables_dir), new_run_dir(spark, "loaded")).erase(requests)


def audience_overlap(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Sizes of all audiences that viewed one category and never bought another.

    The summary of the delivered events joins those in ``store``, which answer
    further questions (:func:`clicklens.operators.audiences.audience`).
    """
    store = store or new_run_dir(spark, "audiences")
    writers.write_table(audiences.audience_summary(Tables(spark, tables_dir).shop_events()), parts.new_part(store))
    stored = parts.read_all(spark, store, T.StructType.fromDDL(audiences.SUMMARY))
    return audiences.audience_overlap(audiences.merged_summaries(stored))
