"""Task runners: run one analysis task end to end and store its results.

A task names its analysis (SESSION, TOP10, RANDOM, PROFILE, ASSOCIATION)
and carries JSON parameters. Each runner reads the task's settings, marks it
RUNNING, computes its outputs as Spark plans, stores them in the
:class:`~clicklens.sources.results.ResultStore` (replacing the task's earlier
rows, or merging page rates by key) and marks it FINISHED or FAILED with its
finish time. Each runner returns its main output read back from the store.

The loop over waiting tasks runs on the driver: the task table is control
data, one row per task; all data work happens in the Spark jobs each task
submits.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators import baskets, categories, paths, sampling, sessions, tiers
from clicklens.operators.feed import derive_users, events_to_actions
from clicklens.plans.params import TaskSettings, parse_task_params, task_settings
from clicklens.sources.results import ResultStore

log = logging.getLogger(__name__)

RUNNING, FINISHED, FAILED, CREATED = "RUNNING", "FINISHED", "FAILED", "CREATED"

RUN_OUTCOME_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("run_as", T.StringType()),
    T.StructField("status", T.StringType()),
])


@dataclass
class TaskInputs:
    """Where a task runner reads from and writes to.

    ``actions``/``users`` are the action log and user table (typed);
    ``events`` the clean shop feed; ``tasks`` the task table as delivered;
    ``store`` the result store, which also records status changes.
    """

    spark: SparkSession
    tasks: DataFrame
    store: ResultStore
    actions: DataFrame | None = None
    users: DataFrame | None = None
    events: DataFrame | None = None
    actions_between: Callable[[object, object], DataFrame] | None = None
    #: Whether a task's page rates replace all its stored ones, or are merged into them.
    replace_rates: bool = False

    def dated_actions(self, s: TaskSettings) -> DataFrame:
        """Actions dated within the task's bounds, through ``actions_between`` when given
        (which can skip files at the scan), else by filtering ``actions``."""
        if self.actions_between is not None:
            return self.actions_between(s.start_date, s.end_date)
        return sessions.filter_dates(self.actions, s.start_date, s.end_date)

    def current_tasks(self) -> DataFrame:
        return self.store.tasks(self.tasks)

    def settings(self, task_id: int) -> TaskSettings:
        return task_settings(self.tasks, task_id)


def _tracked(inputs: TaskInputs, task_id: int, body):
    inputs.store.set_status(task_id, RUNNING)
    try:
        result = body()
    except Exception:
        log.exception("task %s failed", task_id)
        inputs.store.set_status(task_id, FAILED, finished=True)
        raise
    inputs.store.set_status(task_id, FINISHED, finished=True)
    return result


# ---------------------------------------------------------------- analyses

def session_analysis(dated: DataFrame, users: DataFrame,
                     s: TaskSettings) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The three SESSION outputs over actions already cut to the task's dates.

    Cohort statistics, top categories and page conversion; the cohort and
    keyword/category filters apply to the statistics only.
    """
    cohort = sessions.cohort_actions(dated, users, s.min_age, s.max_age, s.sex, s.professions, s.cities)
    if s.keywords or s.category_ids:
        cohort = sessions.matching_sessions(cohort, s.keywords, s.category_ids)
    stats = sessions.session_stats(sessions.session_metrics(cohort))
    top = categories.top_categories(categories.category_stats(dated))
    rates = paths.page_conversion(dated, s.page_flow) if s.page_flow else None
    return stats, top, rates


def _store_session_outputs(store: ResultStore, task_id: int, stats: DataFrame, top: DataFrame,
                           rates: DataFrame | None, replace_rates: bool = False) -> None:
    store.replace("session_aggr_stat", task_id, stats)
    store.replace("top_category_results", task_id, top.drop("rank"))
    if rates is None:
        if replace_rates:
            store.replace("page_rate_results", task_id, store.read("page_rate_results", task_id).limit(0))
        return
    rates = rates.checkpoint()  # a row for each hop, stored in two tables
    store.replace("page_flow_order", task_id, rates)
    if replace_rates:
        store.replace("page_rate_results", task_id, rates)
    else:
        store.upsert("page_rate_results", task_id, rates.select("page_flow", "convert_rate"), ["page_flow"])


def run_session_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """SESSION: cohort session statistics, top categories and page conversion, all stored."""
    s = inputs.settings(task_id)

    def body():
        # Read and typed once, then used by all three analyses.
        dated = inputs.dated_actions(s).drop(
            "click_product_id", "order_product_ids", "pay_product_ids", "city_id").checkpoint()
        stats, top, rates = session_analysis(dated, inputs.users, s)
        _store_session_outputs(inputs.store, task_id, stats, top, rates, inputs.replace_rates)
        return inputs.store.read("session_aggr_stat", task_id)

    return _tracked(inputs, task_id, body)


def run_top10_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """TOP10: the ten leading categories over the task's dates, replacing its stored rows."""
    s = inputs.settings(task_id)

    def body():
        top = categories.top_categories(categories.category_stats(inputs.dated_actions(s)))
        inputs.store.replace("top_category_results", task_id, top.drop("rank"))
        return ranked_top_categories(inputs.store.read("top_category_results", task_id), keep_task=True)

    return _tracked(inputs, task_id, body)


def run_random_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """RANDOM: a reproducible sample of sessions in the task's dates; summaries and details stored.

    The sample is drawn once and stored as the summaries; the details are
    then taken for exactly the sessions stored, so both name the same
    sessions.
    """
    s = inputs.settings(task_id)

    def body():
        chosen = sampling.sample_sessions(inputs.actions, s.extract_number, s.start_date, s.end_date)
        summaries = sampling.session_summaries(inputs.actions, chosen, s.extract_number)
        inputs.store.replace("session_random_extract", task_id, summaries)
        stored = inputs.store.read("session_random_extract", task_id)
        details = sampling.session_details(inputs.actions, stored.select("session_id"), s.extract_number)
        inputs.store.replace("session_detail", task_id, details)
        return stored

    return _tracked(inputs, task_id, body)


def run_profile_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """PROFILE: shopper tiers over the whole feed; users and mean spend per tier stored."""
    def body():
        stats = tiers.tier_stats(tiers.user_tiers(tiers.user_features(inputs.events)))
        inputs.store.replace("user_level_stat", task_id, stats)
        return inputs.store.read("user_level_stat", task_id)

    return _tracked(inputs, task_id, body)


def run_association_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """ASSOCIATION: category rules from purchase baskets; the twenty best stored.

    Too few baskets or no passing rule stores an empty result, which
    replaces the task's earlier rules.
    """
    s = inputs.settings(task_id)

    def body():
        rules = baskets.association_rules(baskets.purchase_baskets(inputs.events), s.min_support, s.min_confidence)
        inputs.store.replace("product_association", task_id, baskets.top_rules(rules))
        return inputs.store.read("product_association", task_id)

    return _tracked(inputs, task_id, body)


RUNNERS = {
    "SESSION": run_session_task,
    "TOP10": run_top10_task,
    "RANDOM": run_random_task,
    "PROFILE": run_profile_task,
    "ASSOCIATION": run_association_task,
}


def _run_tasks_in_state(inputs: TaskInputs, state: str, parallelism: int = 1) -> DataFrame:
    current = inputs.current_tasks().where(F.col("status") == F.lit(state)).select("task_id", "task_type",
                                                                                  "task_param")
    # One row per waiting task reaches the driver: the loop only submits Spark jobs.
    todo = [(r["task_id"], r["run_as"]) for r in
            parse_task_params(current).select("task_id", "run_as").orderBy("task_id").collect()]

    def run_one(task: tuple[int, str]) -> tuple[int, str, str]:
        task_id, run_as = task
        runner = RUNNERS.get(run_as, run_session_task)
        try:
            runner(inputs, task_id)
            return task_id, run_as, FINISHED
        except Exception:
            return task_id, run_as, FAILED

    if parallelism > 1 and len(todo) > 1:
        # Tasks are independent and every store write goes to its own folder,
        # so their Spark jobs can share the cluster at the same time.
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            outcomes = list(pool.map(run_one, todo))
    else:
        outcomes = [run_one(t) for t in todo]
    return inputs.spark.createDataFrame(outcomes, RUN_OUTCOME_SCHEMA)


def run_task(inputs: TaskInputs, task_id: int) -> DataFrame:
    """Run one task of the task table, whatever its status, with the analysis its type selects.

    All results that the task stored before are replaced. An unknown id is an
    error and changes nothing.
    """
    known = parse_task_params(inputs.tasks.where(F.col("task_id") == F.lit(int(task_id)))).select("run_as").first()
    if known is None:
        raise ValueError(f"no task has the id {task_id}")
    return RUNNERS.get(known["run_as"], run_session_task)(replace(inputs, replace_rates=True), task_id)


def stored_numbers(store: ResultStore, task_id: int) -> DataFrame:
    """A SESSION task's stored results, one row for each number: ``result_table``, ``item``, ``measure``, ``value``."""
    def long(table: str, name: str, item: F.Column) -> DataFrame:
        measures = [f.name for f in store.schema(table).fields if f.dataType.typeName() in ("long", "double")]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return store.read(table, task_id).select(F.lit(name).alias("result_table"), item.alias("item"), F.inline(pairs))

    return long("session_aggr_stat", "session_stats", F.lit("")).unionByName(
        long("top_category_results", "top_categories", F.col("category_id"))).unionByName(
        long("page_rate_results", "page_rates", F.col("page_flow")))


def run_pending_tasks(inputs: TaskInputs, parallelism: int = 1) -> DataFrame:
    """Run every CREATED task once with its analysis; one (task_id, run_as, status) row each.

    ``parallelism`` tasks run at the same time (their jobs share the cluster).
    """
    return _run_tasks_in_state(inputs, CREATED, parallelism)


def resume_interrupted_tasks(inputs: TaskInputs, parallelism: int = 1) -> DataFrame:
    """Rerun every task an interrupted run left RUNNING, from the start.

    Replacement by generation makes the rerun's results the task's whole
    content, so rows of the cut-off run vanish and none appears twice; a
    second call finds no RUNNING task and changes nothing.
    """
    return _run_tasks_in_state(replace(inputs, replace_rates=True), RUNNING, parallelism)


# ---------------------------------------------------------------- reading results

def ranked_top_categories(rows: DataFrame, keep_task: bool = False) -> DataFrame:
    """Stored top-category rows with their rank (clicks, orders, payments desc, then id)."""
    from pyspark.sql import Window

    order = [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
             F.col("category_id").asc()]
    # A task holds at most ten stored rows, so the per-task window is tiny.
    w = Window.partitionBy("task_id").orderBy(*order)
    out = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    cols = ["rank", "category_id", "click_count", "order_count", "pay_count"]
    return out.select(*(["task_id"] if keep_task else []), *cols)


def read_task_results(results: DataFrame, task_id: int) -> DataFrame:
    """One task's stored top categories in rank order.

    The task filter is a literal on the bare ``task_id`` column, so a
    Parquet store prunes partitions or row groups at the scan.
    """
    rows = results.where(F.col("task_id") == F.lit(int(task_id)))
    return ranked_top_categories(rows).orderBy("rank")


# ---------------------------------------------------------------- the shop feed as the project runs it

def feed_session_analysis(events: DataFrame, s: TaskSettings) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The SESSION analysis on the shop feed: reshaped actions and hash-derived users.

    Users are derived from the whole feed; only the actions are cut to the
    task's dates.
    """
    dated = sessions.filter_dates(events_to_actions(events), s.start_date, s.end_date)
    return session_analysis(dated, derive_users(events), s)


def run_feed_session_task(inputs: TaskInputs, s: TaskSettings) -> DataFrame:
    """The SESSION task on the shop feed, with fixed settings, storing all three outputs."""
    def body():
        stats, top, rates = feed_session_analysis(inputs.events, s)
        _store_session_outputs(inputs.store, s.task_id, stats, top, rates)
        return inputs.store.read("session_aggr_stat", s.task_id).drop("task_id")

    return _tracked(inputs, s.task_id, body)


# ---------------------------------------------------------------------------
# DuckDB twins of the task runs whose stored output is fixed by the data,
# over the loader expressions ``actions``, ``users`` and ``events``, the
# parsed parameters ``params`` and the delivered result tables.

def dated_actions_sql(task_id: int) -> str:
    """SQL of the action rows dated within one task's bounds (each bound alone)."""
    return f"""SELECT a.* FROM actions a
JOIN (SELECT start_date, end_date FROM params WHERE task_id = {int(task_id)}) p
  ON (p.start_date IS NULL OR a.date >= p.start_date) AND (p.end_date IS NULL OR a.date <= p.end_date)"""


READ_TASK_RESULTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                         category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM top_category_results WHERE task_id = {task_id}"""

REPLACE_TASK_RESULTS_SQL = """SELECT task_id, category_id, click_count, order_count, pay_count
FROM top_category_results WHERE task_id <> {task_id}
UNION ALL
SELECT CAST({task_id} AS BIGINT), category_id, click_count, order_count, pay_count FROM ({top}) t"""

UPSERT_PAGE_RATES_SQL = """WITH new_rates AS ({rates})
SELECT task_id, page_flow, convert_rate FROM page_rate_results
WHERE task_id <> {task_id} OR page_flow NOT IN (SELECT page_flow FROM new_rates)
UNION ALL
SELECT CAST({task_id} AS BIGINT), page_flow, convert_rate FROM new_rates"""

TASK_OUTCOMES_SQL = """SELECT p.task_id, p.run_as, 'FINISHED' AS status
FROM params p JOIN analysis_tasks t ON t.task_id = p.task_id WHERE t.status = '{state}'"""
