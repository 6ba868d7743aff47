"""Result store semantics and the task runners."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from clicklens.operators import categories, sessions
from clicklens.plans import tasks as runners
from clicklens.plans.params import parse_task_params
from clicklens.sources.results import ResultStore
from clicklens.sources.tables import Tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark):
    return ResultStore(spark, tempfile.mkdtemp(prefix="clicklens-store-"))


def test_replace_keeps_other_tasks_and_is_idempotent(spark, store):
    schema = "task_id bigint, category_id string, click_count bigint, order_count bigint, pay_count bigint"
    store.seed("top_category_results", spark.createDataFrame([(1, "a", 3, 2, 1), (2, "b", 5, 0, 0)], schema))
    new = spark.createDataFrame([("c", 9, 9, 9)], "category_id string, click_count bigint, order_count bigint, "
                                                  "pay_count bigint")
    store.replace("top_category_results", 2, new)
    once = _rows(store.read("top_category_results"))
    store.replace("top_category_results", 2, new)
    assert _rows(store.read("top_category_results")) == once == [(1, "a", 3, 2, 1), (2, "c", 9, 9, 9)]


def test_empty_result_replaces_old_rows(spark, store):
    schema = "task_id bigint, category_id string, click_count bigint, order_count bigint, pay_count bigint"
    store.seed("top_category_results", spark.createDataFrame([(1, "a", 3, 2, 1), (2, "b", 5, 0, 0)], schema))
    empty = spark.createDataFrame([], "category_id string, click_count bigint, order_count bigint, pay_count bigint")
    store.replace("top_category_results", 1, empty)
    assert _rows(store.read("top_category_results")) == [(2, "b", 5, 0, 0)]
    assert store.read("top_category_results", 1).count() == 0


def test_failed_write_leaves_old_rows(spark, store):
    schema = "task_id bigint, category_id string, click_count bigint, order_count bigint, pay_count bigint"
    store.seed("top_category_results", spark.createDataFrame([(1, "a", 3, 2, 1)], schema))
    # A result whose computation fails at run time (a raising cast under ANSI mode).
    broken = spark.range(1).select(F.lit("x").alias("category_id"),
                                   F.lit("not a number").cast("bigint").alias("click_count"),
                                   F.lit(0).cast("bigint").alias("order_count"),
                                   F.lit(0).cast("bigint").alias("pay_count"))
    with pytest.raises(Exception):
        store.replace("top_category_results", 1, broken)
    assert _rows(store.read("top_category_results")) == [(1, "a", 3, 2, 1)]


def test_upsert_merges_by_key(spark, store):
    store.seed("page_rate_results", spark.createDataFrame(
        [(1, "1_2", 0.1), (1, "2_3", 0.2), (2, "1_2", 0.9)], "task_id bigint, page_flow string, convert_rate double"))
    new = spark.createDataFrame([("2_3", 0.5), ("3_4", 0.6)], "page_flow string, convert_rate double")
    store.upsert("page_rate_results", 1, new, ["page_flow"])
    store.upsert("page_rate_results", 1, new, ["page_flow"])
    assert _rows(store.read("page_rate_results")) == [(1, "1_2", 0.1), (1, "2_3", 0.5), (1, "3_4", 0.6),
                                                      (2, "1_2", 0.9)]


def test_top10_task_stores_exactly_its_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = jobs.run_top10_task(spark, tables).collect()
    t = Tables(spark, tables)
    s = parse_task_params(t.analysis_tasks()).where("task_id = 2").first()
    expected = categories.top_categories(categories.category_stats(
        sessions.filter_dates(t.visit_actions(), s.start_date, s.end_date))).collect()
    assert [(r.rank, r.category_id, r.click_count) for r in out] == [
        (r.rank, r.category_id, r.click_count) for r in expected]
    assert all(r.task_id == 2 for r in out)


def test_replace_task_results_leaves_other_tasks(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = Tables(spark, tables).top_category_results()
    after = jobs.replace_task_results(spark, tables)
    assert _rows(after.where("task_id != 2")) == _rows(before.where("task_id != 2"))
    assert after.where("task_id = 2").count() == 10


def test_pending_and_resumed_tasks(spark, data_root):
    inputs = jobs._task_inputs(spark, os.path.join(data_root, "sf0.01"))
    pending = {r.task_id: (r.run_as, r.status) for r in runners.run_pending_tasks(inputs).collect()}
    created = {r.task_id for r in inputs.tasks.where("status = 'CREATED'").collect()}
    assert set(pending) == created
    assert pending[10] == ("SESSION", "FINISHED")  # misspelt type runs as SESSION
    statuses = {r.task_id: r.status for r in inputs.current_tasks().collect()}
    assert all(statuses[t] in ("FINISHED", "FAILED") for t in created)
    resumed = runners.resume_interrupted_tasks(inputs).collect()
    assert [(r.task_id, r.status) for r in resumed] == [(8, "FINISHED")]
    before = _rows(inputs.store.read("top_category_results"))
    assert runners.resume_interrupted_tasks(inputs).count() == 0
    assert _rows(inputs.store.read("top_category_results")) == before


def test_random_task_summaries_and_details_agree(spark, data_root):
    inputs = jobs._task_inputs(spark, os.path.join(data_root, "sf0.01"))
    summaries = runners.run_random_task(inputs, 3)
    details = inputs.store.read("session_detail", 3)
    ids = {r.session_id for r in summaries.collect()}
    assert len(ids) == 500
    assert ids == {r.session_id for r in details.select("session_id").distinct().collect()}


def test_read_task_results_prunes_at_the_scan(spark, data_root):
    df = jobs.read_task_results(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(task_id), EqualTo(task_id,1)]" in plan
    assert [r.rank for r in df.collect()] == list(range(1, 11))


def test_export_to_database_replaces(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    first = _rows(jobs.export_results_to_database(spark, tables))
    second = _rows(jobs.export_results_to_database(spark, tables))
    assert first == second == _rows(Tables(spark, tables).top_category_results())


def test_concurrent_task_loop_matches_sequential(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    seq_inputs = jobs._task_inputs(spark, tables)
    par_inputs = jobs._task_inputs(spark, tables)
    seq = _rows(runners.run_pending_tasks(seq_inputs, 1))
    par = _rows(runners.run_pending_tasks(par_inputs, 4))
    assert seq == par
    for table in ("top_category_results", "page_rate_results", "user_level_stat", "session_aggr_stat"):
        assert _rows(seq_inputs.store.read(table)) == _rows(par_inputs.store.read(table))
