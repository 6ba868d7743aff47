"""Each task runner returns exactly what its analysis computes directly."""

from __future__ import annotations

import os

import pytest

from clicklens import jobs
from clicklens.operators import baskets, categories, paths, sessions, tiers
from clicklens.plans import tasks as runners
from clicklens.plans.params import task_settings
from clicklens.sources.tables import Tables
from tests.conftest import normalized_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _same(a, b):
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())


def test_session_task_outputs(spark, tables):
    inputs = jobs._task_inputs(spark, tables)
    out = runners.run_session_task(inputs, 1)
    t = Tables(spark, tables)
    s = task_settings(t.analysis_tasks(), 1)
    dated = sessions.filter_dates(t.visit_actions(), s.start_date, s.end_date)
    cohort = sessions.cohort_actions(dated, t.user_profiles(), s.min_age, s.max_age, s.sex, s.professions, s.cities)
    cohort = sessions.matching_sessions(cohort, s.keywords, s.category_ids)
    expected = sessions.session_stats(sessions.session_metrics(cohort))
    _same(out.drop("task_id"), expected)
    stored_top = inputs.store.read("top_category_results", 1).drop("task_id")
    _same(stored_top, categories.top_categories(categories.category_stats(dated)).drop("rank"))
    rates = {r.page_flow: r.convert_rate for r in inputs.store.read("page_rate_results", 1).collect()}
    for r in paths.page_conversion(dated, s.page_flow).collect():
        assert rates[r.page_flow] == pytest.approx(r.convert_rate)
    statuses = {r.task_id: r.status for r in inputs.current_tasks().collect()}
    assert statuses[1] == "FINISHED"


def test_profile_and_association_tasks(spark, tables):
    inputs = jobs._task_inputs(spark, tables)
    t = Tables(spark, tables)
    events = t.shop_events()
    _same(runners.run_profile_task(inputs, 4).drop("task_id"),
          tiers.tier_stats(tiers.user_tiers(tiers.user_features(events))))
    s = task_settings(t.analysis_tasks(), 5)
    expected = baskets.top_rules(baskets.association_rules(baskets.purchase_baskets(events), s.min_support,
                                                           s.min_confidence))
    _same(runners.run_association_task(inputs, 5).drop("task_id"), expected)


def test_failed_task_is_marked_failed(spark, tables):
    inputs = jobs._task_inputs(spark, tables)
    broken = runners.TaskInputs(spark=spark, tasks=inputs.tasks, store=inputs.store, actions=None,
                                users=None, events=None)
    with pytest.raises(Exception):
        runners.run_top10_task(broken, 2)
    statuses = {r.task_id: r.status for r in inputs.current_tasks().collect()}
    assert statuses[2] == "FAILED"
