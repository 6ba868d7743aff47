"""Retention, keyword outcomes, rebuilt sessions, recommendations and tasks run by id."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicklens import jobs, schemas
from clicklens.operators import approx, baskets, feed, sessions, tiers, visits
from clicklens.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_retention_counts_returning_users(spark, tables):
    months = defaultdict(set)
    for r in Tables(spark, tables).visit_actions().where("user_id IS NOT NULL AND date IS NOT NULL").collect():
        months[r.user_id].add(r.date.replace(day=1))
    expected = defaultdict(int)
    for own in months.values():
        for m in own:
            expected[min(own), (m.year - min(own).year) * 12 + m.month - min(own).month] += 1
    found = jobs.monthly_user_retention(spark, tables).collect()
    assert {(r.cohort_month, r.months_later): r.active_users for r in found} == expected
    assert all(r.retention == r.active_users / expected[r.cohort_month, 0] for r in found)


def test_keyword_outcomes_start_at_the_search(spark, tables):
    rows = Tables(spark, tables).visit_actions().where("session_id IS NOT NULL AND action_time IS NOT NULL").collect()
    first, expected = {}, defaultdict(lambda: [0, 0])
    for r in rows:
        if r.search_keyword is not None:
            key = r.search_keyword.lower(), r.session_id
            first[key] = min(first.get(key, r.action_time), r.action_time)
    for (keyword, session), time in first.items():
        expected[keyword][0] += 1
        expected[keyword][1] += any(r.pay_category_ids for r in rows if r.session_id == session and r.action_time >= time)
    assert {r.keyword: [r.sessions, r.paid] for r in jobs.keyword_conversion(spark, tables).collect()} == expected


def test_sessions_split_at_long_pauses(spark, tables):
    events = Tables(spark, tables).shop_events()
    times = defaultdict(list)
    for r in events.select("user_id", "event_time").collect():
        times[r.user_id].append(r.event_time)
    expected = set()
    for user, own in times.items():
        own.sort()
        cuts = [0, *[i for i in range(1, len(own)) if own[i] - own[i - 1] > dt.timedelta(minutes=30)], len(own)]
        expected |= {(user, k + 1, own[a], own[b - 1], b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {tuple(r)[:5] for r in visits.rebuild_sessions(events).collect()} == expected


def test_recommendations_follow_from_rules(spark):
    rules = spark.createDataFrame([(["a"], "b", 0.1, 0.5, 1.0), (["a", "c"], "b", 0.1, 0.4, 2.0), (["c"], "d", 0.1, 0.9, 1.0)],
                                  baskets.MINED_RULE_SCHEMA)
    bought = spark.createDataFrame([(1, ["a", "c"]), (2, ["a", "b"]), (3, ["x"])], "user_id long, items array<string>")
    found = sorted(tuple(r) for r in baskets.recommend(bought, rules).collect())
    assert found == [(1, 1, "d", 0.9, 1.0), (1, 2, "b", 0.5, 2.0)]


def test_task_results_stay_in_a_lasting_store(spark, tables):
    store = tempfile.mkdtemp(prefix="clicklens-store-")
    first = jobs.run_task_by_id(spark, tables, 1, store)
    again = jobs.run_task_by_id(spark, tables, 1, store)
    assert first.count() > 16 and first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    with pytest.raises(ValueError):
        jobs.run_task_by_id(spark, tables, 12345, store)
    jobs.resume_interrupted_tasks(spark, tables, store)
    assert jobs.resume_interrupted_tasks(spark, tables, store).count() == 0


def test_small_repairs(spark):
    # Rows made up for the test: a blank key, spellings that load alike, and a mean at half a cent.
    keys = spark.createDataFrame([("\t\r",), ("x",), (None,)], "k string")
    assert sessions.drop_missing_keys(keys, ["k"]).count() == 1
    row = ("2024-01-01", 1, "s", 1, "2024-01-01 00:00:00")
    raw = spark.createDataFrame([(*row, None, "-1", None, "", "", "", "", 1), (*row, "", None, None, None, None, None, None, 1)],
                                schemas.RAW_VISIT_ACTIONS)
    assert {r.problem: r.row_count for r in feed.action_quality_report(raw).collect()}["repeated_row"] == 1
    spend = spark.createDataFrame([(1, "silent", 0.01), (2, "silent", 0.0)], "user_id long, user_level string, total_spend double")
    assert tiers.tier_stats(spend).first().avg_spend == 0.01
    views = spark.createDataFrame([("view", 1)] * 3 + [("view", 2), ("cart", 2)], "event_type string, product_id long")
    top = approx.approx_top_products(views, 0.5)
    assert top._jdf.queryExecution().executedPlan().toString().count("Scan") == 1
    assert [tuple(r) for r in top.collect()] == [(1, 3.0)]
