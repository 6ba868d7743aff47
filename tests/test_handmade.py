"""Small hand-built inputs with known answers, including boundary and dirty rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.operators import baskets, categories, paths, sessions, tiers
from clicklens.sources.loaders import load_shop_events, load_visit_actions

def action(session, user, time, page, keyword=None, click="-1", orders="", pays="", date="2019-01-01",
           city=1, click_product=-1):
    return (date, user, session, page, f"{date} {time}", keyword, click, click_product, orders, orders and "1",
            pays, pays and "2", city)


@pytest.fixture(scope="module")
def handmade_actions(spark):
    rows = [
        action("s1", 1, "10:00:00", 1, keyword="phone"),
        action("s1", 1, "10:00:02", 2, click="7"),
        action("s1", 1, "10:00:20", 1, click="7"),
        action("s1", 1, "10:00:31", 2, orders="7,8"),
        action("s2", 2, "11:00:00", 1, click="8"),
        action("s2", 2, "11:00:10", 9, orders="8"),
        action("s2", 2, "11:00:30", 2, pays="9"),
        action("s3", 3, "12:00:00", 2, click="8"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_VISIT_ACTIONS)
    return load_visit_actions(raw)


def test_session_metrics(handmade_actions):
    m = {r.session_id: (r.visit_length, r.step_length)
         for r in sessions.session_metrics(handmade_actions).collect()}
    assert m == {"s1": (31, 2), "s2": (30, 3), "s3": (0, 1)}


def test_session_stats(handmade_actions):
    row = sessions.session_stats(sessions.session_metrics(handmade_actions)).first().asDict()
    assert row["session_count"] == 3
    assert row["visit_length_1s_3s"] == 1 and row["visit_length_10s_30s"] == 1 and row["visit_length_30s_60s"] == 1
    assert row["step_length_1_3"] == 3


def test_top_categories_has_no_placeholder(handmade_actions):
    top = categories.top_categories(categories.category_stats(handmade_actions)).collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in top] == [
        ("8", 2, 2, 0), ("7", 2, 1, 0), ("9", 0, 0, 1)]
    assert [r.rank for r in top] == [1, 2, 3]


def test_page_conversion(handmade_actions):
    rates = {r.page_flow: r.convert_rate for r in paths.page_conversion(handmade_actions, [1, 2, 3, 4]).collect()}
    # s1 hops 1->2 (counted once), page 9 breaks s2's hop; no session visits page 3.
    assert rates == {"1_2": 0.5, "2_3": 0.0}


def test_page_conversion_flow_rules(handmade_actions):
    # A repeated pair keeps its first position; an unreadable page drops both its pairs.
    got = paths.page_conversion(handmade_actions, [1, 2, 1, 2, None, 9]).collect()
    assert sorted((r.position, r.page_flow) for r in got) == [(1, "1_2"), (2, "2_1")]


def test_matching_sessions(handmade_actions):
    def ids(df):
        return sorted({r.session_id for r in df.collect()})

    assert ids(sessions.matching_sessions(handmade_actions, [], ["8"])) == ["s2", "s3"]
    assert ids(sessions.matching_sessions(handmade_actions, ["phone"], ["8"])) == ["s1", "s2", "s3"]
    # Case-sensitive keyword match.
    assert ids(sessions.matching_sessions(handmade_actions, ["PHONE"], [])) == []


def test_cohort_actions(spark, handmade_actions):
    users = spark.createDataFrame(
        [(1, "a", "A", 30, "x", "c", "male"), (2, "b", "B", 40, "y", "d", " Female ")], schemas.USER_PROFILES)
    kept = sessions.cohort_actions(handmade_actions, users)
    assert sorted({r.session_id for r in kept.collect()}) == ["s1", "s2"]
    only_women = sessions.cohort_actions(handmade_actions, users, sex="female")
    assert {r.user_id for r in only_women.collect()} == {2}


def test_bucket_boundaries(spark):
    durations = [0, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    steps = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    n = max(len(durations), len(steps))
    rows = [(f"s{i}", durations[i] if i < len(durations) else 0, steps[i] if i < len(steps) else 0)
            for i in range(n)]
    m = spark.createDataFrame(rows, "session_id string, visit_length bigint, step_length bigint")
    row = sessions.session_stats(m).first()
    assert [row[c] for c in sessions.DURATION_COLUMNS] == [2 + (n - len(durations)), 2, 2, 2, 2, 2, 2, 2, 1]
    assert [row[c] for c in sessions.STEP_COLUMNS] == [2, 2, 2, 2, 2, 1]


def test_empty_session_stats_is_one_row_of_zeros(spark):
    m = spark.createDataFrame([], "session_id string, visit_length bigint, step_length bigint")
    row = sessions.session_stats(m).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_tier_rules(spark):
    rows = [(1, 0, 0, 5, 100.00), (2, 0, 0, 5, 99.99), (3, 0, 0, 4, 900.0), (4, 0, 0, 2, 1.0),
            (5, 50, 9, 1, 900.0), (6, 9, 1, 0, 0.0), (7, 3, 0, 0, 0.0), (8, 2, 0, 0, 0.0)]
    f = spark.createDataFrame(rows, "user_id bigint, views bigint, carts bigint, purchases bigint, total_spend double")
    got = {r.user_id: r.user_level for r in tiers.user_tiers(f).collect()}
    assert got == {1: tiers.VIP, 2: tiers.HIGH_VALUE, 3: tiers.HIGH_VALUE, 4: tiers.HIGH_VALUE,
                   5: tiers.SILENT, 6: tiers.POTENTIAL, 7: tiers.REGULAR, 8: tiers.SILENT}


def test_tier_mean_spend_rounds_half_up(spark):
    f = spark.createDataFrame([(1, "VIP", 0.01), (2, "VIP", 0.0)], "user_id bigint, user_level string, total_spend double")
    assert tiers.tier_stats(f).first().avg_spend == 0.01


def _basket_df(spark, baskets_list):
    return spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets_list)], "user_id bigint, items array<string>")


def test_association_rules_small_case(spark):
    data = [{"a", "b"}] * 6 + [{"a", "c"}] * 2 + [{"b", "c"}, {"a", "b", "c"}]
    rules = baskets.association_rules(_basket_df(spark, data), min_support=0.2, min_confidence=0.3)
    got = {(r.antecedent, r.consequent): (round(r.support, 4), round(r.confidence, 4), round(r.lift, 4))
           for r in rules.collect()}
    assert got == {
        ("b", "a"): (0.7, 0.875, 0.9722), ("a", "b"): (0.7, 0.7778, 0.9722), ("c", "a"): (0.3, 0.75, 0.8333),
        ("c", "b"): (0.2, 0.5, 0.625), ("a", "c"): (0.3, 0.3333, 0.8333),
    }


def test_association_rules_need_ten_baskets(spark):
    data = [{"a", "b"}] * 6 + [{"a", "c"}] * 2 + [{"b", "c"}]
    rules = baskets.association_rules(_basket_df(spark, data), min_support=0.2, min_confidence=0.3)
    assert rules.count() == 0
    assert rules.columns == ["antecedent", "consequent", "support", "confidence", "lift"]


def test_dirty_shop_events(spark):
    # Made-up rows exercising the loader's rejection and trimming rules.
    raw = spark.createDataFrame([
        ("  2024-03-01 10:00:00 UTC ", " view ", 1, 5, " home.kettle ", "b", 1.0, 10, " s1 "),
        ("2024-03-01 10:00:01", "VIEW", -7, None, "", None, None, 10, "s1"),
        ("2024-02-30 25:61:00 UTC", "view", 1, 5, "x", "b", 1.0, 10, "s1"),
        ("N/A", "view", 1, 5, "x", "b", 1.0, 10, "s1"),
        ("", "view", 1, 5, "x", "b", 1.0, 10, "s1"),
        (None, "view", 1, 5, "x", "b", 1.0, 10, "s1"),
        ("1970-01-01 00:00:00 UTC", "cart", 1, 5, "x", "b", 0.0, 11, "s2"),
        ("2024-03-01 10:00:00 UTC", "view", 1, 5, "x", "b", 1.0, None, "s3"),
    ], schemas.RAW_SHOP_EVENTS)
    clean = load_shop_events(raw).collect()
    assert len(clean) == 3
    first = clean[0]
    assert first.event_time == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert (first.event_type, first.category_code, first.user_session) == ("view", "home.kettle", "s1")
    assert clean[1].event_type == "VIEW" and clean[1].category_code is None
    assert clean[2].event_time == dt.datetime(1970, 1, 1)


def test_dirty_action_lists(spark):
    # Made-up row with padded, empty and non-numeric list elements and a CR-terminated time.
    raw = spark.createDataFrame([
        ("2024-01-01", 1, " abc ", 3, "2024-01-01 23:59:59\r", "  ", " n/a ", -1, " 7, ,8,", "1,x,2", "", None, 1),
    ], schemas.RAW_VISIT_ACTIONS)
    row = load_visit_actions(raw).first()
    assert row.session_id == "abc" and row.search_keyword is None
    assert row.action_time == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert row.click_category_id == "n/a" and row.click_product_id is None
    assert row.order_category_ids == ["7", "8"] and row.order_product_ids == [1, 2]
    assert row.pay_category_ids == [] and row.pay_product_ids == []


def test_results_do_not_depend_on_session_time_zone(spark, handmade_actions):
    before = sessions.daily_session_stats(handmade_actions).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        raw = spark.createDataFrame([("2024-03-01 23:30:00 UTC", "view", 1, 5, "x", "b", 1.0, 10, "s1")],
                                    schemas.RAW_SHOP_EVENTS)
        from clicklens.functions.time import utc_day, utc_hour_of_day

        row = load_shop_events(raw).select(utc_day("event_time").alias("d"),
                                           utc_hour_of_day("event_time").alias("h"),
                                           F.unix_seconds("event_time").alias("s")).first()
        assert (row.d, row.h) == (dt.date(2024, 3, 1), 23)
        assert row.s == int(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        assert sessions.daily_session_stats(handmade_actions).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_filter_any_of_and_missing_keys(spark, handmade_actions):
    from clicklens.operators.categories import filter_any_of
    from clicklens.operators.sessions import drop_missing_keys

    assert filter_any_of(handmade_actions, "click_category_id", [" 7 "]).count() == 2
    assert filter_any_of(handmade_actions, "order_category_ids", ["8"]).count() == 2
    assert filter_any_of(handmade_actions, "click_category_id", []).count() == 8
    df = spark.createDataFrame([("a", 1), (" ", 2), (None, 3), ("b", None)], "s string, p bigint")
    assert [r.s for r in drop_missing_keys(df, ["s", "p"]).collect()] == ["a"]


def test_rule_text_cut_only_on_request(spark):
    from clicklens.operators.baskets import top_rules

    rules = spark.createDataFrame([("a" * 600, "b", 0.1, 0.5, 1.0)], "antecedent string, consequent string, "
                                                                     "support double, confidence double, lift double")
    assert len(top_rules(rules).first().antecedent) == 600
    assert len(top_rules(rules, max_len=490).first().antecedent) == 490
